"""Health and sizing reports for serverless functions, based on the report logged after each invocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.clock import MINUTE
from signalyard.functions.times import bin_start
from signalyard.operators import percentiles
from signalyard.operators.ordered import ordered_scan, position, running_sum
from signalyard.operators.parsing import integer, number, string, with_json_fields
from signalyard.sources.catalog import read_table
from signalyard.sources.logs import (
    FUNCTION_GROUP_PREFIX,
    in_log_group,
    parse_json_events,
    log_group_suffix,
)

FUNCTION_FIELDS = {
    "type": string("type"),
    "duration_ms": number("duration"),
    "init_ms": number("initDuration"),
    "memory_mb": integer("memorySize"),
    "used_mb": integer("maxMemoryUsed"),
}


def _read_function_events(
    spark: SparkSession, data_dir: str, *field_names: str
) -> DataFrame:
    fields = {name: FUNCTION_FIELDS[name] for name in field_names}
    events_df = parse_json_events(
        read_table(spark, data_dir, "log_events"),
        FUNCTION_GROUP_PREFIX,
        fields,
        ["log_group", "ts"],
    )
    return events_df.withColumn(
        "function_name", log_group_suffix(FUNCTION_GROUP_PREFIX)
    )


def function_runtime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each function's errors, cold starts, memory utilization and invocations slower than its p90."""
    is_invocation = F.col("type") == "REPORT"
    init_ms = F.when(is_invocation & (F.col("init_ms") > 0), F.col("init_ms"))
    memory_pct = F.when(
        is_invocation & (F.col("memory_mb") > 0),
        100.0 * F.col("used_mb") / F.col("memory_mb"),
    )
    events_df = _read_function_events(spark, data_dir, *FUNCTION_FIELDS)
    duration_counts_df = percentiles.value_counts(
        events_df.withColumn("run_ms", F.when(is_invocation, F.col("duration_ms"))),
        ["function_name"],
        "run_ms",
        F.count_if(is_invocation).alias("invocations"),
        F.count_if(F.col("type") == "ERROR").alias("errors"),
        *(
            F.struct(
                F.count(metric).alias("count"),
                F.sum(metric).alias("sum"),
                F.max(metric).alias("max"),
            ).alias(name)
            for name, metric in (("init", init_ms), ("memory", memory_pct))
        ),
    )
    return duration_counts_df.groupBy("function_name").agg(
        F.sum("invocations").alias("invocations"),
        F.sum("errors").alias("errors"),
        F.sum("init.count").alias("cold_starts"),
        F.try_divide(F.sum("init.sum"), F.sum("init.count")).alias("avg_init_ms"),
        F.max("init.max").alias("max_init_ms"),
        F.try_divide(F.sum("memory.sum"), F.sum("memory.count")).alias(
            "avg_memory_pct"
        ),
        F.max("memory.max").alias("max_memory_pct"),
        percentiles.nearest_rank("run_ms", 90).alias("p90_ms"),
        percentiles.above_nearest_rank(90).alias("slow_runs"),
    )


def function_errors_by_stream(
    spark: SparkSession, data_dir: str, *, marker: str = "ERROR"
) -> DataFrame:
    """Rank each function's log streams by error count and report each stream's most frequent error message.

    An event is an error if its raw message contains ``marker``. The error text is the JSON ``message``
    field, falling back to the raw message.
    """
    stream_keys = ["function_name", "log_stream"]
    events_df = read_table(spark, data_dir, "log_events")
    errors_df = events_df.filter(
        in_log_group(FUNCTION_GROUP_PREFIX) & F.col("message").contains(marker)
    )
    stream_errors_df = (
        with_json_fields(errors_df, "message", {"text": string("message")})
        .withColumns(
            {
                "function_name": log_group_suffix(FUNCTION_GROUP_PREFIX),
                "text": F.coalesce("text", "message"),
            }
        )
        .groupBy(*stream_keys, "text")
        .agg(F.count_distinct("event_id").alias("count"))
        .groupBy(*stream_keys)
        .agg(
            F.sum("count").alias("errors"),
            F.min_by("text", F.struct(-F.col("count"), "text")).alias("top_message"),
            F.max("count").alias("top_message_errors"),
        )
    )
    ranked_df = ordered_scan(
        stream_errors_df,
        ["function_name"],
        [-F.col("errors"), "log_stream"],
        place=position(),
    )
    return ranked_df.withColumn("place", F.col("place").cast("int"))


def function_power_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each function's cheapest and fastest memory settings, breaking ties by lowest memory."""
    memory_stats_df = (
        _read_function_events(spark, data_dir, "type", "duration_ms", "memory_mb")
        .withColumn("memory_mb", F.col("memory_mb").try_cast("int"))
        .filter(
            (F.col("type") == "REPORT")
            & F.isnotnull("duration_ms")
            & (F.col("memory_mb") > 0)
        )
        .groupBy("function_name", "memory_mb")
        .agg(F.count("*").alias("runs"), F.avg("duration_ms").alias("avg_ms"))
        .withColumn(
            "avg_gb_seconds", F.col("avg_ms") / 1000 * F.col("memory_mb") / 1024
        )
    )
    function_window = Window.partitionBy("function_name")
    return memory_stats_df.withColumns(
        {
            flag_col: F.row_number().over(
                function_window.orderBy(metric_col, "memory_mb")
            )
            == 1
            for flag_col, metric_col in (
                ("is_cheapest", "avg_gb_seconds"),
                ("is_fastest", "avg_ms"),
            )
        }
    )


def function_concurrency_sizing(
    spark: SparkSession,
    data_dir: str,
    *,
    runs_per_subnet: int = 250,
    headroom_pct: int = 20,
) -> DataFrame:
    """Compute each function's peak concurrency and the number of subnets it requires.

    Invocations are logged on completion. A sweep line emits +1 at each start and -1 at each end, and the
    running sum is the concurrency. Intervals are half-open, so back-to-back invocations do not overlap.
    """
    end_us = F.unix_micros("ts")
    start_us = F.try_subtract(
        end_us, F.round(F.col("duration_ms") * 1000).try_cast("bigint")
    )
    deltas_df = (
        _read_function_events(spark, data_dir, "type", "duration_ms")
        .filter((F.col("type") == "REPORT") & (start_us < end_us))
        .select(
            "function_name",
            F.explode(F.create_map(start_us, F.lit(1), end_us, F.lit(-1))).alias(
                "at", "step"
            ),
        )
        .groupBy("function_name", F.timestamp_micros("at").alias("at"))
        .agg(F.sum("step").alias("step"))
    )
    peak_concurrency = F.max("running")
    return (
        ordered_scan(
            deltas_df,
            ["function_name"],
            ["at"],
            bin_start("at", MINUTE),
            running=running_sum("step"),
        )
        .groupBy("function_name")
        .agg(
            peak_concurrency.alias("peak_concurrency"),
            F.min_by("at", F.struct(-F.col("running"), "at")).alias("first_peak_at"),
            F.ceil(
                peak_concurrency * (100 + headroom_pct) / (100 * runs_per_subnet)
            ).alias("subnets_needed"),
        )
    )
