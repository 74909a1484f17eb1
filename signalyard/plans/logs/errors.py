"""Error and service degradation reports based on application logs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard import clock
from signalyard.clock import MINUTE
from signalyard.functions.columns import first_match
from signalyard.functions.times import bin_start, add_seconds
from signalyard.operators import percentiles
from signalyard.operators.timegrid import fill_gaps, with_run_start
from signalyard.sources import lake
from signalyard.sources.logs import API_METHODS, read_app_records
from signalyard.workspace import resolve_output_dir


def expected_share_checks(share_pct: Column) -> Mapping[str, Column]:
    """Map each log level to a check that its share of a service's records is in the expected production range."""
    return {
        "TRACE": share_pct == 0,
        "DEBUG": share_pct < 1,
        "INFO": share_pct.between(60, 80),
        "WARN": share_pct.between(15, 30),
        "ERROR": share_pct.between(5, 10),
    }


def error_timechart(
    spark: SparkSession,
    data_dir: str,
    *,
    bin_s: int = 5 * MINUTE,
    spike_above: int = 100,
) -> DataFrame:
    """Count errors per time bin, filling gaps with zero, and add the most frequent error type and a spike flag."""
    type_counts_df = (
        read_app_records(spark, data_dir, "ts", "level", "error_type")
        .filter(F.col("level") == "ERROR")
        .groupBy(bin_start("ts", bin_s).alias("bin_start"), "error_type")
        .count()
    )
    frequency_sort_key = F.when(
        F.isnotnull("error_type"), F.struct(-F.col("count"), "error_type")
    )
    bin_counts_df = type_counts_df.groupBy("bin_start").agg(
        F.sum("count").alias("errors"),
        F.min_by("error_type", frequency_sort_key).alias("top_error_type"),
    )
    return (
        fill_gaps(bin_counts_df, [], "bin_start", bin_s)
        .fillna({"errors": 0})
        .select(
            "bin_start",
            "errors",
            (F.col("errors") > spike_above).alias("is_spike"),
            "top_error_type",
        )
    )


def recent_errors(
    spark: SparkSession, data_dir: str, *, count: int = 50, like: str = "%"
) -> DataFrame:
    """Return the latest application errors, with context, whose message matches ``like`` (case-insensitive)."""
    context_cols = ["ts", "log_stream", "service", "error_type", "trace_id"]
    return (
        read_app_records(spark, data_dir, *context_cols, "level", "body")
        .filter((F.col("level") == "ERROR") & F.coalesce("body", F.lit("")).ilike(like))
        .select("event_id", *context_cols, "body")
        .orderBy(F.desc("ts"), F.desc("event_id"))
        .limit(count)
    )


def http_errors_by_pod(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = "production",
    bin_s: int = 5 * MINUTE,
    min_errors: int = 2,
) -> DataFrame:
    """Aggregate failed API requests by time bin, pod and status code, keeping groups with at least ``min_errors``."""
    columns = ["ts", "namespace", "pod_name", "method", "status_code", "duration_ms"]
    return (
        read_app_records(spark, data_dir, *columns)
        .filter((F.col("status_code") >= 400) & F.col("method").isin(*API_METHODS))
        .filter(F.col("namespace") == namespace)
        .groupBy(bin_start("ts", bin_s).alias("bin_start"), "pod_name", "status_code")
        .agg(
            F.count("*").alias("error_count"),
            F.avg("duration_ms").alias("avg_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
        .filter(F.col("error_count") >= min_errors)
    )


def service_level_mix(
    spark: SparkSession, data_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Compare each service's log level distribution with the ranges expected in production."""
    now = now or clock.now()
    level_counts_df = (
        read_app_records(spark, data_dir, "ts", "service", "level")
        .groupBy("service", "level")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("ts").between(now - timedelta(hours=1), now)).alias(
                "last_hour"
            ),
        )
        .withColumn(
            "share_pct",
            100 * F.col("events") / F.sum("events").over(Window.partitionBy("service")),
        )
    )
    checks = expected_share_checks(F.col("share_pct")).items()
    return level_counts_df.withColumn(
        "in_band",
        first_match((F.col("level") == level, check) for level, check in checks),
    )


def service_degraded_from_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period_s: int = 5 * MINUTE,
    error_pct_limit: float = 2,
    latency_limit_ms: float = 2000,
) -> DataFrame:
    """Detect incidents in which a service exceeded both the error rate and latency thresholds.

    Writes each period's error rate and p95 latency to ``service_metrics``. Consecutive degraded periods
    are merged into one incident row, and the incidents are written to ``notifications`` and returned.
    """
    output_path = resolve_output_dir(spark, "service_degraded_from_logs", out_dir)
    group_keys = ["service", "period_start"]
    records_df = (
        read_app_records(spark, data_dir, "ts", "service", "level", "duration_ms")
        .filter(F.isnotnull("service"))
        .withColumn("period_start", bin_start("ts", period_s))
    )
    count_aggs = F.count("*").alias("events"), F.count_if(
        F.col("level") == "ERROR"
    ).alias("errors")
    period_metrics_df = (
        percentiles.value_counts(records_df, group_keys, "duration_ms", *count_aggs)
        .groupBy(*group_keys)
        .agg(
            F.sum("events").alias("events"),
            F.sum("errors").alias("errors"),
            percentiles.nearest_rank("duration_ms", 95).alias("p95_ms"),
        )
        .withColumn("error_pct", 100 * F.col("errors") / F.col("events"))
    )
    metrics_df = lake.overwrite(period_metrics_df, f"{output_path}/service_metrics")
    degraded_df = metrics_df.filter(
        (F.col("error_pct") > error_pct_limit) & (F.col("p95_ms") > latency_limit_ms)
    )
    incidents_df = (
        with_run_start(degraded_df, ["service"], "period_start", period_s, "started_at")
        .groupBy("service", "started_at")
        .agg(
            add_seconds(F.max("period_start"), period_s).alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("errors").alias("errors"),
            F.max("p95_ms").alias("worst_ms"),
        )
    )
    return lake.overwrite(incidents_df, f"{output_path}/notifications")
