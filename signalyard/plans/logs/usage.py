"""Usage reports for the API, warehouse queries and active log streams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import clock
from signalyard.clock import MINUTE
from signalyard.functions.columns import collect_matching_values
from signalyard.operators.parsing import number, string
from signalyard.operators.ranking import with_value_ranks
from signalyard.sources.catalog import read_table
from signalyard.sources.logs import (
    API_METHODS,
    WAREHOUSE_GROUP,
    parse_json_events,
    read_app_records,
)
from signalyard.workspace import materialize

# 2**15 HyperLogLog registers give a standard error of 0.5%, so the 2% tolerance is four standard errors.
SKETCH_PRECISION = 15

QUERY_FIELDS = {
    "query_hash": string("queryHash"),
    "query": string("query"),
    "status": string("status"),
    "duration_ms": number("duration"),
}

DASHBOARD_SELECTIONS = {"all": (), "chosen": ("/app/checkout", "/app/payments")}


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and estimate distinct users, to within 2%, per endpoint and method."""
    # Hash first because the HLL sketch would skip an empty user ID.
    user_hash = F.when(F.isnotnull("user_id"), F.xxhash64("user_id"))
    return (
        read_app_records(spark, data_dir, "endpoint", "method", "user_id")
        .filter(F.col("method").isin(*API_METHODS))
        .groupBy("endpoint", "method")
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_estimate(F.hll_sketch_agg(user_hash, SKETCH_PRECISION)).alias(
                "approx_users"
            ),
        )
    )


def query_history_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank warehouse queries by run count and by maximum duration."""
    query_runs = parse_json_events(
        read_table(spark, data_dir, "log_events"), WAREHOUSE_GROUP, QUERY_FIELDS, ["ts"]
    )
    query_stats = materialize(
        query_runs.filter(F.isnotnull("query_hash"))
        .groupBy("query_hash")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(~F.col("status").eqNullSafe("Succeeded")).alias("unsuccessful"),
            F.avg("duration_ms").alias("avg_ms"),
            F.max("duration_ms").alias("max_ms"),
            F.max_by("query", F.struct("ts", "event_id")).alias("last_query"),
        )
    )
    frequency_ranks = with_value_ranks(query_stats, [], "runs", "frequency_rank")
    duration_ranks = with_value_ranks(
        query_stats.dropna(subset="max_ms"), [], "max_ms", "slowness_rank"
    )
    return frequency_ranks.join(
        duration_ranks.select("query_hash", "slowness_rank"), "query_hash", "left"
    )


def latest_observation_tile(
    spark: SparkSession,
    data_dir: str,
    *,
    selections: Mapping[str, Sequence[str]] = DASHBOARD_SELECTIONS,
    now: datetime | None = None,
    lookback_s: int = 30 * MINUTE,
) -> DataFrame:
    """Return the latest event of each log stream with events ingested in the last ``lookback_s`` seconds.

    Each selection is a list of log groups; an empty list matches all groups. All selections share a single scan.
    """
    now = now or clock.now()
    matching_selections = collect_matching_values(
        (F.col("log_group").isin(*groups) if groups else F.lit(True), name)
        for name, groups in selections.items()
    )
    group_keys = ["selection", "log_group", "log_stream"]
    return (
        read_table(spark, data_dir, "log_events")
        .filter(F.col("ingest_ts").between(now - timedelta(seconds=lookback_s), now))
        .withColumn("selection", F.explode(matching_selections))
        .groupBy(*group_keys)
        .agg(
            F.max(F.struct("ingest_ts", "event_id", "message")).alias("latest"),
            F.count_distinct("event_id").alias("events"),
        )
        .select(
            *group_keys,
            "latest.event_id",
            "latest.ingest_ts",
            "latest.message",
            "events",
        )
    )
