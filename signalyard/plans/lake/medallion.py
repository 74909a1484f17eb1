"""Medallion pipeline that processes raw user events into bronze, silver and gold tables.

Each layer reads only the persisted upstream layer and overwrites its own table, so it can be rerun independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import first_matching_label, is_true
from signalyard.functions.text import lower
from signalyard.operators.parsing import variant_field, with_json_fields
from signalyard.operators.ranking import top_per_group
from signalyard.operators.sizing import spread
from signalyard.session import configure
from signalyard.sources import lake
from signalyard.sources.catalog import SCHEMAS
from signalyard.sources.topics import (
    EVENT_FIELDS,
    POSITION_COLUMNS,
    USER_EVENTS,
    read_topic,
)
from signalyard.workspace import cached, resolve_output_dir

EVENT_TYPES = ("view", "click", "purchase")


def load_bronze(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Ingest all raw topic records into the bronze table without modification."""
    return lake.overwrite(read_topic(spark, data_dir, USER_EVENTS), f"{out_dir}/bronze")


def refine_silver(spark: SparkSession, out_dir: str) -> DataFrame:
    """Parse, validate and deduplicate bronze records into the typed silver table.

    The earliest valid record per ``event_id`` is kept. Invalid records are written to ``quarantine``.
    """
    bronze_df = (
        configure(spark)
        .read.schema(SCHEMAS["topic_records"])
        .parquet(f"{out_dir}/bronze")
    )
    has_value = F.isnotnull("raw_value") & ~F.is_variant_null("raw_value")
    reject_conditions = {
        "not_json_object": ~F.col("is_json"),
        "bad_id": F.isnull("event_id") | F.isnull("user_id"),
        "bad_timestamp": F.isnull("event_time"),
        "bad_event_type": ~is_true(F.col("event_type").isin(*EVENT_TYPES)),
        "bad_value": has_value & ~is_true(F.col("value") >= 0),
    }
    is_valid = F.isnull("reason")
    order_cols = ["ts", *POSITION_COLUMNS]
    validated_df = (
        with_json_fields(
            spread(bronze_df),
            "payload",
            {**EVENT_FIELDS, "raw_value": variant_field("value")},
        )
        .withColumn("event_type", lower("event_type"))
        .withColumn("reason", first_matching_label(reject_conditions))
        .select(
            *order_cols,
            "reason",
            F.when(~is_valid, F.col("payload")).alias("payload"),
            *EVENT_FIELDS,
        )
    )
    with cached(validated_df):
        lake.overwrite(
            validated_df.filter(~is_valid).drop(*EVENT_FIELDS).distinct(),
            f"{out_dir}/quarantine",
        )
        deduplicated_df = top_per_group(
            validated_df.filter(is_valid), ["event_id"], order_cols, 1
        )
        return lake.overwrite(
            deduplicated_df.select(*EVENT_FIELDS), f"{out_dir}/silver"
        )


def publish_gold(spark: SparkSession, out_dir: str) -> DataFrame:
    """Aggregate silver events by day, event type and source into the gold table."""
    daily_metrics_df = (
        configure(spark)
        .read.parquet(f"{out_dir}/silver")
        .groupBy(F.to_date("event_time").alias("event_day"), "event_type", "source")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.sum("value").alias("total_value"),
        )
    )
    return lake.overwrite(daily_metrics_df, f"{out_dir}/gold")


def medallion_user_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the bronze, silver and gold layers and return the daily aggregates."""
    output_path = resolve_output_dir(spark, "medallion_user_events", out_dir)
    load_bronze(spark, data_dir, output_path)
    refine_silver(spark, output_path)
    return publish_gold(spark, output_path)
