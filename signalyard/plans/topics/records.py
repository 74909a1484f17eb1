"""Jobs that publish, replay and compact topic records."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import clock
from signalyard.clock import DAY, HOUR
from signalyard.operators.joins import skew_join
from signalyard.operators.ranking import latest_per_key
from signalyard.sources import lake
from signalyard.sources.catalog import read_table
from signalyard.sources.topics import (
    DOC_WRITES,
    from_kafka_schema,
    read_topic,
    write_to_kafka,
    to_kafka_schema,
)
from signalyard.workspace import resolve_output_dir

ORDER_PAYLOAD_COLUMNS = ("stage_id", "order_number", "line_item", "quantity", "channel")


def publish_keyed_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: str = "order-events",
    partitions: int = 24,
    brokers: str | None = None,
) -> DataFrame:
    """Publish staged order lines as JSON records keyed by customer, to a directory named after the topic.

    Records are hash-partitioned by key, and those with a null key are spread evenly. Using the staging id as
    the offset preserves per-key ordering without a shared counter and makes republishing idempotent.
    With ``brokers``, records not yet in the directory are first sent to those Kafka brokers.
    """
    out = resolve_output_dir(spark, "publish_keyed_records", out_dir)
    key = F.col("cust_no").cast("string")
    records = read_table(spark, data_dir, "stage_orders").select(
        F.lit(topic).alias("topic"),
        F.pmod(
            F.hash(F.coalesce(key, F.col("stage_id").cast("string"))), F.lit(partitions)
        ).alias("partition_id"),
        F.col("stage_id").alias("record_offset"),
        key.alias("record_key"),
        F.to_json(
            F.struct(*ORDER_PAYLOAD_COLUMNS), {"ignoreNullFields": "false"}
        ).alias("payload"),
        F.col("loaded_at").alias("ts"),
    )
    new_records = lake.lacking(
        to_kafka_schema(records), f"{out}/{topic}", ["partition", "offset"]
    )
    if brokers:
        write_to_kafka(from_kafka_schema(new_records), brokers)
    published = lake.append(new_records, f"{out}/{topic}")
    return from_kafka_schema(published).select(
        F.col("record_offset").alias("stage_id"),
        "record_key",
        "payload",
        "partition_id",
        "record_offset",
    )


def replay_from_timestamp(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: datetime | None = None,
) -> DataFrame:
    """Replay each partition into ``replayed``, starting from its first record at or after ``since``.

    Timestamps are not ordered by offset, so some replayed records predate ``since``; the summary counts them.
    """
    since = since or clock.now() - timedelta(days=1)
    out = resolve_output_dir(spark, "replay_from_timestamp", out_dir)
    partition_cols = ["topic", "partition_id"]
    records = read_table(spark, data_dir, "topic_records")
    offset_ranges = records.groupBy(*partition_cols).agg(
        F.min(F.when(F.col("ts") >= since, F.col("record_offset"))).alias(
            "start_offset"
        ),
        F.max("record_offset").alias("end_offset"),
    )
    offset_ranges = lake.overwrite(offset_ranges, f"{out}/offsets")
    replayed = skew_join(
        records,
        offset_ranges,
        partition_cols,
        "left_semi",
        F.col("record_offset") >= F.col("start_offset"),
    )
    counts = (
        lake.overwrite(replayed.distinct(), f"{out}/replayed")
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("replayed"),
            F.count_if(F.col("ts") < since).alias("older_replayed"),
        )
    )
    return offset_ranges.join(counts, partition_cols, "left").fillna(
        0, ["replayed", "older_replayed"]
    )


def topic_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: str = DOC_WRITES,
    now: datetime | None = None,
    min_lag_s: int = HOUR,
    tombstone_retention_s: int = DAY,
) -> DataFrame:
    """Compact a keyed topic to the latest record per key and write the result to ``compacted``.

    All records newer than ``min_lag_s`` are retained for consumers that are still reading them. If a key's latest
    record is a tombstone, it is retained for ``tombstone_retention_s`` so that consumers see the delete.
    """
    now = now or clock.now()
    out = resolve_output_dir(spark, "topic_compaction", out_dir)
    records = (
        read_topic(spark, data_dir, topic)
        .filter(F.isnotnull("record_key"))
        .drop("topic")
    )
    latest = latest_per_key(records, ["partition_id", "record_key"], ["record_offset"])
    is_recent = F.col("ts") > now - timedelta(seconds=min_lag_s)
    is_expired_tombstone = F.isnull("payload") & (
        F.col("ts") < now - timedelta(seconds=tombstone_retention_s)
    )
    compacted = (
        latest.filter(is_recent | ~is_expired_tombstone)
        .withColumn("is_latest", F.lit(True))
        .unionByName(records.filter(is_recent).withColumn("is_latest", F.lit(False)))
        .groupBy(*records.columns)
        .agg(F.bool_or("is_latest").alias("is_latest"))
    )
    return lake.overwrite(compacted, f"{out}/compacted")
