"""Topic health metrics: delivery latency, throughput and partition skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.times import millis_between
from signalyard.operators import percentiles
from signalyard.sources.catalog import read_table
from signalyard.sources.topics import RECORD_ID_COLUMNS, user_events


def delivery_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event-to-broker latency of user events, per partition and overall (null ``partition_id``)."""
    latency_counts = (
        user_events(read_table(spark, data_dir, "topic_records"))
        .distinct()
        .select("partition_id", millis_between("event_time", "ts").alias("ms"))
        .groupingSets([["partition_id", "ms"], ["ms"]], "partition_id", "ms")
        .agg(F.count("*").alias("occurrences"))
    )
    return (
        percentiles.with_positions(latency_counts, ["partition_id"], "ms")
        .groupBy("partition_id")
        .agg(
            F.sum("occurrences").alias("events"),
            percentiles.mean("ms").alias("avg_ms"),
            *(
                percentiles.by_index("ms", percent).alias(f"p{percent}_ms")
                for percent in (50, 95, 99)
            ),
        )
    )


def topic_partition_sizing(
    spark: SparkSession,
    data_dir: str,
    *,
    consumer_bytes_per_s: float = 100,
    safety_factor: float = 1.5,
) -> DataFrame:
    """Measure each topic's peak throughput and skew, and derive how many partitions it needs."""
    record_bytes = F.octet_length(F.concat_ws("", "record_key", "payload"))
    traffic_stats = (
        read_table(spark, data_dir, "topic_records")
        .select(
            *RECORD_ID_COLUMNS,
            F.unix_seconds("ts").alias("second"),
            record_bytes.alias("size"),
        )
        .distinct()
        .groupingSets(
            [["topic", "partition_id"], ["topic", "second"]],
            "topic",
            "partition_id",
            "second",
        )
        .agg(F.count("*").alias("records"), F.sum("size").alias("bytes"))
    )
    records_per_partition = F.when(F.isnull("second"), F.col("records"))
    bytes_per_second = F.when(F.isnotnull("second"), F.col("bytes"))
    required_partitions = F.ceil(
        F.max(bytes_per_second) * safety_factor / consumer_bytes_per_s
    )
    return traffic_stats.groupBy("topic").agg(
        F.sum(records_per_partition).alias("records"),
        F.sum(bytes_per_second).alias("total_bytes"),
        (F.max(records_per_partition) / F.sum(records_per_partition)).alias(
            "busiest_share"
        ),
        F.max(bytes_per_second).alias("peak_bytes_per_s"),
        F.greatest(required_partitions, F.lit(1)).alias("partitions_needed"),
    )
