"""Maintenance jobs across all metric series: relabelling, counter rates and downsampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import clock
from signalyard.clock import DAY, HOUR, MINUTE
from signalyard.functions.columns import first_match
from signalyard.functions.labels import label_text
from signalyard.functions.times import bin_start
from signalyard.operators.batches import Batches
from signalyard.operators.relabel import ADDRESS, LabelRule, NameRule, relabel
from signalyard.operators.series import (
    SERIES_KEYS,
    EvaluationGrid,
    counter_windows,
    aggregate_by_series_and_time,
)
from signalyard.sources import lake
from signalyard.sources.metrics import (
    read_samples,
    read_deduplicated_samples,
    scan_samples,
)
from signalyard.workspace import resolve_output_dir, spill

# Map the JMX bean names exported by Kafka and ZooKeeper to metric names and labels.
JMX_BEAN_RULES = (
    NameRule(
        "kafka.server<type=(.+), name=(.+), clientId=(.+), topic=(.+), partition=(.*)><>Value",
        "kafka_server_$1_$2",
        {"clientId": "$3", "topic": "$4", "partition": "$5"},
    ),
    NameRule(
        "kafka.server<type=(.+), name=(.+), clientId=(.+), brokerHost=(.+), brokerPort=(.+)><>Value",
        "kafka_server_$1_$2",
        {"clientId": "$3", "broker": "$4:$5"},
    ),
    NameRule(r"org.apache.ZooKeeperService<name0=(.+)><>(\w+)", "zookeeper_$2"),
)

# Set the instance label to the scrape address, stripping the port if present.
INSTANCE_RULES = (
    LabelRule([ADDRESS], "instance"),
    LabelRule([ADDRESS], "instance", "([^:]+):.*"),
)

# Retention in days, keyed by rollup period in seconds.
RETENTION_DAYS = {MINUTE: 15, 5 * MINUTE: 63, HOUR: 455}


def counter_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: EvaluationGrid = EvaluationGrid(),
    extrapolate: bool = False,
) -> DataFrame:
    """Compute the reset-aware increase, rate and instant rate of every ``_total`` counter.

    Values are measured between the samples in each window, or extrapolated to its boundaries if ``extrapolate`` is set.
    """
    return counter_windows(
        read_samples(spark, data_dir, F.col("metric").endswith("_total")),
        grid,
        extrapolate,
    )


def metric_relabel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    name_rules: Sequence[NameRule] = JMX_BEAN_RULES,
    label_rules: Sequence[LabelRule] = INSTANCE_RULES,
) -> DataFrame:
    """Write all relabelled samples to ``samples`` and return each series' old and new name and labels."""
    output_dir = resolve_output_dir(spark, "metric_relabel", out_dir)
    series_key_cols = (
        F.col("metric").alias("old_metric"),
        "address",
        F.map_entries("label_set").alias("old_entries"),
    )
    samples = scan_samples(spark, data_dir, F.lit(True)).select(
        F.struct(*series_key_cols).alias("series"),
        bin_start("ts", DAY).alias("day"),
        "ts",
        "reading",
    )
    daily_counts = spill(
        samples.groupBy("series", "day").agg(F.count("*").alias("samples"))
    )
    daily_counts = daily_counts.select("*", "series.*").withColumn(
        "old_entries", F.sort_array("old_entries")
    )

    def apply_rules(series: DataFrame) -> DataFrame:
        original_cols = {
            "metric": F.col("old_metric"),
            "label_set": F.map_from_entries("old_entries"),
        }
        return relabel(
            series.withColumns(original_cols).withColumn("old_labels", label_text()),
            name_rules,
            label_rules,
        )

    # Apply the rules once per series and day instead of per sample. Each task holds only its own batch's series.
    batches = Batches(samples)
    join_keys = ["series", "day"]
    series_lookup = batches.numbered(
        apply_rules(daily_counts).select(*join_keys, "metric", "address", "label_set"),
        *join_keys,
    )
    relabelled_samples = batches.answered(
        batches.dealt(samples, *join_keys), series_lookup, join_keys
    )
    lake.overwrite(
        relabelled_samples.select("metric", "address", "label_set", "ts", "reading"),
        f"{output_dir}/samples",
    )
    relabelled_series = apply_rules(
        daily_counts.groupBy("old_metric", "address", "old_entries").agg(
            F.sum("samples").alias("samples")
        )
    )
    return relabelled_series.select(
        F.col("old_metric").alias("metric"),
        "address",
        "old_labels",
        F.col("metric").alias("new_metric"),
        label_text().alias("new_labels"),
        "samples",
    )


def metric_retention_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime | None = None,
    retention_days: Mapping[int, int] = RETENTION_DAYS,
) -> DataFrame:
    """Downsample metrics to coarser periods as they age and write ``rollup``, partitioned by ``period_s``."""
    now = now or clock.now()
    output_dir = resolve_output_dir(spark, "metric_retention_rollup", out_dir)
    retention_cutoffs = {
        period_s: now - timedelta(days=days)
        for period_s, days in sorted(retention_days.items())
    }
    period_s = first_match(
        (F.col("ts") >= cutoff, period_s)
        for period_s, cutoff in retention_cutoffs.items()
    )
    samples = read_deduplicated_samples(
        spark, data_dir, F.col("ts") >= min(retention_cutoffs.values())
    ).withColumn("period_s", period_s)
    rollup = aggregate_by_series_and_time(
        samples.withColumn("period_start", bin_start("ts", F.col("period_s"))),
        [*SERIES_KEYS, "period_s"],
        "period_start",
        F.count("*").alias("sample_count"),
        F.sum("reading").alias("total"),
        F.min("reading").alias("minimum"),
        F.max("reading").alias("maximum"),
        F.avg("reading").alias("average"),
    )
    # Write without a shuffle: repartitioning by period_s would leave a few tasks with millions of rows to sort.
    lake.partitioned_writer(rollup).partitionBy("period_s").mode("overwrite").parquet(
        f"{output_dir}/rollup"
    )
    return lake.read_with_matching_schema(rollup, f"{output_dir}/rollup")
