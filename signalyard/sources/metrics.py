"""Readers for time series stored in the scraped metric sample tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from signalyard.operators.series import select_samples, select_series
from signalyard.operators.sizing import read_with_bounded_tasks
from signalyard.sources.catalog import read_table


def scan_samples(
    spark: SparkSession, data_dir: str, matcher: Column, table: str = "metric_samples"
) -> DataFrame:
    """Read the raw matching samples, keeping tasks small enough for a downstream shuffle."""
    return read_with_bounded_tasks(
        spark, lambda session: read_table(session, data_dir, table), matcher
    )


def read_deduplicated_samples(
    spark: SparkSession, data_dir: str, matcher: Column, *labels: str
) -> DataFrame:
    """Read the cleaned, deduplicated samples of the matching series, with the given labels as columns."""
    return select_series(scan_samples(spark, data_dir, matcher), matcher, labels)


def read_samples(
    spark: SparkSession, data_dir: str, matcher: Column, *labels: str
) -> DataFrame:
    """Read cleaned samples without deduplicating. Time grid evaluation resolves duplicates, so this saves a shuffle."""
    return select_samples(scan_samples(spark, data_dir, matcher), matcher, labels)
