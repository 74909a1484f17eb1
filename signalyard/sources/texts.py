"""Readers for text tables, tokenized for search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.text import tokens
from signalyard.operators.sizing import spread
from signalyard.sources.catalog import read_table


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents and add a ``tokens`` column."""
    return spread(read_table(spark, data_dir, "documents")).withColumn(
        "tokens", tokens("text")
    )


def read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark questions or queries and add a ``tokens`` column."""
    return read_table(spark, data_dir, "benchmark").withColumn("tokens", tokens("text"))
