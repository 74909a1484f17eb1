"""Fielded document search over a persisted index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.text import substring_after
from signalyard.operators.search_index import (
    MatchMode,
    SearchIndex,
    repartition_for_indexing,
)
from signalyard.sources.catalog import read_table
from signalyard.workspace import resolve_output_dir


def index_documents(documents: DataFrame, index_path: str) -> SearchIndex:
    """Index each document's first line as its ``title`` and the rest as its ``body``."""
    fields = {
        "title": F.substring_index("text", "\n", 1),
        "body": substring_after("text", "\n"),
    }
    return SearchIndex.build(repartition_for_indexing(documents), fields, index_path)


def fielded_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    search_fields: Sequence[str] = ("title", "title,body"),
    mode: MatchMode = "all",
    count: int = 10,
    index_dir: str | None = None,
) -> DataFrame:
    """Write an ``index`` of titles and bodies, and query it with every clause of the benchmark questions.

    Each clause is queried once per entry in ``search_fields``, where an entry is a comma-separated list of fields.
    If ``index_dir`` is set, the index from an earlier run is reused and the documents are not read.
    """
    clauses = read_table(spark, data_dir, "benchmark").select(
        "item_id", F.posexplode(F.split("text", "[.,]"))
    )
    queries = clauses.select(
        "item_id",
        (F.col("pos") + 1).alias("clause_no"),
        F.explode(F.lit(list(search_fields))).alias("search_fields"),
        F.col("col").alias("text"),
    )
    if index_dir:
        index = SearchIndex(spark, index_dir)
    else:
        index_path = f"{resolve_output_dir(spark, 'fielded_search', out_dir)}/index"
        index = index_documents(read_table(spark, data_dir, "documents"), index_path)
    return index.search(
        queries.withColumn("fields", F.split("search_fields", r"\s*,\s*")), mode, count
    )
