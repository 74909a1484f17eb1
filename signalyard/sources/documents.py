"""Typed views of a schemaless document bucket."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.parsing import JsonField, parse_json_objects, string
from signalyard.sources.catalog import read_table

DOC_TYPE_FIELDS = {"doc_type": string("type")}


def read_documents(
    spark: SparkSession, data_dir: str, doc_type: str, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Read the bucket documents whose ``type`` is ``doc_type``, with one column per field."""
    documents = parse_json_objects(
        read_table(spark, data_dir, "bucket_docs"), "doc", {**DOC_TYPE_FIELDS, **fields}
    )
    return documents.filter(F.col("doc_type") == doc_type)
