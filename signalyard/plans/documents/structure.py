"""Schema profiling and sampling of JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.json_values import as_string, json_type
from signalyard.functions.numbers import hash_fraction
from signalyard.operators.joins import null_safe_skew_join
from signalyard.operators.parsing import parse_json_members, parse_json_objects
from signalyard.operators.ranking import top_per_group
from signalyard.sources.catalog import read_table
from signalyard.sources.documents import DOC_TYPE_FIELDS
from signalyard.workspace import materialize, spill


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by document type, top-level field name and the field's JSON type."""
    field_counts = materialize(
        parse_json_members(read_table(spark, data_dir, "bucket_docs"), "doc")
        .select(
            as_string(F.col("members")["type"]).alias("doc_type"),
            F.posexplode_outer("members").alias("index", "field_name", "value"),
        )
        .groupBy("doc_type", "field_name", json_type("value").alias("json_type"))
        .agg(
            F.count("field_name").alias("doc_count"),
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("begun"),
        )
    )
    doc_type_stats = field_counts.groupBy("doc_type").agg(
        F.sum("begun").alias("type_docs"),
        (F.sum("doc_count") / F.sum("begun")).alias("avg_fields"),
    )
    return null_safe_skew_join(
        field_counts.filter(F.isnotnull("field_name")).drop("begun"),
        doc_type_stats,
        ["doc_type"],
    )


def random_document_sample(
    spark: SparkSession, data_dir: str, *, size: int = 5, seed: int = 42
) -> DataFrame:
    """Sample up to ``size`` documents per type. The sample depends on the seed and keys, not on partitioning."""
    bucket = read_table(spark, data_dir, "bucket_docs").select("doc_key", "doc")
    typed_keys = spill(
        parse_json_objects(bucket, "doc", DOC_TYPE_FIELDS)
        .dropna(subset="doc_type")
        .drop("doc")
    )
    sampled_keys = top_per_group(
        typed_keys,
        ["doc_type"],
        [hash_fraction(seed, "doc_key"), "doc_key"],
        size,
        "draw_no",
    )
    population_sizes = typed_keys.groupBy("doc_type").agg(
        F.count("*").alias("population")
    )
    sampled_docs = bucket.join(
        spill(sampled_keys.join(population_sizes, "doc_type")), "doc_key"
    )
    return sampled_docs.select("doc_type", "draw_no", "population", "doc_key", "doc")
