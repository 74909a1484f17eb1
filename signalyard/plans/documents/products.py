"""Queries over product documents, whose fields may be missing, null, scalars or arrays."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import first_matching_label, is_true
from signalyard.functions.json_values import (
    as_integer,
    as_list,
    as_number,
    as_string,
    to_string_array,
)
from signalyard.operators.parsing import variant_array, number, string, variant_field
from signalyard.sources.documents import read_documents

# Exclusive upper price bound of each tier. Everything else is Premium.
PRICE_TIERS = {"Budget": 200, "Mid-range": 400}


def category_price_tiers(
    spark: SparkSession, data_dir: str, *, tiers: Mapping[str, float] = PRICE_TIERS
) -> DataFrame:
    """Count product listings and average their prices by category and price tier."""
    fields = {"price": number("unitPrice"), "categories": variant_field("categories")}
    tier = first_matching_label(
        {name: F.col("price") < upper_bound for name, upper_bound in tiers.items()},
        "Premium",
    )
    return (
        read_documents(spark, data_dir, "product", fields)
        .select(
            F.explode(to_string_array("categories")).alias("category"),
            tier.alias("price_tier"),
            "price",
        )
        .groupBy("category", "price_tier")
        .agg(
            F.count("*").alias("listings"),
            F.count("price").alias("priced"),
            F.avg("price").alias("avg_price"),
        )
    )


def product_document_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten product documents into typed columns, distinguishing missing fields from JSON nulls."""
    fields = {
        "name": string("name"),
        "price": variant_field("unitPrice"),
        "categories": variant_field("categories"),
        "size_lists": variant_array("sizes"),
    }
    price = as_number("price")
    is_missing = F.isnull("price")
    is_null = F.is_variant_null("price")
    price_states = {"missing": is_missing, "null": is_null, "number": price.isNotNull()}
    rounded_price = F.round(price).try_cast("decimal(38,0)").cast("string")
    categories = as_list("categories")
    sizes = F.transform(
        F.flatten(F.transform("size_lists", as_list)),
        lambda size: as_integer(size).try_cast("int"),
    )
    return read_documents(spark, data_dir, "product", fields).select(
        "doc_key",
        first_matching_label(price_states, "other").alias("price_state"),
        F.when(is_missing, 0.0).otherwise(price).alias("price_or_zero"),
        F.when(is_missing | is_null, "No price")
        .otherwise(rounded_price)
        .alias("price_label"),
        is_true(F.col("name").rlike("(?i)lantern")).alias("is_lantern"),
        F.when(
            F.isnotnull("categories"),
            F.array_contains(to_string_array("categories"), "Tents"),
        ).alias("in_tents"),
        F.array_size(categories).alias("category_count"),
        as_string(F.try_element_at(categories, F.lit(-1))).alias("last_category"),
        F.when(F.forall(sizes, F.isnotnull), sizes).alias("all_sizes"),
    )
