"""End-to-end warehouse load, from staging to reporting, in resumable stages."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.dimensions import (
    build_date_dimension,
    get_latest_changes,
    apply_scd_type1,
)
from signalyard.operators.joins import skew_join
from signalyard.operators.ranking import latest_per_key
from signalyard.plans.warehouse.fact_loads import ORDER_LINE_KEYS, as_facts
from signalyard.session import configure
from signalyard.sources import folders, lake
from signalyard.sources.catalog import read_table
from signalyard.workspace import resolve_output_dir, scratch_tables


def _materialize_stage(
    spark: SparkSession, out: str, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read table ``name`` if already complete; otherwise build it in scratch space and compact it to its final path."""
    path = f"{out}/{name}"
    if folders.is_complete(spark, path):
        return spark.read.parquet(path)
    with scratch_tables(spark) as write_scratch:
        return lake.compact(write_scratch(build()), path)


def quarterly_revenue(
    facts: DataFrame, members: DataFrame, dates: DataFrame
) -> DataFrame:
    """Aggregate order lines, known customers and revenue by quarter, product category and store region."""
    quarters = dates.select(
        "date_key",
        F.col("year").alias("order_year"),
        F.col("quarter").alias("order_quarter"),
    )
    enriched = skew_join(facts, quarters, ["date_key"], "left")
    for dim_name, attribute in (
        ("product", "product_category"),
        ("store", "store_region"),
    ):
        categories = members.filter(F.col("dim_name") == dim_name).select(
            F.col("member_key").alias(f"{dim_name}_key"),
            F.col("category").alias(attribute),
        )
        enriched = skew_join(enriched, categories, [f"{dim_name}_key"], "left")
    return enriched.groupBy(
        "order_year", "order_quarter", "product_category", "store_region"
    ).agg(
        F.count("*").alias("order_lines"),
        F.count_distinct("customer_key").alias("known_customers"),
        F.sum("amount").alias("revenue"),
    )


def warehouse_load_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the inputs, load the dimensions and then the facts, and report quarterly revenue.

    Use a separate ``out_dir`` for each load. Rerunning with the same one resumes after the last completed stage.
    """
    run_stage = partial(
        _materialize_stage,
        configure(spark),
        resolve_output_dir(spark, "warehouse_load_run", out_dir),
    )
    versions, changes, order_lines = (
        run_stage(f"staging/{name}", partial(read_table, spark, data_dir, name))
        for name in ("dim_members", "stage_members", "stage_orders")
    )
    dates = run_stage(
        "dim_date", lambda: build_date_dimension(order_lines, "order_date")
    )
    members = run_stage(
        "dim_members",
        lambda: apply_scd_type1(
            versions,
            get_latest_changes(changes),
            lake.get_max_value(versions, "member_key") or 0,
        ),
    )
    facts = run_stage(
        "fact_sales",
        lambda: as_facts(
            latest_per_key(order_lines, ORDER_LINE_KEYS, ["stage_id"]), members
        ),
    )
    return run_stage(
        "quarterly_revenue", lambda: quarterly_revenue(facts, members, dates)
    )
