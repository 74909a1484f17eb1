"""Sales and catalogue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.numbers import finite
from signalyard.operators.joins import skew_join
from signalyard.operators.ranking import (
    ntile_bucket,
    with_row_numbers,
    with_value_ranks,
)
from signalyard.sources import lake
from signalyard.sources.catalog import read_table
from signalyard.workspace import resolve_output_dir

QUARTERS = ["q1", "q2", "q3", "q4"]


def _read_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_members").filter(
        F.col("dim_name") == "product"
    )


def revenue_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue with subtotals by region, year, quarter and month; ``depth`` 0 is the grand total.

    Each order belongs to one month, so its lines are pre-aggregated before any join and order counts are additive.
    """
    revenue = finite("l_extendedprice") * (1 - finite("l_discount"))
    order_totals = (
        read_table(spark, data_dir, "lineitem")
        .groupBy(F.col("l_orderkey").alias("o_orderkey"))
        .agg(F.count("*").alias("order_lines"), F.sum(revenue).alias("revenue"))
    )
    customers = read_table(spark, data_dir, "customer").toDF("o_custkey", "n_nationkey")
    orders = skew_join(read_table(spark, data_dir, "orders"), customers, ["o_custkey"])
    regions = read_table(spark, data_dir, "nation").join(
        read_table(spark, data_dir, "region"),
        F.col("n_regionkey") == F.col("r_regionkey"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("order_lines", "order_count", "revenue")
    ]
    levels = {
        "region_name": F.col("r_name"),
        "order_year": F.year("month"),
        "order_quarter": F.quarter("month"),
        "order_month": F.month("month"),
    }
    return (
        order_totals.join(orders, "o_orderkey")
        .withColumn("order_count", F.lit(1))
        .groupBy("n_nationkey", F.trunc("o_orderdate", "month").alias("month"))
        .agg(*sum_exprs)
        .join(regions, "n_nationkey")
        .withColumns(levels)
        .rollup(*levels)
        .agg((len(levels) - F.bit_count(F.grouping_id())).alias("depth"), *sum_exprs)
        .select("depth", *levels, "order_lines", "order_count", "revenue")
    )


def product_price_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active products by price within their category, with quartiles and top-3 and bottom-3 flags."""
    products = (
        _read_product_versions(spark, data_dir)
        .filter("is_active")
        .select("member_key", "category", "list_price")
    )
    price_desc_order = [F.isnull("list_price"), -F.col("list_price"), "member_key"]
    ranked = with_value_ranks(
        products, ["category"], "list_price", "price_rank", "dense_price_rank"
    )
    return with_row_numbers(ranked, ["category"], price_desc_order).select(
        *products.columns,
        *(
            F.col(name).cast("int")
            for name in ("row_no", "price_rank", "dense_price_rank")
        ),
        ntile_bucket("row_no", "group_rows", 4).alias("quartile"),
        (F.col("row_no") <= 3).alias("in_top_3"),
        (F.col("row_no") > F.col("group_rows") - 3).alias("in_bottom_3"),
    )


def product_order_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to the product version in effect on their order date.

    Versions with no sales and lines with no matching version are also reported.
    """
    versions = _read_product_versions(spark, data_dir).select(
        F.col("source_key").alias("product_id"), "member_key", "start_date", "end_date"
    )
    order_lines = read_table(spark, data_dir, "stage_orders").select(
        "stage_id", "product_id", "order_date", "cust_no", "amount"
    )
    in_validity_period = (F.col("start_date") <= F.col("order_date")) & (
        F.col("order_date") < F.col("end_date")
    )
    joined = skew_join(
        order_lines, versions, ["product_id"], "left", in_validity_period
    )
    status = (
        F.when(F.isnull("member_key"), "unmatched")
        .when(F.count("stage_id") > 0, "sold")
        .otherwise("unsold")
    )
    # Union the versions with null order columns to emulate a full outer join while still allowing a broadcast.
    return (
        joined.unionByName(versions, allowMissingColumns=True)
        .groupBy("product_id", "member_key")
        .agg(
            status.alias("status"),
            F.count("stage_id").alias("order_lines"),
            F.count_distinct("cust_no").alias("customers"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue"),
        )
    )


def tenant_quarter_pivot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each tenant's yearly revenue pivoted by quarter to ``wide``, and unpivoted to ``long``."""
    out = resolve_output_dir(spark, "tenant_quarter_pivot", out_dir)
    pivoted = (
        read_table(spark, data_dir, "stage_orders")
        .filter(F.isnotnull("order_date"))
        .withColumn("quarter", F.concat(F.lit("q"), F.quarter("order_date")))
        .groupBy("tenant", F.year("order_date").alias("order_year"))
        .pivot("quarter", QUARTERS)
        .sum("amount")
    )
    wide = lake.overwrite(pivoted, f"{out}/wide")
    unpivoted = wide.unpivot(["tenant", "order_year"], QUARTERS, "quarter", "amount")
    lake.overwrite(unpivoted.filter(F.isnotnull("amount")), f"{out}/long")
    return wide


def customer_year_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier_year: int = 2024,
    later_year: int = 2025,
) -> DataFrame:
    """Count each tenant's retained, churned and acquired customers between two years."""
    year = F.year("order_date")
    in_earlier_year = F.col("before")
    in_later_year = F.col("after")
    return (
        read_table(spark, data_dir, "stage_orders")
        .filter(F.isnotnull("cust_no") & year.isin(earlier_year, later_year))
        .groupBy("tenant", "cust_no")
        .agg(
            F.bool_or(year == earlier_year).alias("before"),
            F.bool_or(year == later_year).alias("after"),
        )
        .groupBy("tenant")
        .agg(
            F.count("*").alias("either_year"),
            F.count_if(in_earlier_year & in_later_year).alias("both_years"),
            F.count_if(~in_later_year).alias(f"only_{earlier_year}"),
            F.count_if(~in_earlier_year).alias(f"only_{later_year}"),
        )
    )
