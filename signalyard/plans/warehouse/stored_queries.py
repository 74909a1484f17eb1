"""Per-customer queries, exposed as table-valued functions that users can call from SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.numbers import magnitude_bucket
from signalyard.operators.ordered import ordered_scan, position
from signalyard.operators.ranking import latest_per_key
from signalyard.operators.table_functions import TableFunction
from signalyard.plans.warehouse.fact_loads import ORDER_LINE_KEYS, RECENCY_COLUMNS
from signalyard.sources.catalog import read_table

CUSTOMER_TOP_ORDERS = TableFunction(
    "customer_top_orders",
    "customer BIGINT, n INT DEFAULT 3",
    "place INT, order_number BIGINT, order_lines BIGINT, revenue DECIMAL(22, 2)",
    "SELECT place, order_number, order_lines, revenue FROM customer_orders WHERE cust_no = customer AND place <= n",
)

CUSTOMER_DAYS_BETWEEN = TableFunction(
    "customer_days_between",
    "customer BIGINT, since DATE, before DATE",
    "order_date DATE, order_lines BIGINT, revenue DECIMAL(22, 2)",
    """SELECT order_date, order_lines, revenue FROM customer_days
       WHERE cust_no = customer AND order_date >= since AND order_date < before""",
)


def register_sales_functions(spark: SparkSession, data_dir: str) -> None:
    """Register the table functions in this session, backed by the latest version of each staged order line.

    Orders are ranked within revenue buckets, which avoids a full sort per customer even when ``n`` varies by row.
    """
    lines = latest_per_key(
        read_table(spark, data_dir, "stage_orders"), ORDER_LINE_KEYS, RECENCY_COLUMNS
    ).dropna(subset="cust_no")
    aggs = F.count("*").alias("order_lines"), F.sum("amount").alias("revenue")
    is_null_revenue = F.isnull("revenue")
    neg_revenue = -F.col("revenue")
    bucket = F.struct(
        is_null_revenue.alias("last"), magnitude_bucket(neg_revenue).alias("size")
    )
    orders = lines.groupBy("cust_no", "order_number").agg(*aggs)
    ranked = ordered_scan(
        orders,
        ["cust_no"],
        [is_null_revenue, neg_revenue, "order_number"],
        bucket,
        place=position(),
    )
    ranked.createOrReplaceTempView("customer_orders")
    lines.groupBy("cust_no", "order_date").agg(*aggs).createOrReplaceTempView(
        "customer_days"
    )
    for function in (CUSTOMER_TOP_ORDERS, CUSTOMER_DAYS_BETWEEN):
        function.register(spark)


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_members").filter(
        F.col("dim_name") == "customer"
    )


def customer_top_orders(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return each active customer's top ``count`` orders by revenue. Customers with no orders get ``place`` 0."""
    register_sales_functions(spark, data_dir)
    active_customers = _read_customers(spark, data_dir).filter("is_active")
    top_orders = CUSTOMER_TOP_ORDERS.apply(
        active_customers, "source_key", f"{count:d}", keep_unmatched=True
    )
    columns = (
        "member_key",
        "place",
        "source_key",
        "order_number",
        "order_lines",
        "revenue",
    )
    return top_orders.select(*columns).fillna({"place": 0, "order_lines": 0})


def customer_version_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines and revenue for each customer dimension version over its validity period."""
    register_sales_functions(spark, data_dir)
    arg_columns = "source_key", "start_date", "end_date"
    daily_totals = CUSTOMER_DAYS_BETWEEN.apply(
        _read_customers(spark, data_dir), *arg_columns, keep_unmatched=True
    )
    return daily_totals.groupBy("member_key", "source_key", "category").agg(
        F.count("order_date").alias("order_days"),
        F.coalesce(F.sum("order_lines"), F.lit(0)).alias("order_lines"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )
