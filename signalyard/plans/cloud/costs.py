"""Cloud billing reports. The billing export may contain duplicate line items."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import clock
from signalyard.functions.columns import collect_matching_values
from signalyard.functions.numbers import finite, sum_or_zero
from signalyard.sources import lake
from signalyard.sources.catalog import read_table
from signalyard.workspace import resolve_output_dir

COST_GROUP_KEYS = (
    "cluster_tag",
    "usage_date",
    "instance_type",
    "usage_type",
    "capacity_type",
)


def cluster_cost_breakdown(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cluster: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Aggregate each tagged cluster's daily cost by instance, usage and capacity type, and write ``cost_report``."""
    output_dir = resolve_output_dir(spark, "cluster_cost_breakdown", out_dir)
    cost_lines = read_table(spark, data_dir, "cost_lines").filter(
        F.col("cluster_tag") != ""
    )
    if cluster:
        cost_lines = cost_lines.filter(F.col("cluster_tag") == cluster)
    if first_day:
        cost_lines = cost_lines.filter(F.col("usage_date") >= first_day)
    if last_day:
        cost_lines = cost_lines.filter(F.col("usage_date") <= last_day)
    list_cost = finite("core_hours") * finite("hourly_rate")
    report = (
        cost_lines.select(
            "line_id", *COST_GROUP_KEYS, "billed", list_cost.alias("list_cost")
        )
        .distinct()
        .groupBy(*COST_GROUP_KEYS)
        .agg(
            F.count("*").alias("cost_items"),
            F.sum("billed").alias("billed"),
            F.sum("list_cost").alias("list_cost"),
        )
    )
    return lake.overwrite(report, f"{output_dir}/cost_report")


def budget_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date | None = None,
    thresholds_pct: Sequence[int] = (50, 90, 100),
) -> DataFrame:
    """List the budget thresholds that each account has reached, or is forecast to reach at its current run rate.

    The reporting month contains the last full day before ``today``. The budget is the previous month's spend.
    """
    today = today or clock.today()
    last_day = today - timedelta(days=1)
    month_start = last_day.replace(day=1)
    prev_month_start = (month_start - timedelta(days=1)).replace(day=1)
    is_current_month = F.col("usage_date") >= month_start
    accounts = (
        read_table(spark, data_dir, "cost_lines")
        .filter(F.col("usage_date").between(prev_month_start, last_day))
        .select("line_id", "account", "usage_date", "billed")
        .distinct()
        .groupBy("account")
        .agg(
            F.sum(F.when(~is_current_month, F.col("billed"))).alias("budget"),
            sum_or_zero(F.when(is_current_month, F.col("billed"))).alias("so_far"),
        )
        .filter(F.col("budget") > 0)
    )
    days_by_basis = {
        "actual": last_day.day,
        "forecast": monthrange(last_day.year, last_day.month)[1],
    }
    # Cross-multiply the decimals to avoid rounding errors when spend is exactly at a threshold.
    alerts = collect_matching_values(
        (
            F.col("so_far") * (100 * days)
            >= F.col("budget") * (threshold * last_day.day),
            F.struct(
                F.lit(basis).alias("basis"),
                F.lit(threshold).alias("threshold_pct"),
                F.lit(days).alias("days"),
            ),
        )
        for basis, days in days_by_basis.items()
        for threshold in thresholds_pct
    )
    spend = (F.col("so_far") * F.col("days")).cast("double") / last_day.day
    return accounts.select("*", F.inline(alerts)).select(
        "account", "basis", "threshold_pct", "budget", spend.alias("spend")
    )
