"""Object lifecycle and access key rotation checks, based on an account's inventory and credential reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import clock
from signalyard.functions.columns import first_match
from signalyard.functions.numbers import parse_size, sum_or_zero
from signalyard.functions.times import parse_iso_date
from signalyard.sources import lake
from signalyard.sources.files import parse_unquoted_csv, read_shipped_lines
from signalyard.workspace import resolve_output_dir


class LifecycleRule(NamedTuple):
    prefix: str
    from_age_days: int
    action: str


# Logs move to colder storage after 30 and 90 days, and backups are retained for 30. The first matching rule applies.
LIFECYCLE_RULES = (
    LifecycleRule("logs/", 90, "GLACIER"),
    LifecycleRule("logs/", 30, "STANDARD_IA"),
    LifecycleRule("backups/", 31, "EXPIRE"),
)


def object_lifecycle_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date | None = None,
    rules: Sequence[LifecycleRule] = LIFECYCLE_RULES,
) -> DataFrame:
    """Write each object's lifecycle action to ``actions``, and return a summary by top-level folder and action."""
    today = today or clock.today()
    output_dir = resolve_output_dir(spark, "object_lifecycle_plan", out_dir)
    key = F.col("object_key")
    age_days = F.col("age_days")
    action = first_match(
        (
            (
                key.startswith(rule.prefix) & (age_days >= rule.from_age_days),
                rule.action,
            )
            for rule in rules
        ),
        "KEEP",
    )
    objects = parse_unquoted_csv(
        read_shipped_lines(spark, data_dir, "inventory"),
        ["object_key", "size", "modified"],
    ).select(
        "file_path",
        "line_no",
        key,
        parse_size("size").alias("size_bytes"),
        F.datediff(F.lit(today), parse_iso_date("modified")).alias("age_days"),
    )
    size_desc_order = F.when(
        F.isnotnull("size_bytes"), F.struct(-F.col("size_bytes"), key)
    )
    return (
        lake.overwrite(objects.withColumn("action", action), f"{output_dir}/actions")
        .groupBy(F.substring_index(key, "/", 1).alias("top_folder"), "action")
        .agg(
            F.count("*").alias("objects"),
            sum_or_zero("size_bytes").alias("total_bytes"),
            F.min_by(key, size_desc_order).alias("largest_key"),
        )
    )


def stale_access_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date | None = None,
    rotate_after_days: int = 90,
) -> DataFrame:
    """List the access keys that are due for rotation, whether or not they are active."""
    today = today or clock.today()
    fields = ["user_name", "key_id", "status"]
    created_date = parse_iso_date("created")
    return (
        parse_unquoted_csv(
            read_shipped_lines(spark, data_dir, "access_keys"), [*fields, "created"]
        )
        .select(
            "file_path",
            "line_no",
            *fields,
            F.datediff(F.lit(today), created_date).alias("age_days"),
            F.date_add(created_date, rotate_after_days).alias("due_on"),
        )
        .filter(F.col("due_on") <= today)
        .withColumn(
            "urgency",
            F.when(F.col("due_on") == today, "Due today").otherwise("Overdue"),
        )
    )
