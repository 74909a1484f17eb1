"""Slowly changing dimensions (SCD), surrogate key lookups and the date dimension."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.times import to_date_key
from signalyard.operators import dml
from signalyard.operators.joins import skew_join
from signalyard.operators.ordered import (
    ordered_scan,
    position,
    previous_row,
    with_range_slices,
)
from signalyard.operators.ranking import latest_per_key, with_new_keys
from signalyard.workspace import materialize

BUSINESS_KEY = ["dim_name", "source_key"]
ATTRIBUTES = ["member_name", "category", "list_price"]
OPEN_END_DATE = date(9999, 12, 31)


def get_latest_changes(staged: DataFrame) -> DataFrame:
    """Return the attributes of the latest staged change for each business key."""
    latest = latest_per_key(
        staged.dropna(subset=BUSINESS_KEY), BUSINESS_KEY, ["changed_at", "change_id"]
    )
    return latest.select(*BUSINESS_KEY, *ATTRIBUTES)


def apply_scd_type1(
    dimension: DataFrame, changes: DataFrame, last_key: int
) -> DataFrame:
    """Apply SCD Type 1: keep one member per business key, overwrite changed attributes and insert new keys."""
    members = latest_per_key(dimension, BUSINESS_KEY, ["member_key"])
    existing = members.select(
        *BUSINESS_KEY, "member_key", F.struct(*ATTRIBUTES).alias("stored")
    )
    staged = changes.select(*BUSINESS_KEY, F.struct(*ATTRIBUTES).alias("staged"))
    merged = materialize(
        existing.join(staged, BUSINESS_KEY, "full")
        .withColumn("current", F.coalesce("staged", "stored"))
        .select("member_key", *BUSINESS_KEY, "current.*")
    )
    is_new = F.isnull("member_key")
    return merged.filter(~is_new).unionByName(
        with_new_keys(merged.filter(is_new), BUSINESS_KEY, "member_key", last_key)
    )


def apply_scd_type2(
    dimension: DataFrame, changes: DataFrame, load_date: date, last_key: int
) -> DataFrame:
    """Apply SCD Type 2: expire the active versions of each member whose attributes changed and insert a new one."""
    active = latest_per_key(dimension.filter("is_active"), BUSINESS_KEY, ["member_key"])
    new_or_changed = materialize(
        changes.join(
            active.select(*BUSINESS_KEY, F.struct(*ATTRIBUTES).alias("active")),
            BUSINESS_KEY,
            "left",
        )
        .filter(~F.col("active").eqNullSafe(F.struct(*ATTRIBUTES)))
        .drop("active")
    )
    superseded = new_or_changed.select(*BUSINESS_KEY, F.lit(True).alias("superseded"))
    updated_dimension = dml.update(
        skew_join(dimension, superseded, BUSINESS_KEY, "left"),
        F.col("superseded") & F.col("is_active"),
        {"end_date": F.lit(load_date), "is_active": F.lit(False)},
    )
    new_versions = with_new_keys(
        new_or_changed, BUSINESS_KEY, "member_key", last_key
    ).withColumns(
        {
            "start_date": F.lit(load_date),
            "end_date": F.lit(OPEN_END_DATE),
            "is_active": F.lit(True),
        }
    )
    return dml.insert(updated_dimension, new_versions).select(*dimension.columns)


def build_scd_type6_versions(
    states: DataFrame, keys: Sequence[str], order_by: Sequence[str], attribute: str
) -> DataFrame:
    """Build SCD Type 6 history, with one row per period in which ``attribute`` was unchanged.

    ``states`` holds each key's successive states with their ``valid_from`` dates. Each version gets
    ``version_no``, ``valid_to``, ``previous_<attribute>``, ``current_<attribute>`` and ``is_current``.
    """
    keys, slice_id = list(keys), F.col("share")
    sliced = with_range_slices(states, [*keys, *order_by], "share")
    version_starts = ordered_scan(
        sliced, keys, order_by, slice_id, before=previous_row(attribute)
    ).filter(
        F.isnull("before") | ~F.col("before")[attribute].eqNullSafe(F.col(attribute))
    )
    versions = materialize(
        ordered_scan(
            materialize(version_starts), keys, order_by, slice_id, version_no=position()
        )
    )
    end_dates = versions.select(
        *keys,
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("ends"),
    )
    current_values = versions.groupBy(*keys).agg(
        F.max_by(attribute, "version_no").alias(f"current_{attribute}")
    )
    return (
        skew_join(versions, current_values, keys)
        .join(end_dates, [*keys, "version_no"], "left")
        .select(
            *keys,
            F.col("version_no").cast("int"),
            attribute,
            F.col("before")[attribute].alias(f"previous_{attribute}"),
            f"current_{attribute}",
            "valid_from",
            F.coalesce("ends", F.lit(OPEN_END_DATE)).alias("valid_to"),
            F.isnull("ends").alias("is_current"),
        )
    )


def with_surrogate_keys(
    facts: DataFrame, dimension: DataFrame, key_columns: Mapping[str, str]
) -> DataFrame:
    """Add ``<dimension>_key`` for each entry of ``key_columns``, which maps dimension names to business key columns.

    A business key resolves to the surrogate key of its latest version, or null if it has no match.
    """
    for dim_name, business_key in key_columns.items():
        latest_keys = (
            dimension.filter(F.col("dim_name") == dim_name)
            .groupBy(F.col("source_key").alias(business_key))
            .agg(F.max("member_key").alias(f"{dim_name}_key"))
        )
        facts = skew_join(facts, latest_keys, [business_key], "left")
    return facts


def build_date_dimension(df: DataFrame, date_column: str) -> DataFrame:
    """Build a date dimension with every day of each year that occurs in ``date_column``."""
    year_starts = df.select(F.trunc(date_column, "year").alias("first")).distinct()
    days = year_starts.select(
        F.explode(F.sequence("first", F.last_day(F.add_months("first", 11)))).alias(
            "date"
        )
    )
    return days.select(
        to_date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
    )
