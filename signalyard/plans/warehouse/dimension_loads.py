"""Jobs that merge staged changes into slowly changing dimensions (SCD)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import clock
from signalyard.operators.dimensions import (
    BUSINESS_KEY,
    apply_scd_type2,
    build_scd_type6_versions,
    get_latest_changes,
)
from signalyard.sources import lake
from signalyard.sources.catalog import read_table
from signalyard.workspace import resolve_output_dir


def dimension_scd2_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    load_date: date | None = None,
) -> DataFrame:
    """Atomically merge the staged changes into the SCD Type 2 table ``dimension``.

    The first run starts from ``dim_members`` and later runs from the stored table. Returns all
    versions; ``old_key`` is null for those inserted by this run.
    """
    load_date = load_date or clock.today()
    table = lake.SnapshotTable(
        spark, f"{resolve_output_dir(spark, 'dimension_scd2_load', out_dir)}/dimension"
    )
    existing = table.read_or(read_table(spark, data_dir, "dim_members"))
    max_key = lake.get_max_value(existing, "member_key") or 0
    changes = get_latest_changes(read_table(spark, data_dir, "stage_members"))
    merged = table.write(apply_scd_type2(existing, changes, load_date, max_key))
    old_key = F.when(F.col("member_key") <= max_key, F.col("member_key"))
    return merged.select(
        *BUSINESS_KEY, old_key.alias("old_key"), *merged.drop(*BUSINESS_KEY).columns
    )


def dimension_hybrid_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each member's SCD Type 6 category history, with the previous and current value on every version.

    Each member's latest version is written to ``current`` and its older versions to ``history``.
    """
    out = resolve_output_dir(spark, "dimension_hybrid_history", out_dir)

    def read_member_states(
        table: str, phase: int, time_col: str, tie_break_col: str
    ) -> DataFrame:
        return (
            read_table(spark, data_dir, table)
            .dropna(subset=["source_key", time_col])
            .select(
                *BUSINESS_KEY,
                "category",
                F.to_date(time_col).alias("valid_from"),
                F.lit(phase).alias("phase"),
                F.col(time_col).cast("timestamp").alias("at"),
                F.col(tie_break_col).alias("tie_break"),
            )
        )

    existing = read_member_states("dim_members", 0, "start_date", "member_key")
    staged = read_member_states(
        "stage_members", 1, "changed_at", "change_id"
    ).distinct()
    versions = build_scd_type6_versions(
        existing.unionByName(staged),
        BUSINESS_KEY,
        ["phase", "at", "tie_break"],
        "category",
    )

    def write_versions(table: str, is_current: bool) -> DataFrame:
        df = versions.filter(F.col("is_current") == is_current).drop("is_current")
        return lake.overwrite(df, f"{out}/{table}").withColumn("held_in", F.lit(table))

    return write_versions("current", True).unionByName(write_versions("history", False))
