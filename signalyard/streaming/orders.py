"""Tables maintained incrementally from the append-only table of staged order lines."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import is_true
from signalyard.sources import folders
from signalyard.streaming.runner import StreamJob, StreamSettings
from signalyard.workspace import resolve_output_dir

STORE_DAY_KEYS = ["store_id", "order_date"]


def table_stream_to_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Append newly staged order lines with a non-null date and amount to ``gross_lines``."""
    job = StreamJob(spark, "table_stream_to_table", data_dir, out_dir, settings)
    order_lines = (
        job.source("stage_orders")
        .filter(F.isnotnull("amount") & F.isnotnull("order_date"))
        .select(
            "stage_id",
            "order_number",
            "order_date",
            (F.col("amount") + F.coalesce("tax", F.lit(0))).alias("gross"),
            is_true(F.col("quantity") < 0).alias("is_return"),
        )
    )
    return job.append_to("gross_lines", order_lines)


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*STORE_DAY_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("order_lines", "amounts", "units")),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.max("max_amount").alias("max_amount"),
    )


def materialized_daily_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    full_refresh: bool = False,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Incrementally maintain a ``summary`` per store and day by merging in newly staged order lines.

    ``full_refresh`` rebuilds it from all order lines as a new generation, which subsequent runs then update.
    """
    base_dir = resolve_output_dir(spark, "materialized_daily_summary", out_dir)
    next_generation = next(
        n for n in count() if not folders.exists(spark, f"{base_dir}/generation={n}")
    )
    generation = next_generation if full_refresh else max(next_generation - 1, 0)
    job = StreamJob(
        spark,
        "materialized_daily_summary",
        data_dir,
        f"{base_dir}/generation={generation}",
        settings,
    )
    order_lines = job.source("stage_orders").select(
        *STORE_DAY_KEYS,
        F.lit(1).cast("long").alias("order_lines"),
        F.col("quantity").cast("long").alias("units"),
        F.col("amount").cast("decimal(22,2)").alias("revenue"),
        F.col("amount").alias("max_amount"),
        F.isnotnull("amount").cast("long").alias("amounts"),
    )
    summary = job.keyed("summary", order_lines.schema, STORE_DAY_KEYS)
    job.each_batch(
        order_lines,
        lambda batch, batch_id: summary.merge(batch, _merge_summaries, batch_id),
    )
    avg_amount = F.try_divide(F.col("revenue").cast("double"), "amounts")
    return summary.read().withColumn("avg_amount", avg_amount).drop("amounts")
