"""Jobs that load staged order lines into fact and reporting tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import first_matching_label
from signalyard.functions.numbers import zero_pad
from signalyard.functions.text import lower, substring_after
from signalyard.functions.times import to_date_key
from signalyard.operators import dml
from signalyard.operators.dimensions import with_surrogate_keys
from signalyard.operators.ranking import latest_per_key
from signalyard.sources import lake
from signalyard.sources.catalog import read_table
from signalyard.workspace import cached, resolve_output_dir

# Maps each dimension to the staged order column that holds its business key.
DIMENSION_JOIN_KEYS = {
    "customer": "cust_no",
    "product": "product_id",
    "store": "store_id",
}
ORDER_LINE_KEYS = ["order_number", "line_item"]
MEASURE_COLUMNS = ["quantity", "unit_price", "discount", "tax", "amount"]

_TARGET_COLUMNS = [*ORDER_LINE_KEYS, "stage_id", "quantity", "amount", "modified_at"]
RECENCY_COLUMNS = ["modified_at", "stage_id"]


def as_facts(order_lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Convert order lines to fact rows, replacing the order date and business keys with surrogate keys."""
    return with_surrogate_keys(order_lines, dimension, DIMENSION_JOIN_KEYS).select(
        "stage_id",
        to_date_key("order_date").alias("date_key"),
        *(f"{dim_name}_key" for dim_name in DIMENSION_JOIN_KEYS),
        *ORDER_LINE_KEYS,
        *MEASURE_COLUMNS,
    )


def fact_load_with_key_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Append the staged order lines that are not yet in ``fact_sales``.

    A line with an out-of-range date or an unknown business key is still loaded, with that key set to null.
    """
    out = resolve_output_dir(spark, "fact_load_with_key_lookup", out_dir)
    order_date = F.col("order_date")
    order_lines = read_table(spark, data_dir, "stage_orders").withColumn(
        "order_date", F.when(order_date.between(first_day, last_day), order_date)
    )
    facts = as_facts(order_lines, read_table(spark, data_dir, "dim_members"))
    return lake.append_new_rows(facts, f"{out}/fact_sales", ["stage_id"])


def full_load(target: lake.SnapshotTable, order_lines: DataFrame) -> DataFrame:
    """Overwrite the target with the latest version of every order line."""
    latest = latest_per_key(
        order_lines.select(*_TARGET_COLUMNS), ORDER_LINE_KEYS, RECENCY_COLUMNS
    )
    return target.write(latest.withColumn("load_run", F.lit(1)))


def incremental_load(
    target: lake.SnapshotTable, order_lines: DataFrame, run: int
) -> DataFrame:
    """Upsert the order lines modified after the high-water mark.

    The watermark is the target's own maximum ``modified_at``. It therefore advances in the same atomic
    write as the rows, so a failure between writes cannot leave it ahead of the data.
    """
    existing = target.read()
    watermark = lake.get_max_value(existing, F.unix_micros("modified_at"))
    modified = (
        order_lines
        if watermark is None
        else order_lines.filter(
            F.col("modified_at") > F.timestamp_micros(F.lit(watermark))
        )
    )
    changes = modified.select(*_TARGET_COLUMNS, F.lit(run).alias("load_run"))
    return target.write(dml.upsert(existing, changes, ORDER_LINE_KEYS, RECENCY_COLUMNS))


def incremental_order_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    full_load_cutoff: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc),
    run: int = 2,
) -> DataFrame:
    """Incrementally load staged order lines into the ``orders`` table.

    A new target first gets a full load of the lines staged before ``full_load_cutoff``. Lines staged at or
    after the cutoff are loaded incrementally and tagged with ``run``.
    """
    target = lake.SnapshotTable(
        spark, f"{resolve_output_dir(spark, 'incremental_order_load', out_dir)}/orders"
    )
    order_lines = read_table(spark, data_dir, "stage_orders")
    is_before_cutoff = F.col("loaded_at") < full_load_cutoff
    if not target.version:
        full_load(target, order_lines.filter(is_before_cutoff))
    return incremental_load(target, order_lines.filter(~is_before_cutoff), run)


def order_dataflow_shaping(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    append_to: Collection[str] = (),
    large_amount_threshold: int = 1000,
    due_days: int = 30,
) -> DataFrame:
    """Clean staged order lines for reporting and route each to the table for its ``branch``.

    Branches listed in ``append_to`` are appended to; the others are overwritten.
    """
    out = resolve_output_dir(spark, "order_dataflow_shaping", out_dir)
    normalized_channel = lower(F.trim("channel"))
    channel = F.when(~normalized_channel.isin("", "n/a"), normalized_channel)
    branch_conditions = {
        "incomplete": F.isnull("amount") | F.isnull("quantity"),
        "returns": F.col("quantity") < 0,
        "large": F.col("amount") >= large_amount_threshold,
        "regular": F.lit(True),
    }
    list_total = (F.col("unit_price") * F.col("quantity")).cast("double")
    transformed = (
        read_table(spark, data_dir, "stage_orders")
        .select(
            "stage_id",
            F.substring_index(channel, "/", 1).alias("medium"),
            substring_after(channel, "/").alias("area"),
            F.concat(
                zero_pad("order_number", 8), F.lit("-"), zero_pad("line_item", 3)
            ).alias("line_ref"),
            F.date_format("order_date", "dd/MM/yyyy").alias("order_day"),
            F.date_add("order_date", due_days).alias("due_on"),
            F.try_divide((100 * F.col("discount")).cast("double"), list_total).alias(
                "discount_pct"
            ),
            first_matching_label(branch_conditions).alias("branch"),
        )
        .replace("tel", "phone", "medium")
    )
    result = transformed.limit(0)
    with cached(transformed):
        for branch in branch_conditions:
            write = lake.append if branch in append_to else lake.overwrite
            result = result.unionByName(
                write(transformed.filter(F.col("branch") == branch), f"{out}/{branch}")
            )
    return result
