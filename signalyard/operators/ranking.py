"""Top-N, ranking and row numbering without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, to_column
from signalyard.functions.numbers import magnitude_bucket
from signalyard.operators.joins import null_safe_skew_join
from signalyard.operators.ordered import (
    group_total,
    ordered_scan,
    position,
    running_sum,
)

NUMBERING_SLICES = 4096


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies the limit map-side, so a skewed group shuffles at most ``count`` rows per task.
    """
    numbered_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered_df.filter(F.col(rank_col) <= count)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key by ``recency_cols``, treating nulls as oldest."""
    newest_first = [F.desc_nulls_last(name) for name in recency_cols]
    return top_per_group(df, keys, newest_first, 1, "_place").drop("_place")


def with_value_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_col: str,
    dense_rank_col: str | None = None,
) -> DataFrame:
    """Add SQL ``RANK`` (and optionally ``DENSE_RANK``) by descending ``value_col``. Nulls tie for last.

    Only distinct values are ranked, so the ranking cost does not grow with the number of tied rows.
    """
    is_null = F.isnull(value_col)
    negated_value = -F.col(value_col)
    ranked_values = ordered_scan(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_ties")),
        keys,
        [is_null, negated_value],
        F.struct(is_null.alias("last"), magnitude_bucket(negated_value).alias("size")),
        _through=running_sum("_ties"),
        _level=position(),
    )
    rank_exprs = [(F.col("_through") - F.col("_ties") + 1).alias(rank_col)]
    if dense_rank_col:
        rank_exprs.append(F.col("_level").alias(dense_rank_col))
    return null_safe_skew_join(
        df, ranked_values.select(*keys, value_col, *rank_exprs), [*keys, value_col]
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``row_no``, the 1-based row number in ascending ``order``, and ``group_rows``, the group's row count."""
    return ordered_scan(
        df, keys, order, row_no=position(), group_rows=group_total(F.lit(1))
    )


def ntile_bucket(
    row_no: ColumnOrName, group_rows: ColumnOrName, num_buckets: int
) -> Column:
    """Compute SQL ``NTILE`` from a row number. Bucket sizes differ by at most one, with larger buckets first."""
    offset = to_column(row_no) - 1
    bucket_size = F.floor(to_column(group_rows) / num_buckets)
    remainder = to_column(group_rows) - bucket_size * num_buckets
    in_larger_bucket = offset < remainder * (bucket_size + 1)
    index = F.when(in_larger_bucket, offset / (bucket_size + 1)).otherwise(
        F.try_divide(offset - remainder, bucket_size)
    )
    return (F.floor(index) + 1).cast("int")


def with_new_keys(
    df: DataFrame, natural_keys: Sequence[str], key_col: str, above: int
) -> DataFrame:
    """Assign consecutive surrogate keys starting at ``above + 1``. The same input always gets the same keys."""
    hash_bucket = F.pmod(F.xxhash64(*natural_keys), F.lit(NUMBERING_SLICES))
    numbered_df = ordered_scan(
        df, [], [hash_bucket, *natural_keys], hash_bucket, _number=position()
    )
    return numbered_df.withColumn(key_col, F.col("_number") + above).drop("_number")
