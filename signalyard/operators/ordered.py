"""Skew-resistant window calculations over ordered groups of any size.

A window partitioned by key sorts each entire group in a single task. This module splits each group into
contiguous slices instead. Slices are scanned independently, and only one summary row per slice goes
through the per-key window that computes the value carried over from the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, to_column
from signalyard.workspace import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation, split into a slice-local value and a value carried over from other slices.

    within: computes the local value, given the window over one slice's rows.
    summary: aggregates one slice, given the rows' sort key.
    inherited: computes a slice's carry-over, given the summaries and the window over the group's slices.
    combine: merges the ``within`` and ``inherited`` values into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    inherited: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def _cumulative_window(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return the cumulative sum of ``value`` through the current row, treating nulls as zero."""
    return WindowMeasure(
        within=lambda rows: F.sum(value).over(_cumulative_window(rows, 0)),
        summary=lambda order: F.sum(value),
        inherited=lambda summary, slices: F.sum(summary).over(
            _cumulative_window(slices, -1)
        ),
        combine=lambda local, carried: F.coalesce(local, F.lit(0))
        + F.coalesce(carried, F.lit(0)),
    )


def position() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_total(value: ColumnOrName) -> WindowMeasure:
    """Return the sum of ``value`` over the entire group."""
    return WindowMeasure(
        within=lambda rows: F.lit(None),
        summary=lambda order: F.sum(value),
        inherited=lambda summary, slices: F.sum(summary).over(
            _cumulative_window(slices, Window.unboundedFollowing)
        ),
    )


def last_non_null(value: ColumnOrName) -> WindowMeasure:
    """Return the last non-null ``value`` through the current row (forward fill)."""
    return WindowMeasure(
        within=lambda rows: F.last(value, ignorenulls=True).over(
            _cumulative_window(rows, 0)
        ),
        summary=lambda order: F.max_by(value, F.when(F.isnotnull(value), order)),
        inherited=lambda summary, slices: F.last(summary, ignorenulls=True).over(
            _cumulative_window(slices, -1)
        ),
    )


def previous_row(*col_names: str) -> WindowMeasure:
    """Return a struct of the given columns from the previous row. It is null only for a group's first row."""
    return WindowMeasure(
        within=lambda rows: F.lag(F.struct(*col_names)).over(rows),
        summary=lambda order: F.max_by(F.struct(*col_names), order),
        inherited=lambda summary, slices: F.lag(summary).over(slices),
    )


def with_range_slices(
    rows: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Range-partition the rows by ``order`` into roughly equal slices and add the slice ID as ``output_col``.

    The range boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(output_col, F.spark_partition_id())
    )


def ordered_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slices: Column | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each ``keys`` group in ascending ``order``.

    ``slices`` must be non-decreasing in ``order``, such as a timestamp truncated to the hour. If omitted, the
    rows are range-partitioned and checkpointed, which balances any distribution at the cost of an extra pass.
    """
    sliced_df = (
        with_range_slices(rows, [*keys, *order], "_slice")
        if slices is None
        else rows.withColumn("_slice", slices)
    )
    # Use one struct as both window and join key, so null keys match and the join reuses the window's shuffle and sort.
    sliced_df = sliced_df.withColumn("_slice", F.struct(*keys, "_slice"))
    slice_window = Window.partitionBy("_slice").orderBy(*order)
    group_window = Window.partitionBy(*(f"_slice.{key}" for key in keys)).orderBy(
        "_slice._slice"
    )
    sort_key = F.struct(
        *(
            to_column(sort_col).alias(f"_{index}")
            for index, sort_col in enumerate(order)
        )
    )

    local_df = sliced_df.withColumns(
        {name: measure.within(slice_window) for name, measure in measures.items()}
    )
    carry_measures = {f"_carried_{name}": measure for name, measure in measures.items()}
    carry_df = (
        sliced_df.groupBy("_slice")
        .agg(
            *(
                measure.summary(sort_key).alias(name)
                for name, measure in carry_measures.items()
            )
        )
        .withColumns(
            {
                name: measure.inherited(F.col(name), group_window)
                for name, measure in carry_measures.items()
            }
        )
    )
    result_cols = {
        name: measure.combine(F.col(name), F.col(f"_carried_{name}"))
        for name, measure in measures.items()
    }
    return (
        local_df.join(carry_df.hint("merge"), "_slice")
        .withColumns(result_cols)
        .drop("_slice", *carry_measures)
    )
