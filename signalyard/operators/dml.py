"""SQL DML statements as DataFrame transformations that return a table's updated rows.

Writing the result as a new version of a ``SnapshotTable`` commits several statements atomically.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import is_true
from signalyard.operators import sizing
from signalyard.operators.ranking import latest_per_key
from signalyard.workspace import spill


def insert(target: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append ``new_rows`` to ``target``. Columns missing from either side are filled with null."""
    return target.unionByName(new_rows, allowMissingColumns=True)


def update(
    target: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Set columns where ``condition`` is true; every assignment is evaluated against the original row."""
    return target.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def delete(target: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows where ``condition`` is true; rows where it is null are kept."""
    return target.filter(~is_true(condition))


def split_unaffected_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into rows that ``changes`` cannot affect and rows that have to be merged with them.

    When the changed keys are few enough to broadcast, the unaffected rows are copied without a shuffle.
    Otherwise splitting would cost more than it saves, and all rows are returned in the second DataFrame.
    """
    if not sizing.is_small(target):
        changed_keys = spill(
            changes.select(F.struct(*keys).alias("_changed")).distinct()
        )
        if sizing.fits_broadcast(changed_keys):
            is_changed = F.struct(*keys) == F.col("_changed")
            return target.join(changed_keys, is_changed, "left_anti"), target.join(
                changed_keys, is_changed, "left_semi"
            )
    return target.limit(0), target


def upsert(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge ``changes`` into ``target``, keeping the latest row per key according to ``order_by``."""
    unaffected, affected = split_unaffected_rows(target, changes, keys)
    return insert(unaffected, latest_per_key(insert(affected, changes), keys, order_by))
