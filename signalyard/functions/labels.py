"""Helpers for metric labels stored in the ``label_set`` map column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName


def label(name: str) -> Column:
    """Return a label's value for matching, or an empty string if the label is missing.

    Label matchers are ordinary column expressions: ``label("mode") != "idle"``,
    ``is_full_match(label("status"), "5..")``.
    """
    return F.coalesce(F.col("label_set")[name], F.lit(""))


def sorted_label_entries(labels: ColumnOrName = "label_set") -> Column:
    """Return the label entries sorted by name. Unlike a map, the result can be grouped and compared."""
    return F.sort_array(F.map_entries(labels))


def label_text(labels: ColumnOrName = "label_set") -> Column:
    """Format the labels as comma-separated ``name=value`` pairs, sorted by name."""
    pairs = F.transform(
        sorted_label_entries(labels),
        lambda pair: F.array_join(F.array(pair["key"], pair["value"]), "=", ""),
    )
    return F.array_join(pairs, ",")


def merge_labels(labels: Column, overrides: Column) -> Column:
    """Merge two label maps, with ``overrides`` taking precedence on duplicate keys."""
    return F.map_concat(
        F.map_filter(labels, lambda name, _: ~F.map_contains_key(overrides, name)),
        overrides,
    )
