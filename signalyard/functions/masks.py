"""Dynamic data masking. A mask maps a column to the value shown to unprivileged users. Nulls are preserved."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.numbers import hash_fraction

Mask = Callable[[Column], Column]

# Placeholders for fully masked strings, numbers and dates, and the suffix for masked email addresses.
MASKED_TEXT = "XXXX"
MASKED_NUMBER = 0
MASKED_DATE = date(1900, 1, 1)
MASKED_EMAIL = "XXX@XXXX.com"


def constant_mask(replacement: Any) -> Mask:
    """Return a mask that replaces every non-null value with ``replacement``."""
    return lambda value: F.when(value.isNotNull(), F.lit(replacement))


def partial_mask(prefix_length: int, padding: str, suffix_length: int = 0) -> Mask:
    """Return a mask that exposes a non-overlapping prefix and suffix, with ``padding`` in between."""

    def mask(value: Column) -> Column:
        remainder = F.substr(value, F.lit(prefix_length + 1))
        return F.concat(
            F.left(value, F.lit(prefix_length)),
            F.lit(padding),
            F.right(remainder, F.lit(suffix_length)),
        )

    return mask


def email() -> Mask:
    """Return a mask that exposes only the first character of an email address."""
    return partial_mask(1, MASKED_EMAIL)


def year_only_mask() -> Mask:
    """Return a mask that truncates a date to 1 January of its year."""
    return lambda value: F.trunc(value, "year")


def random_integer_mask(low: int, high: int, row_key: str, seed: int = 0) -> Mask:
    """Return a mask that yields an integer in [``low``, ``high``] by hashing the row key, not the original value."""

    def mask(value: Column) -> Column:
        return F.when(
            value.isNotNull(),
            low + F.floor(hash_fraction(seed, row_key) * (high - low + 1)),
        ).cast("int")

    return mask
