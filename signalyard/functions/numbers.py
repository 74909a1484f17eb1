"""Strict number parsing and arithmetic that tolerates dirty input."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, to_column, first_match

# Bytes per size unit.
SIZE_UNITS = {"B": 1, "kB": 1000, "MB": 1000**2, "GB": 1000**3}


def finite(number: ColumnOrName) -> Column:
    """Return ``number``, or null if it is NaN or infinite."""
    return F.when(F.abs(number) < math.inf, to_column(number))


def ratio_or_zero(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient, or 0 if the divisor is zero or either operand is null."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def sum_or_zero(number: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or 0 if the group has no non-null values."""
    return F.coalesce(F.sum(number), F.lit(0))


def array_sum(integers: Column) -> Column:
    """Sum an integer array, ignoring null elements. Returns null only if the array itself is null."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(integers, zero, lambda acc, x: acc + F.coalesce(x, zero))


def _parse(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = to_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer that fits ``data_type``. Unlike a cast, rejects whitespace and fractions."""
    return _parse(text, r"[+-]?[0-9]+", data_type)


def parse_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse a plain decimal number. Returns null unless it fits the precision and scale without rounding."""
    return _parse(
        text, rf"[+-]?[0-9]+(\.[0-9]{{1,{scale}}}0*)?", f"decimal({precision},{scale})"
    )


def parse_unsigned_double(text: ColumnOrName) -> Column:
    """Parse digits with an optional fraction as a double. Signs, exponents and non-numeric text yield null."""
    return _parse(text, r"[0-9]+(\.[0-9]+)?", "double")


def parse_size(text: ColumnOrName) -> Column:
    """Parse a size such as ``86.3MB`` into whole bytes, using decimal arithmetic to avoid floating-point error."""
    pattern = rf"\A([0-9]+(?:\.[0-9]{{1,9}})?+)[0-9]*({'|'.join(SIZE_UNITS)})\z"
    amount = F.regexp_extract(text, pattern, 1).try_cast("decimal(27,9)")
    unit = F.regexp_extract(text, pattern, 2)
    multiplier = first_match((unit == name, size) for name, size in SIZE_UNITS.items())
    return F.floor(amount * multiplier.cast("decimal(10,0)")).try_cast("bigint")


def zero_pad(integer: ColumnOrName, width: int) -> Column:
    """Left-pad ``integer`` with zeros to at least ``width`` characters. Longer numbers are never truncated."""
    integer = to_column(integer)
    digits = integer.cast("string")
    # format_string is slow, so use it only for negative numbers, where the sign must precede the zeros.
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    return F.when(integer < 0, F.format_string(f"%0{width}d", integer)).otherwise(
        padded
    )


def hash_fraction(seed: int, *key_cols: ColumnOrName) -> Column:
    """Hash the key columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(2**53)


def magnitude_bucket(number: ColumnOrName) -> Column:
    """Return an order-preserving log-scale bucket index. Each bucket has a relative width of about 0.4%."""
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * 256)
