"""Date and timestamp parsing, binning and arithmetic. Sessions run in UTC (see ``signalyard.configure``)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, to_column

MICROS_PER_SECOND = 1_000_000

_ISO_DATE = r"\d{4}-\d\d-\d\d"
_ISO_TIME = r"\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"
_SECONDS_POSITION = len("yyyy-MM-ddTHH:mm") + 1


def iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Returns null for any other input."""
    text = to_column(text)
    # Spark's cast only accepts a time zone after the seconds field, so insert the seconds if they are missing.
    has_seconds = F.substring(text, _SECONDS_POSITION, 1) == ":"
    normalized = F.when(has_seconds, text).otherwise(
        F.overlay(text, F.lit(":00"), _SECONDS_POSITION, 0)
    )
    return F.when(
        text.rlike(rf"\A{_ISO_DATE}T{_ISO_TIME}\z"), normalized.try_cast("timestamp")
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date. Returns null for any other input."""
    text = to_column(text)
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def bin_start(timestamp: ColumnOrName, width_s: int | Column) -> Column:
    """Round ``timestamp`` down to a multiple of ``width_s`` seconds since the epoch."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(width_s)))


def add_seconds(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in milliseconds. The result may be fractional or negative."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1000


def to_date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer ``yyyymmdd`` key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def age_in_years(birth_date: ColumnOrName, as_of: date) -> Column:
    """Return the age in completed years on ``as_of``. A 29 February birthday falls on 1 March in non-leap years."""
    return F.floor((to_date_key(F.lit(as_of)) - to_date_key(birth_date)) / 10000).cast(
        "int"
    )
