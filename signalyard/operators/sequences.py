"""Order-dependent metrics per key, computed without collecting all of a key's events in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.clock import MINUTE
from signalyard.functions.columns import is_true
from signalyard.functions.times import MICROS_PER_SECOND, bin_start, add_seconds
from signalyard.operators import sizing
from signalyard.operators.ordered import WindowMeasure, ordered_scan, previous_row

BLOCK_SLICES = 256


def _sum_with_ties(value: Column, descending: bool) -> WindowMeasure:
    """Build a running sum of ``value`` in ascending or ``descending`` order of ``offset``, including tied rows."""
    order = F.desc("offset") if descending else F.asc("offset")
    frame_bounds = (
        (1, Window.unboundedFollowing)
        if descending
        else (Window.unboundedPreceding, -1)
    )
    return WindowMeasure(
        within=lambda row_window: F.coalesce(
            F.sum(value).over(row_window.orderBy(order)), F.lit(0)
        ),
        summary=lambda _: F.sum(value),
        inherited=lambda summary, slice_window: F.coalesce(
            F.sum(summary).over(slice_window.rowsBetween(*frame_bounds)), F.lit(0)
        ),
        combine=lambda local_sum, carried_sum: local_sum + carried_sum,
    )


def with_trailing_mean(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str,
    span_s: int,
) -> DataFrame:
    """Add ``window_events`` and ``moving_avg`` over each key's trailing ``span_s`` seconds, both ends inclusive.

    Time is split into blocks of one span, so a window is the head of its own block plus the tail of the
    previous block. Each event is duplicated into the next block, and both parts are running sums. A sliding
    frame would be recomputed for every event and would keep a hot key in one task. For large inputs each
    block is scanned in slices, so even a key's burst within one span is spread across tasks.
    """
    span_micros = span_s * MICROS_PER_SECOND
    event_micros = F.unix_micros(time_column)
    is_copy = F.col("is_echo")
    offset = F.pmod(event_micros, F.lit(span_micros))
    expanded_df = events.withColumn(
        "is_echo", F.explode(F.array(F.lit(False), F.lit(True)))
    ).withColumns(
        {
            "block": F.floor(event_micros / span_micros) + is_copy.cast("int"),
            "offset": offset,
        }
    )
    sum_inputs = {
        "count": F.lit(1),
        "numbers": F.isnotnull(value_column).cast("int"),
        "total": F.col(value_column),
    }
    running_sums = {
        f"head_{name}": _sum_with_ties(F.when(~is_copy, value), False)
        for name, value in sum_inputs.items()
    }
    running_sums |= {
        f"tail_{name}": _sum_with_ties(F.when(is_copy, value), True)
        for name, value in sum_inputs.items()
    }
    if sizing.is_small(events):
        expanded_df = expanded_df.withColumns(
            {
                name: measure.within(Window.partitionBy(*keys, "block"))
                for name, measure in running_sums.items()
            }
        )
    else:
        expanded_df = ordered_scan(
            expanded_df,
            [*keys, "block"],
            ["offset"],
            F.floor(F.col("offset") * BLOCK_SLICES / span_micros),
            **running_sums,
        )
    event_count, non_null_count, total = (
        F.col(f"head_{name}") + F.col(f"tail_{name}") for name in sum_inputs
    )
    metrics = {
        "window_events": event_count,
        "moving_avg": F.try_divide(total, non_null_count),
    }
    return (
        expanded_df.withColumns(metrics)
        .filter(~is_copy)
        .select(*events.columns, *metrics)
    )


def merge_sessions(spans: DataFrame, keys: Sequence[str], gap_s: int) -> DataFrame:
    """Merge ``session_start`` to ``session_end`` intervals that are at most ``gap_s`` seconds apart.

    All other non-key columns are summed. A span may be a single event or an existing session, so sessions can
    be extended incrementally. Spans that start in the same ``gap_s``-wide time bucket always merge, so they are
    pre-aggregated, leaving at most one row per bucket for the per-key window.
    """
    totals = [
        F.sum(name).alias(name)
        for name in spans.columns
        if name not in (*keys, "session_start", "session_end")
    ]
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *totals,
    ]
    key_window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, bin_start("session_start", gap_s).alias("cell"))
        .agg(*aggregations)
        .withColumn(
            "opens", F.col("session_start") > add_seconds(max_previous_end, gap_s)
        )
        .withColumn("session", F.count_if("opens").over(key_window))
        .groupBy(*keys, "session")
        .agg(*aggregations)
        .drop("session")
    )


def find_threshold_crossings(
    readings: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return the readings at which a key's value crosses the threshold, with ``direction`` ``above`` or ``below``.

    Readings with the same key and ``ts`` are deduplicated to their maximum. Every key starts below the threshold.
    """
    deduplicated = readings.groupBy(*keys, "ts").agg(F.max("reading").alias("reading"))
    is_above = F.col("reading") > threshold
    was_above = is_true(F.col("before.reading") > threshold)
    return (
        ordered_scan(
            deduplicated,
            keys,
            ["ts"],
            bin_start("ts", 10 * MINUTE),
            before=previous_row("reading"),
        )
        .filter(is_above != was_above)
        .select(
            *keys,
            "ts",
            F.when(is_above, "above").otherwise("below").alias("direction"),
            "reading",
            F.col("before.reading").alias("previous_reading"),
        )
    )


def volatility(
    prices: DataFrame, keys: Sequence[str], order_by: Sequence[str], price_column: str
) -> DataFrame:
    """Return the number of ``observations`` and the population standard deviation of log returns per key.

    The ``volatility`` is 0 for a single observation, and otherwise null if any price is null or not positive.
    """
    log_return = F.ln(price_column) - F.ln(F.col("before")[price_column])
    observations = F.count("*")
    stddev = F.when(observations < 2, 0.0).when(
        F.count(F.ln(price_column)) == observations, F.stddev_pop(log_return)
    )
    lagged_prices = ordered_scan(
        prices, keys, order_by, before=previous_row(price_column)
    )
    return lagged_prices.groupBy(*keys).agg(
        observations.alias("observations"), stddev.alias("volatility")
    )
