"""Select time series from raw samples and evaluate them on a regular time grid.

A series is identified by its metric, address and label set. The grid's steps ``T`` are the multiples of
``step_s``, and each has the lookback window ``(T - window_s, T]``.

Exploding every sample into every window that contains it would multiply the data twentyfold. Instead, a
sample is emitted only for the steps where it is the window's first or last sample, so the cost is
proportional to samples plus results. Series are partitioned into time blocks that overlap by one window,
which splits a long or hot series across tasks. The task count scales with the input size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.clock import HOUR, MINUTE
from signalyard.functions.labels import label_text
from signalyard.functions.numbers import finite
from signalyard.functions.times import MICROS_PER_SECOND, bin_start
from signalyard.operators.sizing import repartition_by_size
from signalyard.operators.timegrid import STEP_TASK_BYTES

SERIES_KEYS = ("metric", "address", "label_text")
WINDOWS_PER_BLOCK = 12

# On-disk bytes of samples per task. A sample takes a few bytes on disk, but is sorted with its full series key.
SAMPLE_TASK_BYTES = 2**20

# A series is assumed to continue past a window boundary that is less than this many average sample intervals away.
EXTRAPOLATION_THRESHOLD = 1.1


@dataclass(frozen=True)
class EvaluationGrid:
    """The evaluation interval and lookback window for rules."""

    step_s: int = 15
    window_s: int = 5 * MINUTE

    @property
    def step(self) -> int:
        return self.step_s * MICROS_PER_SECOND

    @property
    def window(self) -> int:
        return self.window_s * MICROS_PER_SECOND

    @property
    def block(self) -> int:
        return self.window * WINDOWS_PER_BLOCK


def is_metric(*names: str) -> Column:
    """Return a predicate that matches samples or series of the given metrics."""
    return F.col("metric").isin(*names)


def select_samples(
    samples: DataFrame, matcher: Column, labels: Sequence[str] = ()
) -> DataFrame:
    """Return the matching samples with a finite ``reading``, with their series keys and ``labels`` as columns.

    No deduplication is needed before grid evaluation, which uses the maximum reading per timestamp.
    """
    return samples.filter(matcher & finite("reading").isNotNull()).select(
        "metric",
        "address",
        label_text().alias("label_text"),
        *(F.col("label_set")[name].alias(name) for name in labels),
        "ts",
        "reading",
    )


def aggregate_by_series_and_time(
    df: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    *aggs: Column,
    task_bytes: int = SAMPLE_TASK_BYTES,
) -> DataFrame:
    """Aggregate in tasks of bounded size, partitioning by series and hour so that repeated keys compress well."""
    hourly = repartition_by_size(
        df.withColumn("_hour", bin_start(time_col, HOUR)),
        [*series_keys, "_hour"],
        task_bytes,
    )
    return hourly.groupBy(*series_keys, "_hour", time_col).agg(*aggs).drop("_hour")


def select_series(
    samples: DataFrame, matcher: Column, labels: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`select_samples` and deduplicate, keeping the maximum ``reading`` per series and ``ts``."""
    selected = select_samples(samples, matcher, labels)
    return aggregate_by_series_and_time(
        selected, [*SERIES_KEYS, *labels], "ts", F.max("reading").alias("reading")
    )


def _series_key_columns(series: DataFrame) -> list[str]:
    return [name for name in series.columns if name not in ("ts", "reading")]


def _assign_blocks(
    series: DataFrame, grid: EvaluationGrid
) -> tuple[DataFrame, list[str]]:
    """Replicate each sample to every block whose windows cover it. Return the rows and the block key columns."""
    series_keys = _series_key_columns(series)
    ts_us = F.unix_micros("ts")
    block_ids = F.sequence(
        F.floor(ts_us / grid.block), F.floor((ts_us + (grid.window - 1)) / grid.block)
    )
    df = series.select(
        *series_keys, ts_us.alias("at"), "reading", F.explode(block_ids).alias("block")
    )
    # A leading hash column lets the sort distinguish series without comparing their long string keys.
    df = df.withColumn("hash", F.xxhash64(*series_keys, "block"))
    block_keys = ["hash", *series_keys, "block"]
    return repartition_by_size(df, block_keys, SAMPLE_TASK_BYTES), block_keys


def _step_numbers(start: Column, end: Column, grid: EvaluationGrid) -> Column:
    """Return the numbers of the current block's steps that fall in ``[start, end)``."""
    block_start = F.col("block") * grid.block
    first_step = F.ceil(F.greatest(start, block_start) / grid.step)
    last_step = F.ceil(F.least(end, block_start + grid.block) / grid.step) - 1
    return F.when(first_step <= last_step, F.sequence(first_step, last_step))


def latest_readings(series: DataFrame, grid: EvaluationGrid) -> DataFrame:
    """Return the latest ``reading`` in the lookback window for each series and ``step_ts``."""
    df, block_keys = _assign_blocks(series, grid)
    ts_us = F.col("at")
    block_window = Window.partitionBy(*block_keys).orderBy("at", "reading")
    steps = _step_numbers(ts_us, F.least("next_at", ts_us + grid.window), grid)
    return (
        df.withColumn("next_at", F.lead(ts_us).over(block_window))
        .withColumn("step", F.explode(steps))
        .select(
            *_series_key_columns(series),
            F.timestamp_micros(F.col("step") * grid.step).alias("step_ts"),
            "reading",
        )
    )


def _extrapolate_increase(windows: DataFrame, grid: EvaluationGrid) -> DataFrame:
    """Extrapolate to the window bounds, or by half an average interval where the series appears to start or end."""
    increase = F.col("increase")
    span = F.col("last_at") - F.col("first_at")
    step_us = F.unix_micros("step_ts")
    avg_interval = span / F.col("gaps")
    time_to_start, time_to_end = (
        F.when(distance < EXTRAPOLATION_THRESHOLD * avg_interval, distance).otherwise(
            avg_interval / 2
        )
        for distance in (
            F.col("first_at") - (step_us - grid.window),
            step_us - F.col("last_at"),
        )
    )
    time_to_zero = F.when(
        F.col("first_reading") >= 0,
        F.try_divide(span * F.col("first_reading"), increase),
    )
    extrapolated = (
        increase * (span + F.least(time_to_start, time_to_zero) + time_to_end) / span
    )
    return windows.withColumns(
        {"increase": extrapolated, "rate": extrapolated / grid.window_s}
    )


def counter_windows(
    series: DataFrame, grid: EvaluationGrid, extrapolate: bool = False
) -> DataFrame:
    """Compute ``increase``, ``rate`` and ``instant_rate`` per series and ``step_ts`` with at least two samples.

    A decrease is a counter reset, and its delta is the new reading. Rates are per second between the window's
    first and last sample (the last two for ``instant_rate``). With ``extrapolate``, increase and rate are
    estimated for the whole window instead, but never back past the point where the counter would be zero.

    Time is bucketed into window-sized cells, so a window is a suffix of one cell plus a prefix of the next. Both
    are summed directly from deltas. Subtracting cumulative sums would lose precision after one very large delta.
    """
    df, block_keys = _assign_blocks(series, grid)
    series_keys = _series_key_columns(series)
    ts_us = F.col("at")
    reading = F.col("reading")
    block_window = Window.partitionBy(*block_keys).orderBy("cell", "at", "reading")
    cell_window = Window.partitionBy(*block_keys, "cell")
    prefix_window = cell_window.orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = cell_window.orderBy(F.desc("at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_reading = F.lag(reading).over(block_window)
    df = df.withColumn("cell", F.floor(ts_us / grid.window)).withColumn(
        "next_at", F.lead(ts_us).over(block_window)
    )
    df = df.filter(~ts_us.eqNullSafe(F.col("next_at"))).withColumns(
        {
            "previous_at": F.lag(ts_us).over(block_window),
            "next_at": F.lead(ts_us).over(block_window),
            "sample_no": F.row_number().over(block_window),
            "gain": F.when(reading < prev_reading, reading).otherwise(
                reading - prev_reading
            ),
        }
    )
    df = df.withColumns(
        {
            "head": F.sum(
                F.when(
                    F.col("previous_at") >= F.col("cell") * grid.window, F.col("gain")
                )
            ).over(prefix_window),
            "bridge": F.first("gain").over(prefix_window),
            "bridge_from": F.first("previous_at").over(prefix_window),
        }
    ).withColumn("tail", F.sum("gain").over(suffix_window))

    prev_expiry = F.col("previous_at") + grid.window
    empty_steps = F.array().cast("array<bigint>")
    closing_steps = _step_numbers(ts_us, F.least("next_at", prev_expiry), grid)
    opening_steps = _step_numbers(
        F.greatest("next_at", prev_expiry), ts_us + grid.window, grid
    )
    edges = df.withColumns(
        {
            "closes": F.coalesce(
                F.when(F.isnotnull("previous_at"), closing_steps), empty_steps
            ),
            "opens": F.coalesce(
                F.when(F.isnotnull("next_at"), opening_steps), empty_steps
            ),
        }
    ).withColumn("closing", F.size("closes"))

    is_last = F.col("edge") < F.col("closing")
    step_us = F.col("step") * grid.step
    in_prefix = step_us < (F.col("cell") + 1) * grid.window
    cross_cell_delta = F.when(
        F.col("bridge_from") > step_us - grid.window, F.col("bridge")
    ).otherwise(0.0)
    partial_sum = F.when(
        is_last & in_prefix, cross_cell_delta + F.coalesce("head", F.lit(0.0))
    ).when(~is_last & ~in_prefix, F.col("tail"))
    increase = F.sum(partial_sum)
    span_s = F.sum(F.when(is_last, ts_us).otherwise(-ts_us)) / MICROS_PER_SECOND
    last_interval_s = (ts_us - F.col("previous_at")) / MICROS_PER_SECOND
    windows = (
        edges.select(
            "*", F.posexplode(F.concat("closes", "opens")).alias("edge", "step")
        )
        .groupBy(*block_keys, F.timestamp_micros(step_us).alias("step_ts"))
        .agg(
            increase.alias("increase"),
            (increase / span_s).alias("rate"),
            F.max(F.when(is_last, F.col("gain") / last_interval_s)).alias(
                "instant_rate"
            ),
            F.min(ts_us).alias("first_at"),
            F.max(ts_us).alias("last_at"),
            F.min_by(reading, ts_us).alias("first_reading"),
            (F.max("sample_no") - F.min("sample_no")).alias("gaps"),
        )
    )
    result = _extrapolate_increase(windows, grid) if extrapolate else windows
    return result.select(*series_keys, "step_ts", "increase", "rate", "instant_rate")


def histogram_quantile(
    buckets: DataFrame, keys: Sequence[str], quantile: float, output_col: str
) -> DataFrame:
    """Estimate a quantile per key from the ``rate`` of cumulative buckets labelled ``le``.

    Interpolates linearly within the lowest bucket that reaches the quantile, or returns the highest finite
    bound if only ``+Inf`` does. Keys without a positive ``+Inf`` rate or without a finite bucket are dropped.
    """
    infinity = float("inf")
    bound = F.when(F.col("le") == "+Inf", infinity).otherwise(
        finite(F.col("le").try_cast("double"))
    )
    histograms = (
        repartition_by_size(
            buckets.select(*keys, bound.alias("bound"), "rate"), keys, STEP_TASK_BYTES
        )
        .groupBy(*keys, "bound")
        .agg(F.sum("rate").alias("rate"))
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("bound") == infinity, F.col("rate"))).alias("all"),
            F.sort_array(
                F.collect_list(
                    F.when(F.col("bound") < infinity, F.struct("bound", "rate"))
                )
            ).alias("finite"),
        )
        .filter((F.col("all") > 0) & (F.size("finite") > 0))
    )
    target = quantile * F.col("all")
    position = F.array_position(
        F.transform("finite", lambda bucket: bucket["rate"] >= target), True
    ).cast("int")
    upper = F.get("finite", F.col("place") - 1)
    lower = F.get("finite", F.col("place") - 2)
    lower_bound, lower_rate = (
        F.coalesce(lower[name], F.lit(0.0)) for name in ("bound", "rate")
    )
    interpolated = lower_bound + (upper["bound"] - lower_bound) * (
        (target - lower_rate) / (upper["rate"] - lower_rate)
    )
    estimate = F.coalesce(interpolated, F.element_at("finite", -1)["bound"])
    return histograms.withColumn("place", position).select(
        *keys, estimate.alias(output_col)
    )
