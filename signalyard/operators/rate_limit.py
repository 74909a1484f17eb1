"""Replay logged requests against a leaky-bucket rate limit.

Rate limiting is inherently sequential, but no task has to process all of a client's requests. Requests
are aggregated per second, and each time block (a day by default) is replayed independently. Each second
maps the bucket level ``x`` to ``clamp(x + shift, low, high)``. These functions compose, so a whole block
reduces to three numbers. A window over those summaries gives each block its actual initial level, and
the few blocks that do not start with an empty bucket are replayed again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.clock import DAY

# Level of an empty bucket, chosen so that the next request has an excess of 0.
_DRAINED = -1


def _state_struct(**fields: Column | int | None) -> Column:
    return F.struct(
        *(F.lit(value).cast("bigint").alias(name) for name, value in fields.items())
    )


def _replay_block(initial_level: Column, rate: int, burst: int, block_s: int) -> Column:
    """Replay a block's per-second ``ticks`` from ``initial_level`` and return the state at the end of the block."""

    def level_after_leak(state: Column, second: Column) -> Column:
        return F.greatest(
            state["level"] - (second - state["second"]) * rate, F.lit(_DRAINED)
        )

    def apply_tick(state: Column, tick: Column) -> Column:
        uncapped_level = level_after_leak(state, tick["second"]) + tick["count"]
        level = F.least(uncapped_level, F.lit(burst))
        return _state_struct(
            level=level,
            second=tick["second"],
            rejected=state["rejected"] + uncapped_level - level,
            peak=F.greatest(state["peak"], level),
            first_rejected=F.coalesce(
                state["first_rejected"], F.when(uncapped_level > burst, tick["second"])
            ),
        )

    return F.aggregate(
        "ticks",
        _state_struct(
            level=initial_level,
            second=F.col("start"),
            rejected=0,
            peak=0,
            first_rejected=None,
        ),
        apply_tick,
        lambda state: state.withField(
            "level", level_after_leak(state, F.col("start") + block_s)
        ),
    )


def _apply_level_effect(level: Column, effect: Column) -> Column:
    return F.least(F.greatest(level + effect["shift"], effect["low"]), effect["high"])


def audit_rate_limit(
    requests: DataFrame, keys: Sequence[str], rate: int, burst: int, block_s: int = DAY
) -> DataFrame:
    """Simulate a limit of ``rate`` requests per second with the given ``burst`` for each key.

    ``requests`` must have a ``ts`` column, which is truncated to whole seconds. Returns ``requests``,
    ``rejected``, ``peak_excess`` (the highest accepted excess) and ``first_rejected_at`` per key.
    """
    if rate < 1 or rate != int(rate):
        raise ValueError("rate must be a whole number of requests per second")

    def replay(initial_level: Column) -> Column:
        return _replay_block(initial_level, rate, burst, block_s)

    blocks = (
        requests.groupBy(*keys, F.unix_seconds("ts").alias("second"))
        .count()
        .groupBy(*keys, (F.floor(F.col("second") / block_s) * block_s).alias("start"))
        .agg(
            F.sum("count").alias("requests"),
            F.sort_array(F.collect_list(F.struct("second", "count"))).alias("ticks"),
        )
        .withColumn("extremes", F.transform(F.lit([_DRAINED, burst]), replay))
    )
    state_if_drained = F.col("extremes")[0]
    state_if_full = F.col("extremes")[1]
    key_window = Window.partitionBy(*keys).orderBy("start")
    idle_s = F.coalesce(
        F.col("start") - F.lag("start").over(key_window) - block_s, F.lit(0)
    )
    shift = F.col("requests") - rate * (F.col("idle_s") + block_s)
    effect = _state_struct(
        shift=shift, low=state_if_drained["level"], high=state_if_full["level"]
    )
    previous_level = F.aggregate(
        "effects", F.lit(_DRAINED).cast("bigint"), _apply_level_effect
    )
    final_state = F.when(F.col("opening") <= _DRAINED, state_if_drained).otherwise(
        replay(F.col("opening"))
    )
    return (
        blocks.withColumn("idle_s", idle_s)
        .withColumn("before", F.lag(effect).over(key_window))
        # Nearly every block's final level is independent of its initial level, so earlier blocks can be ignored.
        .withColumn(
            "chain",
            F.count_if(F.col("before.low") == F.col("before.high")).over(key_window),
        )
        .withColumn(
            "effects",
            F.collect_list("before").over(
                Window.partitionBy(*keys, "chain").orderBy("start")
            ),
        )
        .withColumn("opening", previous_level - rate * F.col("idle_s"))
        .withColumn("outcome", final_state)
        .groupBy(*keys)
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("outcome.rejected").alias("rejected"),
            F.max("outcome.peak").cast("int").alias("peak_excess"),
            F.timestamp_seconds(F.min("outcome.first_rejected")).alias(
                "first_rejected_at"
            ),
        )
    )
