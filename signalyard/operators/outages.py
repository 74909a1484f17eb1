"""Passive health checks: reaching a failure threshold within a time span marks a target down for the same duration.

Failures during an outage are ignored, so each outage depends on the previous one. To avoid replaying a key's full
history in one task, failures are counted per second and each daily block is reduced to one outcome for every time
at which an outage from the previous day could end. Only these few outcomes are merged sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.clock import DAY

BLOCK_S = DAY


def _outage_summary(outages: Column, first: Column, last: Column) -> Column:
    return F.struct(outages, first, last).cast(
        "struct<outages: long, first: long, last: long>"
    )


def _find_outage_triggers(
    seconds: DataFrame, keys: Sequence[str], failure_threshold: int, span_s: int
) -> DataFrame:
    """Return each second ``at`` that meets the threshold within one span, with the latest interval start ``since``."""
    at = F.col("at")
    block_window = Window.partitionBy(*keys, "block").orderBy("at")
    prior_count = F.struct("at", (F.col("through") - F.col("failures")).alias("before"))
    recent_counts = F.collect_list(prior_count).over(
        block_window.rowsBetween(1 - min(failure_threshold, span_s), 0)
    )
    candidate_starts = F.filter(
        "recent",
        lambda second: F.col("through") - second["before"] >= failure_threshold,
    )
    return (
        seconds.withColumn(
            "block",
            F.explode(
                F.sequence(F.floor(at / BLOCK_S), F.floor((at + span_s) / BLOCK_S))
            ),
        )
        .withColumn("through", F.sum("failures").over(block_window))
        .withColumn("recent", recent_counts)
        .select(
            *keys, "block", F.array_max(candidate_starts["at"]).alias("since"), "at"
        )
        .filter(
            (F.col("since") > at - span_s) & (F.floor(at / BLOCK_S) == F.col("block"))
        )
    )


def count_outages(
    seconds: DataFrame, keys: Sequence[str], failure_threshold: int, span_s: int
) -> DataFrame:
    """Return ``outages``, ``first_outage_at`` and ``last_outage_at`` for each key with at least one outage.

    ``seconds`` has one row per key and epoch second ``at``, with the failure count in ``failures``.
    """
    if min(failure_threshold, span_s) < 1:
        raise ValueError("an outage takes at least one failure and one second")
    triggers = F.col("triggers")
    null_time = F.lit(None)

    def replay_block(first_trigger: Column) -> Column:
        """Return the block's outcome assuming the target recovers at the ``since`` time of ``first_trigger``."""

        def apply_trigger(acc: Column, trigger: Column) -> Column:
            updated = _outage_summary(
                acc["outages"] + 1,
                F.coalesce(acc["first"], trigger["at"]),
                trigger["at"],
            )
            return F.when(trigger["since"] >= acc["last"] + span_s, updated).otherwise(
                acc
            )

        outcome = F.aggregate(
            triggers,
            _outage_summary(F.lit(0), null_time, first_trigger["since"] - span_s),
            apply_trigger,
        )
        return outcome.withField("since", first_trigger["since"])

    def can_be_first_trigger(_: Column, index: Column) -> Column:
        return (index == 0) | (
            F.get(triggers, index - 1)["since"] < F.col("block") * BLOCK_S + span_s
        )

    def merge_block(acc: Column, block: Column) -> Column:
        recovered_at = acc["last"] + span_s
        selected = F.get(
            F.filter(
                block["outcomes"],
                lambda outcome: recovered_at.isNull()
                | (outcome["since"] >= recovered_at),
            ),
            0,
        )
        merged = _outage_summary(
            acc["outages"] + selected["outages"],
            F.coalesce(acc["first"], selected["first"]),
            selected["last"],
        )
        return F.when(selected.isNull(), acc).otherwise(merged)

    blocks = F.sort_array(F.collect_list(F.struct("block", "outcomes")))
    return (
        _find_outage_triggers(
            seconds.filter("failures > 0"), keys, failure_threshold, span_s
        )
        .groupBy(*keys, "block")
        .agg(F.sort_array(F.collect_list(F.struct("at", "since"))).alias("triggers"))
        .select(
            *keys,
            "block",
            F.transform(F.filter(triggers, can_be_first_trigger), replay_block).alias(
                "outcomes"
            ),
        )
        .groupBy(*keys)
        .agg(
            F.aggregate(
                blocks, _outage_summary(F.lit(0), null_time, null_time), merge_block
            ).alias("total")
        )
        .select(
            *keys,
            "total.outages",
            *(
                F.timestamp_seconds(f"total.{bound}").alias(f"{bound}_outage_at")
                for bound in ("first", "last")
            ),
        )
    )
