"""Incremental maintenance of order-dependent results over an out-of-order stream.

A late event can change a moving average, undo a threshold crossing or split an alert. A watermark
would drop such an event, and keyed state would have to hold a hot key's entire history in one row. History
is therefore stored in a table, and each batch recomputes only the keys and time ranges that it affects.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.clock import DAY
from signalyard.functions.times import MICROS_PER_SECOND, add_seconds
from signalyard.operators.joins import skew_join
from signalyard.streaming.runner import StreamJob
from signalyard.streaming.tables import DayPartitionedLog, KeyedTable
from signalyard.workspace import Store, scratch_tables


class AffectedTimeRanges:
    """The time ranges covered by a set of rows, as one ``(keys, since, until)`` row per key and day."""

    def __init__(
        self,
        store: Store,
        rows: DataFrame,
        keys: Sequence[str],
        start: str,
        end: str | None = None,
    ) -> None:
        self.keys = list(keys)
        grouped_by_day = rows.groupBy(*keys, F.to_date(start).alias("_day"))
        ranges_df = grouped_by_day.agg(
            F.min(start).alias("since"), F.max(end or start).alias("until")
        )
        self.stretches = store(ranges_df.drop("_day"))
        bounds = F.min(F.unix_micros("since")), F.max(F.unix_micros("until"))
        self._daily_bounds = [
            row[1:]
            for row in self.stretches.groupBy(F.to_date("since")).agg(*bounds).collect()
        ]

    def days(self, back_s: int = 0, ahead_s: int = 0) -> list[int]:
        """Return the sorted epoch days covered by the ranges, extended by ``back_s`` and ``ahead_s`` seconds."""
        epoch_days = {
            day
            for since, until in self._daily_bounds
            for day in range(
                (since // MICROS_PER_SECOND - back_s) // DAY,
                (until // MICROS_PER_SECOND + ahead_s) // DAY + 1,
            )
        }
        return sorted(epoch_days)

    def near(
        self,
        rows: DataFrame,
        start: str,
        end: str | None = None,
        back_s: int = 0,
        ahead_s: int = 0,
    ) -> DataFrame:
        """Return rows whose timestamp, or ``start`` to ``end`` interval, overlaps an extended range for their key."""

        def overlaps(since: Column, until: Column) -> Column:
            meets_lower_bound = F.col(end or start) >= add_seconds(since, -back_s)
            return meets_lower_bound & (F.col(start) <= add_seconds(until, ahead_s))

        bounds_micros = [micros for bounds in self._daily_bounds for micros in bounds]
        # The global bounds are literals, so the filter is pushed down to the scan and skips whole files.
        global_filter = overlaps(
            *(
                F.timestamp_micros(F.lit(agg_fn(bounds_micros, default=None)))
                for agg_fn in (min, max)
            )
        )
        join_condition = overlaps(F.col("since"), F.col("until"))
        return skew_join(
            rows.filter(global_filter),
            self.stretches,
            self.keys,
            "left_semi",
            join_condition,
        )


@dataclass(frozen=True)
class RevisionContext:
    """The inputs available to a micro-batch when it recomputes results."""

    batch_id: int
    arrived: DataFrame
    history: DayPartitionedLog
    store: Store

    def touched(self, *keys: str) -> AffectedTimeRanges:
        return AffectedTimeRanges(self.store, self.arrived, keys, self.history.time)

    def history_near(
        self, affected_ranges: AffectedTimeRanges, back_s: int = 0, ahead_s: int = 0
    ) -> DataFrame:
        """Return history rows, including this batch's, within the extended ranges. Other day partitions are pruned."""
        history_df = self.history.read(affected_ranges.days(back_s, ahead_s))
        return affected_ranges.near(
            history_df, self.history.time, back_s=back_s, ahead_s=ahead_s
        )


def maintain_incrementally(
    job: StreamJob,
    stream: DataFrame,
    time_col: str,
    results: KeyedTable,
    evaluate: Callable[[DataFrame], DataFrame],
    revise: Callable[[RevisionContext], tuple[DataFrame, DataFrame]],
    on_arrival: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Append ``stream`` to the ``history`` table and keep ``results`` equal to ``evaluate`` over that full history.

    After the first batch, ``revise`` returns the stale stored results and the recomputed rows that replace them.
    """
    history = DayPartitionedLog(
        job.spark, f"{job.folder}/history", stream.schema, time_col
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.append(batch_df, batch_id)
        if on_arrival:
            on_arrival(batch_df, batch_id)
        if batch_id:
            with scratch_tables(job.spark) as store:
                results.replace(
                    *revise(RevisionContext(batch_id, batch_df, history, store)),
                    batch_id,
                )
        else:
            results.upsert(evaluate(batch_df), batch_id)

    job.each_batch(stream, process_batch)
    return results.read()
