"""Streaming metric alarms that detect missing data and correct their history when samples arrive late.

An instance's samples determine all of its state transitions, including future ones that occur only if it stops
reporting. Future transitions are stored as timers until the stream's event time reaches them, and new samples
replace them. Timers live in a table because Spark's keyed-state timers require a watermark, which would drop
late samples, and would route all samples of a hot instance through a single task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.functions.labels import label_text
from signalyard.functions.numbers import finite
from signalyard.functions.times import bin_start
from signalyard.operators.alerting import (
    Alarm,
    MissingData,
    alarm_transitions,
    period_statistic,
)
from signalyard.operators.joins import skew_join
from signalyard.operators.series import is_metric
from signalyard.streaming.revisions import AffectedTimeRanges
from signalyard.streaming.runner import StreamJob, StreamSettings
from signalyard.streaming.tables import DayPartitionedLog
from signalyard.workspace import Store, scratch_tables

# Round period statistics so that floating-point summation order cannot affect whether the threshold is breached.
STATISTIC_DECIMALS = 9

_SAMPLE_SCHEMA = "address string, label_text string, reading double, ts timestamp, period_start timestamp"
_PERIOD_SCHEMA = "period_start timestamp, figure double"
_DAY_ENDS_SCHEMA = f"address string, day date, ends array<struct<{_PERIOD_SCHEMA}>>"
_STATE_CHANGE_SCHEMA = (
    "address string, changed_at timestamp, previous_state string, state string"
)


class StreamingAlarm:
    """State tables for one alarm. A batch reads only the affected days of ``samples``, ``periods`` and ``history``."""

    def __init__(self, job: StreamJob, alarm: Alarm, missing: MissingData) -> None:
        self.spark = job.spark
        self.alarm = alarm
        self.missing = missing
        self.judged_s = alarm.periods * alarm.period_s
        self.samples = DayPartitionedLog(
            job.spark,
            f"{job.folder}/samples",
            StructType.fromDDL(_SAMPLE_SCHEMA),
            "period_start",
        )
        self.periods = job.daily(
            "periods",
            f"address string, {_PERIOD_SCHEMA}",
            ["address", "period_start"],
            "period_start",
        )
        self.day_ends = job.keyed("day_ends", _DAY_ENDS_SCHEMA, ["address", "day"])
        self.history = job.daily(
            "alarm_history",
            _STATE_CHANGE_SCHEMA,
            ["address", "changed_at"],
            "changed_at",
        )
        self.timers = job.log("timers", _STATE_CHANGE_SCHEMA)
        self.clock = job.log("clock", "ts timestamp")

    def advance(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of rows with an event time ``ts`` and a nullable ``sample``."""
        previous_batch_ids = [batch_id - 1] if batch_id else []
        event_time = self._event_time(
            batch.select("ts").union(self.clock.read(previous_batch_ids)), batch_id
        )
        period_start = bin_start("ts", self.alarm.period_s).alias("period_start")
        new_samples = batch.filter(F.isnotnull("sample")).select(
            "sample.*", "ts", period_start
        )
        with scratch_tables(self.spark) as store:
            updated_ranges = self._recount(new_samples, batch_id, store)
            period_stats, affected_ranges = self._around(
                updated_ranges, batch_id, store
            )
            range_margins = {
                "back_s": -self.alarm.period_s,
                "ahead_s": self.alarm.period_s + self.judged_s,
            }
            filter_affected = partial(
                affected_ranges.near, start="changed_at", **range_margins
            )
            pending_timers = self.timers.read(previous_batch_ids)
            new_transitions = filter_affected(
                alarm_transitions(period_stats, ["address"], self.alarm, self.missing)
            )
            scheduled = store(
                pending_timers.subtract(filter_affected(pending_timers)).unionByName(
                    new_transitions
                )
            )
            stale_transitions = self.history.read(
                batch_id, filter_affected, affected_ranges.days(**range_margins)
            )
            self.history.replace(
                stale_transitions,
                scheduled.filter(F.col("changed_at") <= event_time),
                batch_id,
            )
            self.timers.append(
                scheduled.filter(F.col("changed_at") > event_time), batch_id
            )

    def _event_time(self, timestamps: DataFrame, batch_id: int) -> Column:
        latest = self.clock.append(timestamps.agg(F.max("ts").alias("ts")), batch_id)
        return F.timestamp_micros(F.lit(latest.select(F.unix_micros("ts")).first()[0]))

    def _recount(
        self, new_samples: DataFrame, batch_id: int, store: Store
    ) -> AffectedTimeRanges:
        """Append the new samples and recompute the statistics of the periods they fall in."""
        self.samples.append(new_samples, batch_id)
        updated_ranges = AffectedTimeRanges(
            store, new_samples, ["address"], "period_start"
        )
        samples = updated_ranges.near(
            self.samples.read(updated_ranges.days()), "period_start"
        )
        readings = samples.groupBy("address", "label_text", "ts").agg(
            F.max("reading").alias("reading")
        )
        period_stats = period_statistic(
            readings, ["address"], self.alarm.statistic, self.alarm.period_s
        )
        self.periods.upsert(
            period_stats.withColumn("figure", F.round("figure", STATISTIC_DECIMALS)),
            batch_id,
        )
        return updated_ranges

    def _around(
        self, updated_ranges: AffectedTimeRanges, batch_id: int, store: Store
    ) -> tuple[DataFrame, AffectedTimeRanges]:
        """Return the period statistics needed to re-evaluate the alarm, and the time ranges to re-evaluate."""
        if self.missing == "missing":
            # A gap of a full evaluation window resets the alarm to its initial state, so data beyond it has no effect.
            filter_nearby = partial(
                updated_ranges.near,
                start="period_start",
                back_s=self.judged_s,
                ahead_s=self.judged_s,
            )
            return (
                self.periods.read(
                    only=filter_nearby,
                    days=updated_ranges.days(self.judged_s, self.judged_s),
                ),
                updated_ranges,
            )

        # Otherwise neighbouring periods matter across any gap, so keep each day's first and last few in ``day_ends``.
        num_periods = self.alarm.periods
        day = F.to_date("period_start").alias("day")
        filter_addresses = partial(
            skew_join, right=updated_ranges.stretches, keys=["address"], how="left_semi"
        )
        full_day_stats = store(
            self.periods.read(only=filter_addresses, days=updated_ranges.days())
        )
        sorted_periods = F.sort_array(
            F.collect_list(F.struct("period_start", "figure"))
        )
        boundary_periods = F.array_union(
            F.slice(sorted_periods, 1, 2 * num_periods),
            F.slice(F.reverse(sorted_periods), 1, num_periods),
        )
        self.day_ends.upsert(
            full_day_stats.groupBy("address", day).agg(boundary_periods.alias("ends")),
            batch_id,
        )
        period_stats = store(
            full_day_stats.union(
                self.day_ends.read(only=filter_addresses).select(
                    "address", F.inline("ends")
                )
            ).distinct()
        )
        range_end = F.last("period_start").over(
            Window.partitionBy("address")
            .orderBy("period_start")
            .rowsBetween(0, num_periods)
        )
        updated_periods = updated_ranges.near(
            store(period_stats.withColumn("reach", range_end)), "period_start"
        )
        return period_stats, AffectedTimeRanges(
            store, updated_periods, ["address"], "period_start", "reach"
        )


def live_alarm_transitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    metric: str = "CPUUtilization",
    alarm: Alarm = Alarm(),
    missing: MissingData = "missing",
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Record each instance's alarm state transitions in ``alarm_history``, including those caused by missing data.

    Event time advances with the latest sample of any metric, and a period is evaluated once it has ended.
    ``missing`` controls how periods without data are treated, as in :func:`alarm_transitions`.
    """
    job = StreamJob(spark, "live_alarm_transitions", data_dir, out_dir, settings)
    streaming_alarm = StreamingAlarm(job, alarm, missing)
    is_valid_sample = is_metric(metric) & finite("reading").isNotNull()
    sample = F.when(
        is_valid_sample,
        F.struct("address", label_text().alias("label_text"), "reading"),
    )
    job.each_batch(
        job.source("metric_samples").select("ts", sample.alias("sample")),
        streaming_alarm.advance,
    )
    return streaming_alarm.history.read()
