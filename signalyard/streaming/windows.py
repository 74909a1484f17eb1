"""Tumbling, hopping, sliding, snapshot and session windows over user events, using the payload's event time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.clock import MINUTE
from signalyard.functions.columns import is_true
from signalyard.operators.sequences import merge_sessions, with_trailing_mean
from signalyard.sources.topics import POSITION_COLUMNS, USER_EVENTS, user_events
from signalyard.streaming.revisions import (
    RevisionContext,
    AffectedTimeRanges,
    maintain_incrementally,
)
from signalyard.streaming.runner import StreamJob, StreamSettings
from signalyard.workspace import scratch_tables


def _read_deduplicated_events(job: StreamJob, *columns: str) -> DataFrame:
    return job.once(
        user_events(job.records(USER_EVENTS), *columns).drop("ts"),
        POSITION_COLUMNS,
        "event_time",
    )


def _purchase_metrics() -> dict[str, Column]:
    is_purchase = is_true(F.col("event_type") == "purchase")
    return {
        "purchases": is_purchase.cast("long"),
        "purchase_value": F.coalesce(F.when(is_purchase, F.col("value")), F.lit(0.0)),
    }


def stream_tumbling_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    length: str = "1 hour",
    shift: str = "15 minutes",
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Aggregate events by type in tumbling windows offset by ``shift`` and upsert the results into ``totals``."""
    job = StreamJob(spark, "stream_tumbling_totals", data_dir, out_dir, settings)
    totals = (
        _read_deduplicated_events(job, "event_type", "value")
        .groupBy(
            F.window("event_time", length, startTime=shift).alias("window_start"),
            "event_type",
        )
        .agg(
            F.count("*").alias("events"),
            F.sum("value").alias("total_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("avg_value"),
        )
        .withColumn("window_start", F.col("window_start.start"))
    )
    return job.upsert_to("totals", totals, ["window_start", "event_type"])


def stream_hopping_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    length: str = "15 minutes",
    hop: str = "5 minutes",
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Aggregate events and purchases by source in hopping windows and upsert the results into ``totals``."""
    job = StreamJob(spark, "stream_hopping_totals", data_dir, out_dir, settings)
    totals = (
        _read_deduplicated_events(job, "source", "event_type", "value")
        .groupBy(F.window("event_time", length, hop).alias("window_start"), "source")
        .agg(
            F.count("*").alias("events"),
            *(
                F.sum(metric).alias(name)
                for name, metric in _purchase_metrics().items()
            ),
        )
        .withColumn("window_start", F.col("window_start.start"))
    )
    return job.upsert_to("totals", totals, ["window_start", "source"])


def stream_sliding_average(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    span_s: int = 5 * MINUTE,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """For each event, write its user's event count and mean value over the last ``span_s`` seconds to ``averages``."""
    job = StreamJob(spark, "stream_sliding_average", data_dir, out_dir, settings)
    averages = job.daily(
        "averages",
        """partition_id int, record_offset long, user_id long, event_time timestamp, window_events long,
           moving_avg double""",
        POSITION_COLUMNS,
        "event_time",
    )

    def compute_averages(events: DataFrame) -> DataFrame:
        return with_trailing_mean(events, ["user_id"], "event_time", "value", span_s)

    def recompute_affected(context: RevisionContext) -> tuple[DataFrame, DataFrame]:
        affected_ranges = context.touched("user_id")
        filter_affected = partial(
            affected_ranges.near, start="event_time", ahead_s=span_s
        )
        stale_df = averages.read(
            context.batch_id, filter_affected, affected_ranges.days(ahead_s=span_s)
        )
        return stale_df, filter_affected(
            compute_averages(context.history_near(affected_ranges, span_s, span_s))
        )

    events = _read_deduplicated_events(job, "user_id", "value").filter(
        F.isnotnull("user_id")
    )
    return maintain_incrementally(
        job, events, "event_time", averages, compute_averages, recompute_affected
    )


def stream_snapshot_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Aggregate events with identical timestamps into the ``snapshots`` table."""
    job = StreamJob(spark, "stream_snapshot_groups", data_dir, out_dir, settings)
    snapshots = job.daily(
        "snapshots",
        "event_time timestamp, events long, users long, total_value double",
        ["event_time"],
        "event_time",
    )

    def compute_snapshots(events: DataFrame) -> DataFrame:
        return events.groupBy("event_time").agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.sum("value").alias("total_value"),
        )

    def recompute_affected(context: RevisionContext) -> tuple[DataFrame, DataFrame]:
        affected_ranges = context.touched("event_time")
        stale_df = snapshots.read(
            context.batch_id,
            partial(affected_ranges.near, start="event_time"),
            affected_ranges.days(),
        )
        return stale_df, compute_snapshots(context.history_near(affected_ranges))

    return maintain_incrementally(
        job,
        _read_deduplicated_events(job, "user_id", "value").drop(*POSITION_COLUMNS),
        "event_time",
        snapshots,
        compute_snapshots,
        recompute_affected,
    )


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap_s: int = 30 * MINUTE,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Sessionize each user's events into ``sessions``, splitting after more than ``gap_s`` seconds of inactivity.

    New events are merged with stored sessions within the gap, so a late event may merge two existing sessions.
    """
    job = StreamJob(spark, "stream_user_sessions", data_dir, out_dir, settings)
    single_event_sessions = (
        _read_deduplicated_events(job, "user_id", "event_type", "value")
        .filter(F.isnotnull("user_id"))
        .select(
            "user_id",
            F.col("event_time").alias("session_start"),
            F.col("event_time").alias("session_end"),
            F.lit(1).cast("long").alias("events"),
            *(metric.alias(name) for name, metric in _purchase_metrics().items()),
        )
    )
    sessions = job.daily(
        "sessions",
        single_event_sessions.schema,
        ["user_id", "session_start"],
        "session_start",
        "session_end",
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id:
            with scratch_tables(spark) as store:
                affected_ranges = AffectedTimeRanges(
                    store, batch_df, ["user_id"], "session_start"
                )
                filter_affected = partial(
                    affected_ranges.near,
                    start="session_start",
                    end="session_end",
                    back_s=gap_s,
                    ahead_s=gap_s,
                )
                affected_df = sessions.read(
                    batch_id, filter_affected, affected_ranges.days(gap_s, gap_s)
                )
                sessions.replace(
                    affected_df,
                    merge_sessions(
                        affected_df.unionByName(batch_df), ["user_id"], gap_s
                    ),
                    batch_id,
                )
        else:
            sessions.upsert(merge_sessions(batch_df, ["user_id"], gap_s), batch_id)

    job.each_batch(single_event_sessions, merge_batch)
    return sessions.read()
