"""Streaming jobs for the central log service: ingestion, metric filters, routing and late-arrival tracking."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import clock
from signalyard.clock import MINUTE
from signalyard.functions.columns import first_match
from signalyard.functions.numbers import parse_unsigned_double
from signalyard.functions.text import null_if_empty
from signalyard.functions.times import bin_start, millis_between, add_seconds
from signalyard.operators.log_filters import LogFilter, match_events, message_field
from signalyard.operators.parsing import with_json_fields
from signalyard.sources import lake
from signalyard.sources.logs import (
    APP_FIELDS,
    APP_GROUP_PREFIX,
    AUDIT_GROUP,
    GATEWAY_GROUP,
    in_log_group,
    log_group_suffix,
)
from signalyard.streaming.runner import StreamJob, StreamSettings


class MetricFilter(NamedTuple):
    """A log-based metric. Each matching event emits 1, or the numeric value of field ``value_field`` if set."""

    events: LogFilter
    value_field: int | None = None


METRIC_FILTERS = {
    "ErrorCount": MetricFilter(LogFilter(contains="ERROR")),
    "4xxCount": MetricFilter(
        LogFilter(GATEWAY_GROUP, fields={3: ["ERROR"], 4: ["4*"]})
    ),
    "APILatency": MetricFilter(LogFilter(GATEWAY_GROUP), value_field=-1),
    "UnauthorizedAPICalls": MetricFilter(
        LogFilter(
            AUDIT_GROUP,
            members={"errorCode": ["*UnauthorizedOperation", "AccessDenied*"]},
        )
    ),
}

SUBSCRIPTIONS = {
    "error_processor": LogFilter(APP_GROUP_PREFIX, contains="ERROR"),
    "audit_archive": LogFilter(AUDIT_GROUP),
    "instance_stopped": LogFilter(
        AUDIT_GROUP,
        members={
            "source": ["aws.ec2"],
            "detail-type": ["EC2 Instance State-change Notification"],
            "detail.state": ["stopped"],
        },
    ),
    "file_validator": LogFilter(
        AUDIT_GROUP,
        members={
            "source": ["aws.s3"],
            "detail-type": ["AWS API Call via CloudTrail"],
            "detail.eventName": ["PutObject"],
        },
    ),
}


def app_log_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    default_environment: str = "production",
    retention_days: int | None = None,
    today: date | None = None,
    catalog_name: str = "app_logs",
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Deduplicate, parse and tag application logs, and append them to ``app_logs``, partitioned by day.

    The table is exposed as the catalog view ``catalog_name``. If ``retention_days`` is set, the view excludes
    older partitions, older events are not ingested, and ``expired_days`` lists the partitions that are safe
    to delete.
    """
    today = today or clock.today()
    job = StreamJob(spark, "app_log_ingest", data_dir, out_dir, settings)
    field_names = [
        "level",
        "service",
        "environment",
        "trace_id",
        "span_id",
        "user_id",
        "duration_ms",
        "body",
    ]
    events = job.once(
        job.source("log_events").filter(in_log_group(APP_GROUP_PREFIX)),
        ["event_id"],
        "ingest_ts",
    )
    parsed_events = (
        with_json_fields(
            events, "message", {name: APP_FIELDS[name] for name in field_names}
        )
        .withColumns(
            {
                "service": F.coalesce(
                    null_if_empty("service"), log_group_suffix(APP_GROUP_PREFIX)
                ),
                "environment": F.coalesce(
                    null_if_empty("environment"), F.lit(default_environment)
                ),
                "body": F.when(F.col("is_json"), F.col("body")).otherwise(
                    F.col("message")
                ),
            }
        )
        .select("event_id", "ts", "is_json", *field_names, F.to_date("ts").alias("day"))
    )
    is_retained = (
        "true"
        if retention_days is None
        else f"day >= DATE '{today - timedelta(days=retention_days)}'"
    )
    app_logs = job.append_to("app_logs", parsed_events.filter(is_retained), ["day"])
    if retention_days is not None:
        lake.overwrite(
            app_logs.filter(f"NOT {is_retained}").select("day").distinct(),
            f"{job.folder}/expired_days",
        )
    return lake.publish_view(
        app_logs, catalog_name, f"{job.folder}/app_logs", is_retained
    ).drop("day")


def log_metric_filters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    filters: Mapping[str, MetricFilter] = METRIC_FILTERS,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Aggregate log events that match term, field or JSON filters into per-minute data points in ``metrics``."""
    job = StreamJob(spark, "log_metric_filters", data_dir, out_dir, settings)
    value_fields = {
        name: message_field(rule.value_field)
        for name, rule in filters.items()
        if rule.value_field
    }
    value = first_match(
        (
            (F.col("metric") == name, parse_unsigned_double(text))
            for name, text in value_fields.items()
        ),
        1.0,
    )
    data_points = (
        match_events(
            job.source("log_events"),
            {name: rule.events for name, rule in filters.items()},
            "metric",
        )
        .select("event_id", "metric", "log_group", "ts", value.alias("value"))
        .filter(F.isnotnull("value"))
    )
    minute_totals = (
        job.once(data_points, ["event_id", "metric"])
        .groupBy(
            "metric", "log_group", F.window("ts", "1 minute").alias("minute_start")
        )
        .agg(F.count("*").alias("matches"), F.sum("value").alias("total"))
        .withColumn("minute_start", F.col("minute_start.start"))
    )
    return job.upsert_to(
        "metrics", minute_totals, ["metric", "log_group", "minute_start"]
    )


def log_subscription_routing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    subscriptions: Mapping[str, LogFilter] = SUBSCRIPTIONS,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Fan out log events to one partition of ``destinations`` per subscription, in a single atomic write."""
    job = StreamJob(spark, "log_subscription_routing", data_dir, out_dir, settings)
    routed_events = match_events(job.source("log_events"), subscriptions, "destination")
    deduplicated_events = job.once(
        routed_events, ["event_id", "destination"], "ingest_ts"
    )
    delivered_events = job.append_to(
        "destinations", deduplicated_events, ["destination"]
    )
    return delivered_events.select("destination", "event_id", "log_group", "ts")


def stream_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window_s: int = 5 * MINUTE,
    allowed_delay_s: int = 10 * MINUTE,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Count on-time and late events per window and log group in ``window_counts``.

    An event is late if it was ingested after its window closed. This uses the event's own ingestion time rather
    than a watermark, so it does not depend on batch boundaries. Late events are also written to ``late_events``.
    """
    job = StreamJob(spark, "stream_late_arrivals", data_dir, out_dir, settings)
    is_late = F.col("ingest_ts") > add_seconds(
        "window_start", window_s + allowed_delay_s
    )
    events = (
        job.source("log_events")
        .withColumn("window_start", bin_start("ts", window_s))
        .withColumn("message", F.when(is_late, F.col("message")))
    )
    keys = ["window_start", "log_group"]
    late_events = job.log("late_events", events.schema)
    window_counts = job.keyed(
        "window_counts",
        "window_start timestamp, log_group string, on_time long, late long, max_delay_ms long",
        keys,
    )

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*keys).agg(
            F.sum("on_time").alias("on_time"),
            F.sum("late").alias("late"),
            F.max("max_delay_ms").alias("max_delay_ms"),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        late_events.append(batch.filter(is_late), batch_id)
        counts = batch.select(
            *keys,
            (~is_late).cast("long").alias("on_time"),
            is_late.cast("long").alias("late"),
            millis_between("ts", "ingest_ts").cast("long").alias("max_delay_ms"),
        )
        window_counts.merge(counts, aggregate_counts, batch_id)

    job.each_batch(job.once(events, ["event_id"], "ingest_ts"), process_batch)
    return window_counts.read()
