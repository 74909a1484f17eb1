"""Readers for typed records from the central log service, which may deliver duplicate events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.parsing import (
    JsonField,
    int32,
    parse_json_objects,
    number,
    string,
)
from signalyard.operators.sizing import spread
from signalyard.sources.catalog import read_table

APP_GROUP_PREFIX = "/app/"
FUNCTION_GROUP_PREFIX = "/function/"
AUDIT_GROUP = "/audit/trail"
EMBEDDED_METRICS_GROUP = "/metrics/embedded"
GATEWAY_GROUP = "/gateway/api"
PORTAL_GROUP = "/legacy/portal"
WAREHOUSE_GROUP = "/db/warehouse"

APP_FIELDS = {
    "level": string("level"),
    "service": string("service"),
    "environment": string("environment"),
    "trace_id": string("traceId"),
    "span_id": string("spanId"),
    "parent_span_id": string("parentSpanId"),
    "user_id": string("userId"),
    "action": string("action"),
    "endpoint": string("endpoint"),
    "method": string("method"),
    "status_code": int32("statusCode"),
    "duration_ms": number("duration"),
    "error_type": string("errorType"),
    "pod_name": string("kubernetes", "pod_name"),
    "namespace": string("kubernetes", "namespace_name"),
    "body": string("message"),
}

API_METHODS = ("GET", "POST", "PUT", "DELETE")


def in_log_group(name: str) -> Column:
    """Return a predicate matching ``log_group`` to ``name``: by prefix if it ends with a slash, else exactly."""
    log_group = F.col("log_group")
    return log_group.startswith(name) if name.endswith("/") else log_group == name


def log_group_suffix(prefix: str) -> Column:
    """Return the part of ``log_group`` after ``prefix``, i.e. the service or function that logged the event."""
    return F.substr("log_group", F.lit(len(prefix) + 1))


def parse_json_events(
    events: DataFrame,
    log_group: str,
    fields: Mapping[str, JsonField],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Parse and deduplicate a log group's JSON events, returning ``event_id``, ``passthrough_cols`` and ``fields``.

    Deduplication runs after parsing, so only the selected columns are shuffled rather than the full message.
    """
    parsed = parse_json_objects(
        spread(events.filter(in_log_group(log_group))), "message", fields
    )
    return parsed.select("event_id", *passthrough_cols, *fields).distinct()


def read_app_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read application log records with ``event_id`` and the requested event columns or ``APP_FIELDS``."""
    fields = {name: APP_FIELDS[name] for name in columns if name in APP_FIELDS}
    passthrough_cols = [name for name in columns if name not in APP_FIELDS]
    return parse_json_events(
        read_table(spark, data_dir, "log_events"),
        APP_GROUP_PREFIX,
        fields,
        passthrough_cols,
    )
