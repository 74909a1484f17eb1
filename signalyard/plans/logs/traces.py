"""Distributed tracing jobs: trace timelines, span trees and the service call graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import percentiles
from signalyard.operators.graph import find_roots
from signalyard.operators.joins import skew_join
from signalyard.operators.parsing import parse_json_objects
from signalyard.operators.sizing import spread
from signalyard.sources.catalog import read_table
from signalyard.sources.logs import (
    APP_FIELDS,
    APP_GROUP_PREFIX,
    in_log_group,
    log_group_suffix,
    read_app_records,
)
from signalyard.workspace import spill


def trace_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each trace: start and end time, services in order of first appearance, and first error.

    Records are pre-aggregated by service, so the collected list has one entry per service regardless of trace size.
    """
    event_order = F.struct("ts", "event_id")
    is_error = F.col("level") == "ERROR"
    service_stats = (
        read_app_records(spark, data_dir, "ts", "trace_id", "service", "level")
        .filter(F.isnotnull("trace_id"))
        .groupBy("trace_id", "service")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_error).alias("errors"),
            F.min(event_order).alias("first"),
            F.max("ts").alias("last_ts"),
            F.min(F.when(is_error, event_order)).alias("first_error"),
        )
    )
    first_occurrences = F.collect_list(
        F.when(F.isnotnull("service"), F.struct("first", "service"))
    )
    return service_stats.groupBy("trace_id").agg(
        F.sum("events").alias("events"),
        F.sum("errors").alias("errors"),
        F.min("first.ts").alias("started_at"),
        F.max("last_ts").alias("ended_at"),
        F.sort_array(first_occurrences)["service"].alias("services"),
        F.min("first_error")["event_id"].alias("first_error_event"),
    )


def _read_span_records(
    spark: SparkSession, data_dir: str, *extra_fields: str
) -> DataFrame:
    """Read span records with their IDs and the requested ``APP_FIELDS``. Redeliveries are not deduplicated."""
    events = spread(
        read_table(spark, data_dir, "log_events").filter(in_log_group(APP_GROUP_PREFIX))
    )
    fields = {
        name: APP_FIELDS[name]
        for name in ("trace_id", "span_id", "parent_span_id", *extra_fields)
    }
    return parse_json_objects(events, "message", fields).dropna(
        subset=["trace_id", "span_id"]
    )


def trace_span_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each trace's call tree and return the root and depth of every span.

    A span's parent is taken from its first record. ``broken_chain`` flags spans whose ancestor chain ends at a
    missing parent or in a cycle.
    """
    spans = (
        _read_span_records(spark, data_dir)
        .groupBy(F.col("trace_id").alias("tree"), F.col("span_id").alias("node"))
        .agg(F.min_by("parent_span_id", "event_id").alias("parent"))
    )
    column_mapping = {
        "tree": "trace_id",
        "node": "span_id",
        "root": "root_span_id",
        "broken": "broken_chain",
    }
    return find_roots(spans).withColumnsRenamed(column_mapping)


def service_call_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service call graph from traces, with traffic, failures and latency for each edge.

    A call is a span whose parent is another span in the same trace. A span's parent, service and duration are
    taken from its first record. It counts as failed if any of its records is an error.
    """
    first_record = F.min(
        F.struct(
            "event_id",
            "parent_span_id",
            "duration_ms",
            log_group_suffix(APP_GROUP_PREFIX).alias("callee"),
        )
    )
    spans = spill(
        _read_span_records(spark, data_dir, "level", "duration_ms")
        .groupBy("trace_id", "span_id")
        .agg(
            first_record.alias("first"),
            F.bool_or(F.col("level") == "ERROR").alias("failed"),
        )
        .select("trace_id", "span_id", "first.*", "failed")
    )
    parents = spans.select(
        "trace_id",
        F.col("span_id").alias("parent_span_id"),
        F.col("callee").alias("caller"),
    )
    children = spans.filter(F.col("parent_span_id") != F.col("span_id"))
    edge_keys = ["caller", "callee"]
    calls = skew_join(children, parents, ["trace_id", "parent_span_id"])
    calls = spill(calls.select(*edge_keys, "trace_id", "failed", "duration_ms"))
    traffic = calls.groupBy(*edge_keys).agg(
        F.count("*").alias("calls"),
        F.count_distinct("trace_id").alias("traces"),
        F.count_if("failed").alias("failed_calls"),
    )
    duration_counts = percentiles.value_counts(calls, edge_keys, "duration_ms")
    latency = duration_counts.groupBy(*edge_keys).agg(
        percentiles.mean("duration_ms").alias("avg_ms"),
        percentiles.nearest_rank("duration_ms", 95).alias("p95_ms"),
    )
    return traffic.join(latency, edge_keys)
