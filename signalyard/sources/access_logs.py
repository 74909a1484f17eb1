"""Parsers and readers for proxy access logs in JSON or combined log format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.numbers import parse_integer
from signalyard.functions.text import null_if_empty
from signalyard.operators.parsing import (
    with_pushdown_barrier,
    integer,
    parse_json_objects,
    number,
    string,
    with_json_fields,
)
from signalyard.operators.sizing import spread
from signalyard.sources.files import read_shipped_lines

# Fields extracted from a JSON access log line.
JSON_FIELDS = {
    "remote_addr": string("remote_addr"),
    "time_local": string("time_local"),
    "request": string("request"),
    "status": integer("status"),
    "bytes_sent": integer("body_bytes_sent"),
    "user_agent": string("http_user_agent"),
    "request_time": number("request_time"),
    "upstream_addr": string("upstream_addr"),
}

# Combined log format: address - user [time] "request" status bytes "referer" "agent".
COMBINED_LOG_PATTERN = (
    r'\A(\S+) - \S+ \[([^\]]*)\] "([^"]*)" (\S+) (\S+) "[^"]*" "([^"]*)"\z'
)
COMBINED_GROUPS = (
    "remote_addr",
    "time_local",
    "request",
    "status",
    "bytes_sent",
    "user_agent",
)
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _extract_combined_groups() -> Column:
    """Extract all capture groups in one regex pass, delimiting them with newlines (which no log line contains)."""
    replacement = "".join(
        f"\n${group_index}" for group_index in range(1, len(COMBINED_GROUPS) + 1)
    )
    return F.when(
        ~F.col("is_json"),
        F.split(F.regexp_replace("line_text", COMBINED_LOG_PATTERN, replacement), "\n"),
    )


def _combined_field(name: str) -> Column:
    return F.get("groups", COMBINED_GROUPS.index(name) + 1)


def _json_or_combined_field(
    name: str, combined_override: Column | None = None
) -> Column:
    combined_value = (
        _combined_field(name) if combined_override is None else combined_override
    )
    return F.when(F.col("is_json"), F.col(f"json_{name}")).otherwise(combined_value)


def _null_if_missing(text: Column) -> Column:
    return F.when(~text.isin("", "-"), text)


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Parse either log format into typed columns and add ``is_request``, which is false for invalid lines."""
    json_fields = {f"json_{name}": field for name, field in JSON_FIELDS.items()}
    parsed = with_pushdown_barrier(
        with_json_fields(lines, "line_text", json_fields).withColumn(
            "groups", _extract_combined_groups()
        ),
        remote_addr=_json_or_combined_field("remote_addr"),
        ts=F.try_to_timestamp(
            _json_or_combined_field("time_local"), F.lit(TIME_FORMAT)
        ),
        status=_json_or_combined_field(
            "status", parse_integer(_combined_field("status"))
        ),
        request=_json_or_combined_field("request"),
    )
    return parsed.withColumns(
        {
            "is_request": F.isnotnull(null_if_empty("remote_addr"))
            & F.isnotnull("ts")
            & F.isnotnull("status"),
            "target": F.get(F.split("request", " "), 1),
            "bytes_sent": _json_or_combined_field(
                "bytes_sent", parse_integer(_combined_field("bytes_sent"))
            ),
            "request_time": F.col("json_request_time"),
            "upstream_addr": _null_if_missing(F.col("json_upstream_addr")),
            "user_agent": _null_if_missing(_json_or_combined_field("user_agent")),
        }
    ).drop("is_json", "groups", *json_fields)


def read_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all lines of the shipped access logs."""
    return parse_access_lines(spread(read_shipped_lines(spark, data_dir, "access")))


def read_backend_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per upstream attempt, with ``host``, ``backend``, ``ts`` and ``status`` (as a string).

    Only JSON lines include backends. A request's backends and statuses are parallel comma-separated lists.
    """
    fields = {
        name: string(name)
        for name in ("time_local", "upstream_addr", "upstream_status")
    }
    lines = parse_json_objects(
        spread(read_shipped_lines(spark, data_dir, "access")), "line_text", fields
    )
    upstreams = F.arrays_zip(
        F.split("upstream_addr", ","),
        F.coalesce(F.split("upstream_status", ","), F.array()),
    )
    attempts = lines.select(
        "host", "time_local", F.inline(upstreams).alias("backend", "status")
    ).select(
        "host",
        _null_if_missing(F.trim("backend")).alias("backend"),
        F.try_to_timestamp("time_local", F.lit(TIME_FORMAT)).alias("ts"),
        F.trim("status").alias("status"),
    )
    return attempts.dropna(subset=["backend", "ts"])
