"""Frequency counts, glob parsing and PII redaction for log message text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions import patterns, text
from signalyard.functions.numbers import parse_unsigned_double
from signalyard.sources import lake
from signalyard.sources.catalog import read_table
from signalyard.sources.logs import (
    APP_FIELDS,
    APP_GROUP_PREFIX,
    PORTAL_GROUP,
    in_log_group,
    parse_json_events,
    read_app_records,
)
from signalyard.workspace import resolve_output_dir

# Matches the JSON fragment that can appear anywhere in a portal log line.
PORTAL_ACTION_GLOB = '{"user":"*","action":"*","duration":*}'


def _normalize_first_line(message: Column) -> Column:
    return text.collapse_repeated_words(text.lower(F.substring_index(message, "\n", 1)))


def log_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count application messages by level and normalized first line to identify the most frequent ones."""
    fields = {
        "level": APP_FIELDS["level"],
        "headline": replace(APP_FIELDS["body"], convert=_normalize_first_line),
    }
    return (
        parse_json_events(
            read_table(spark, data_dir, "log_events"),
            APP_GROUP_PREFIX,
            fields,
            ["ts", "log_stream"],
        )
        .filter(F.isnotnull("headline"))
        .groupBy("level", "headline")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("log_stream").alias("streams"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def glob_parsed_actions(
    spark: SparkSession, data_dir: str, *, pattern: str = PORTAL_ACTION_GLOB
) -> DataFrame:
    """Parse user, action and duration from raw portal log lines and compute the mean duration per action."""
    return (
        read_table(spark, data_dir, "log_events")
        .filter(in_log_group(PORTAL_GROUP) & patterns.contains_glob("message", pattern))
        .select(
            "event_id",
            *patterns.extract_glob_captures(
                "message", pattern, ["user_name", "action", "duration"]
            ),
        )
        .distinct()
        .groupBy("action")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_name").alias("users"),
            F.avg(parse_unsigned_double("duration")).alias("avg_ms"),
        )
    )


def log_pii_redaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    kinds: Mapping[str, patterns.EntityPattern] = patterns.ENTITY_PATTERNS,
) -> DataFrame:
    """Redact URLs, email addresses, timestamps and phone numbers in application messages.

    Only the redacted text is written to ``redacted_messages``. The returned DataFrame also contains the
    detected PII entities, so it is recomputed from the source and never persisted.
    """
    output_path = resolve_output_dir(spark, "log_pii_redaction", out_dir)
    findings_df = (
        read_app_records(spark, data_dir, "body")
        .filter(F.isnotnull("body"))
        .select(
            "event_id",
            patterns.redact("body", kinds).alias("redacted"),
            patterns.entities("body", kinds).alias("entities"),
        )
    )
    lake.overwrite(findings_df.drop("entities"), f"{output_path}/redacted_messages")
    return findings_df
