"""Match log events against a watchlist of regular expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.pattern_index import PatternIndex, is_valid_regex
from signalyard.operators.ranking import top_per_group
from signalyard.operators.sizing import spread
from signalyard.sources import lake
from signalyard.sources.catalog import read_table
from signalyard.workspace import resolve_output_dir, releasing_spills

# Ordered from lowest to highest severity.
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def log_watchlist_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules_dir: str | None = None,
) -> DataFrame:
    """Write one row to ``alerts`` for each log event and watchlist pattern it matches.

    The ``watchlist`` table is read from ``rules_dir`` (default: ``data_dir``) and may be of any size. Patterns are
    deduplicated, keeping the highest severity. Patterns that do not compile are written to ``rejected_rules``.
    """
    output_dir = resolve_output_dir(spark, "log_watchlist_scan", out_dir)
    watchlist = read_table(spark, rules_dir or data_dir, "watchlist")
    lake.overwrite(
        watchlist.filter(~is_valid_regex("pattern")), f"{output_dir}/rejected_rules"
    )
    severity_order = [
        F.array_position(F.lit(list(SEVERITIES)), F.col("severity")).desc(),
        "severity",
    ]
    rules = top_per_group(watchlist, ["pattern"], severity_order, 1).drop("place")
    events = read_table(spark, data_dir, "log_events").select(
        "event_id", "log_group", "message"
    )
    with releasing_spills(spark):
        alerts = PatternIndex.build(rules, events, "message").matches(
            spread(events), ["event_id"], "message"
        )
        return lake.overwrite(
            alerts.select("event_id", "pattern", "severity", "log_group"),
            f"{output_dir}/alerts",
        )
