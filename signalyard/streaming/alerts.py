"""Alerts and triggers on streams of metric samples and log lines."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.clock import MINUTE
from signalyard.functions.columns import collect_matching_values
from signalyard.functions.labels import label_text
from signalyard.functions.numbers import finite
from signalyard.functions.times import add_seconds
from signalyard.operators.alerting import GaugeRule, firing_episodes
from signalyard.operators.joins import skew_join
from signalyard.operators.ranking import top_per_group
from signalyard.operators.sequences import find_threshold_crossings
from signalyard.operators.series import SERIES_KEYS, EvaluationGrid, is_metric
from signalyard.streaming.revisions import (
    RevisionContext,
    AffectedTimeRanges,
    maintain_incrementally,
)
from signalyard.streaming.runner import StreamJob, StreamSettings

# Thresholds for Kafka and Jenkins gauges, and how long each must be exceeded before the alert fires.
GAUGE_RULES = {
    "kafka_server_replicamanager_underreplicatedpartitions": GaugeRule(0, 5 * MINUTE),
    "kafka_consumer_fetch_manager_records_lag_max": GaugeRule(10000, 10 * MINUTE),
    "jenkins_queue_size_value": GaugeRule(5, 5 * MINUTE),
    "jenkins_node_offline_value": GaugeRule(0, 2 * MINUTE),
}

# Known failures in CI server logs, as (severity, regex) pairs.
FAILURE_PATTERNS = (
    ("CRITICAL", r"OutOfMemoryError"),
    ("CRITICAL", r"java.lang.OutOfMemoryError"),
    ("HIGH", r"hudson.remoting.ChannelClosedException"),
    ("HIGH", r"Connection refused"),
    ("HIGH", r"Agent went offline during the build"),
    ("HIGH", r"ERROR.*Authentication failed"),
    ("MEDIUM", r"ExecutorStepExecution\$PlaceholderTask"),
    ("MEDIUM", r"Build step.*failed with exception"),
)


def _read_finite_samples(job: StreamJob, *metrics: str) -> DataFrame:
    return job.source("metric_samples").filter(
        is_metric(*metrics) & finite("reading").isNotNull()
    )


def gauge_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: Mapping[str, GaugeRule] = GAUGE_RULES,
    grid: EvaluationGrid = EvaluationGrid(step_s=30),
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Evaluate gauge rules as samples arrive, and maintain one row per firing episode in ``episodes``."""
    job = StreamJob(spark, "gauge_alerts_stream", data_dir, out_dir, settings)
    episodes = job.keyed(
        "episodes",
        """metric string, address string, label_text string, active_since timestamp, fired_at timestamp,
           resolved_at timestamp, peak double""",
        [*SERIES_KEYS, "active_since"],
    )
    max_pending_s = max(rule.for_s for rule in rules.values()) + grid.step_s

    def evaluate(samples: DataFrame) -> DataFrame:
        return firing_episodes(samples, rules, grid)

    def recompute_affected(context: RevisionContext) -> tuple[DataFrame, DataFrame]:
        updated_ranges = context.touched(*SERIES_KEYS)
        lookahead_s = grid.window_s + grid.step_s
        filter_affected = partial(
            updated_ranges.near,
            start="active_since",
            end="resolved_at",
            ahead_s=lookahead_s,
        )
        stale_episodes = context.store(episodes.read(context.batch_id, filter_affected))
        # A breach that extends beyond the changed steps has either fired, and is already stored, or lasts
        # no longer than ``max_pending_s``.
        padded_ranges = updated_ranges.stretches.select(
            *SERIES_KEYS,
            add_seconds("since", -max_pending_s).alias("active_since"),
            add_seconds("until", lookahead_s + max_pending_s).alias("resolved_at"),
        )
        candidate_ranges = padded_ranges.unionByName(
            stale_episodes.select(*padded_ranges.columns)
        )
        input_ranges = AffectedTimeRanges(
            context.store, candidate_ranges, SERIES_KEYS, "active_since", "resolved_at"
        )
        return stale_episodes, filter_affected(
            evaluate(context.history_near(input_ranges, back_s=grid.window_s))
        )

    samples = (
        _read_finite_samples(job, *rules)
        .withColumn("label_text", label_text())
        .select(*SERIES_KEYS, "ts", "reading")
    )
    return maintain_incrementally(
        job, samples, "ts", episodes, evaluate, recompute_affected
    )


def stream_threshold_triggers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    metric: str = "MemoryUtilization",
    threshold: float = 80,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Write a row to ``actions`` whenever an address's reading crosses above or back below a threshold.

    Consecutive readings can be arbitrarily far apart, so ``day_ends`` stores each address's first and last
    reading per day.
    """
    job = StreamJob(spark, "stream_threshold_triggers", data_dir, out_dir, settings)
    actions = job.keyed(
        "actions",
        "address string, ts timestamp, direction string, reading double, previous_reading double",
        ["address", "ts"],
    )
    boundary_keys = ["address", "day", "side"]
    day_boundaries = job.keyed(
        "day_ends",
        "address string, day date, side int, ts timestamp, reading double",
        boundary_keys,
    )

    def update_day_boundaries(readings: DataFrame, batch_id: int) -> None:
        sort_order = [(F.col("side") * F.unix_micros("ts")).desc(), F.desc("reading")]
        candidates = readings.select(
            "*", F.to_date("ts").alias("day"), F.explode(F.lit([-1, 1])).alias("side")
        )
        day_boundaries.merge(
            candidates,
            lambda df: top_per_group(df, boundary_keys, sort_order, 1),
            batch_id,
        )

    def evaluate(readings: DataFrame) -> DataFrame:
        return find_threshold_crossings(readings, ["address"], threshold)

    def recompute_affected(context: RevisionContext) -> tuple[DataFrame, DataFrame]:
        updated_ranges = context.touched("address")
        ts = F.col("ts")
        boundary_readings = day_boundaries.read(
            only=lambda df: skew_join(
                df, updated_ranges.stretches, ["address"], "left_semi"
            )
        )
        readings = context.history.read(updated_ranges.days()).unionByName(
            boundary_readings.drop("day", "side")
        )
        neighbours = context.store(
            skew_join(readings, updated_ranges.stretches, ["address"])
            .groupBy("address", "since", "until")
            .agg(
                F.coalesce(F.max(F.when(ts < F.col("since"), ts)), "since").alias(
                    "previous"
                ),
                F.coalesce(F.min(F.when(ts > F.col("until"), ts)), "until").alias(
                    "next"
                ),
            )
        )
        input_readings = skew_join(
            readings,
            neighbours,
            ["address"],
            "left_semi",
            ts.between(F.col("previous"), F.col("next")),
        )
        filter_affected = partial(
            AffectedTimeRanges(
                context.store, neighbours, ["address"], "since", "next"
            ).near,
            start="ts",
        )
        return actions.read(context.batch_id, filter_affected), filter_affected(
            evaluate(input_readings)
        )

    samples = _read_finite_samples(job, metric).select("address", "ts", "reading")
    return maintain_incrementally(
        job, samples, "ts", actions, evaluate, recompute_affected, update_day_boundaries
    )


def ci_log_pattern_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    patterns: Sequence[tuple[str, str]] = FAILURE_PATTERNS,
    notify_on: Collection[str] = ("CRITICAL", "HIGH"),
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Append each failure pattern match in CI server logs to ``alert_log``.

    Matches with a severity in ``notify_on`` are also appended to ``notifications``.
    """
    job = StreamJob(spark, "ci_log_pattern_alerts", data_dir, out_dir, settings)
    matched_rules = collect_matching_values(
        (
            F.col("line_text").rlike(pattern),
            F.struct(
                F.lit(rule_no).alias("rule_no"), F.lit(severity).alias("severity")
            ),
        )
        for rule_no, (severity, pattern) in enumerate(patterns, 1)
    )
    alerts = (
        job.source("file_lines")
        .filter(F.col("kind") == "server_log")
        .select("*", F.inline(matched_rules))
        .withColumn("notify", F.col("severity").isin(*notify_on))
        .select(
            "file_path", "line_no", "rule_no", "severity", "notify", "host", "line_text"
        )
    )
    alert_log = job.log("alert_log", alerts.schema)
    notifications = job.log("notifications", alerts.schema)

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        notifications.append(
            alert_log.append(batch, batch_id).filter("notify"), batch_id
        )

    job.each_batch(alerts, write_alerts, cache=False)
    return alert_log.read()
