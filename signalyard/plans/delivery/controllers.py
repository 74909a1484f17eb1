"""Jobs that monitor build controllers using poll results and plugin lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.clock import MINUTE
from signalyard.functions.columns import (
    collect_matching_values,
    first_matching_label,
    is_true,
)
from signalyard.functions.numbers import array_sum
from signalyard.functions.text import find_all_matches, substring_after
from signalyard.operators.alerting import alert_states
from signalyard.operators.joins import skew_join
from signalyard.operators.series import EvaluationGrid, latest_readings
from signalyard.sources import lake
from signalyard.sources.catalog import read_table
from signalyard.sources.files import append_new_lines, read_shipped_lines
from signalyard.workspace import resolve_output_dir

POLL_COLUMNS = ("poll_id", "controller", "polled_at")


def _health_metrics() -> dict[str, Column]:
    """Return metric expressions by name. A null array means its request failed, so its metrics are null."""
    max_wait_ms = F.unix_millis("polled_at") - F.array_min("queue_items.in_queue_since")
    busy_counts = F.transform(
        "computers",
        lambda node: F.array_size(
            F.array_compact(node["executors"]["current_executable"])
        ),
    )
    return {
        "queue_length": F.array_size("queue_items"),
        "queue_wait_s": F.when(
            F.isnotnull("queue_items"),
            F.coalesce((max_wait_ms / 1000).cast("bigint"), F.lit(0)),
        ),
        "total_executors": array_sum(F.col("computers.num_executors")),
        "busy_executors": array_sum(busy_counts).cast("int"),
        "offline_nodes": F.array_size(
            F.filter("computers", lambda node: node["offline"])
        ),
        "failed_jobs": F.array_size(
            F.filter("jobs.outcome", lambda outcome: outcome == "FAILURE")
        ),
    }


def ci_health_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute queue, executor, agent and failure metrics for each poll.

    Appends one line of ``name=value`` pairs to the ``metrics_log`` text directory for each poll not yet logged.
    """
    output_dir = resolve_output_dir(spark, "ci_health_metrics", out_dir)
    metrics = _health_metrics()
    health_df = (
        read_table(spark, data_dir, "ci_polls")
        .withColumns(metrics)
        .select(*POLL_COLUMNS, *metrics)
    )
    string_cols = {name: F.col(name).cast("string") for name in health_df.columns}
    string_cols["polled_at"] = F.date_format("polled_at", "yyyy-MM-dd'T'HH:mm:ssX")
    pairs = (
        F.concat(F.lit(f"{name}="), F.coalesce(value, F.lit("unknown")))
        for name, value in string_cols.items()
    )
    append_new_lines(
        health_df.select(F.concat_ws(" ", *pairs)), f"{output_dir}/metrics_log"
    )
    return health_df


def executor_saturation_alert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold_pct: float = 85,
    for_s: int = 10 * MINUTE,
    grid: EvaluationGrid = EvaluationGrid(step_s=30),
) -> DataFrame:
    """Alert on sustained high executor utilisation per controller and write the states to ``alert_states``."""
    output_dir = resolve_output_dir(spark, "executor_saturation_alert", out_dir)
    metrics = _health_metrics()
    polls = read_table(spark, data_dir, "executor_polls")
    utilisation = (
        polls.unionByName(
            read_table(spark, data_dir, "ci_polls").select(*polls.columns)
        )
        .groupBy("controller", F.col("polled_at").alias("ts"))
        .agg(
            F.max(
                F.try_divide(
                    100 * metrics["busy_executors"], metrics["total_executors"]
                )
            ).alias("reading")
        )
        .filter(F.isnotnull("reading"))
    )
    saturated = latest_readings(utilisation, grid).filter(
        F.col("reading") > threshold_pct
    )
    states = alert_states(
        saturated.withColumnRenamed("reading", "busy_pct"),
        ["controller"],
        grid.step_s,
        for_s,
    )
    return lake.overwrite(states, f"{output_dir}/alert_states")


def slow_build_watch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    estimate_factor: float = 2.0,
    max_duration_ms: int = 7_200_000,
) -> DataFrame:
    """Append running builds that far exceed their estimate, or exceed ``max_duration_ms``, to ``build_performance``."""
    output_dir = resolve_output_dir(spark, "slow_build_watch", out_dir)
    duration = F.col("job.duration_ms")
    findings = collect_matching_values(
        [
            (duration > estimate_factor * F.col("job.estimated_ms"), "SLOW_BUILD"),
            (duration > max_duration_ms, "LONG_RUNNING"),
        ]
    )
    key_cols = ["poll_id", "job_pos", "finding"]
    slow_builds = (
        read_table(spark, data_dir, "ci_polls")
        .select(*POLL_COLUMNS, F.posexplode("jobs").alias("index", "job"))
        .filter("job.building")
        .withColumn("job_pos", F.col("index") + 1)
        .withColumn("finding", F.explode(findings))
        .select(
            *key_cols,
            "controller",
            "polled_at",
            "job.job_name",
            "job.duration_ms",
            "job.estimated_ms",
        )
    )
    return lake.append_new_rows(
        slow_builds, f"{output_dir}/build_performance", key_cols
    )


def plugin_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each controller's required plugins with the installed and latest versions, writing to ``audit``.

    Requirement lines not in ``name:version`` format and plugins with no latest version are written to ``warnings``.
    """
    output_dir = resolve_output_dir(spark, "plugin_audit", out_dir)
    source_cols = ["file_path", "line_no", "host"]
    tokens = find_all_matches("line_text", "[^ ]+")

    def first_listed_version(kind: str) -> Column:
        return F.min_by(
            "version", F.when(F.col("kind") == kind, F.struct("file_path", "line_no"))
        )

    versions = (
        read_shipped_lines(spark, data_dir, "plugins_installed", "plugins_latest")
        .withColumns({"plugin": F.get(tokens, 0), "version": F.get(tokens, 1)})
        .filter(F.isnotnull("version"))
        .groupBy("host", "plugin")
        .agg(
            first_listed_version("plugins_installed").alias("installed"),
            first_listed_version("plugins_latest").alias("latest"),
        )
    )
    requirements = read_shipped_lines(spark, data_dir, "plugins_wanted").withColumns(
        {
            "plugin": F.substring_index("line_text", ":", 1),
            "wanted": substring_after("line_text", ":"),
        }
    )
    is_valid = is_true((F.col("plugin") != "") & (F.col("wanted") != ""))
    status_conditions = {
        "MISSING": F.isnull("installed"),
        "VERSION MISMATCH": F.col("installed") != F.col("wanted"),
    }
    comparison = skew_join(
        requirements.filter(is_valid), versions, ["host", "plugin"], "left"
    ).select(
        *source_cols,
        "plugin",
        "wanted",
        "installed",
        "latest",
        first_matching_label(status_conditions, "OK").alias("status"),
    )
    audit = lake.overwrite(comparison, f"{output_dir}/audit")

    def build_warnings(df: DataFrame, warning: str, subject_col: str) -> DataFrame:
        return df.select(
            *source_cols,
            F.lit(warning).alias("warning"),
            F.col(subject_col).alias("subject"),
        )

    skipped_lines = build_warnings(
        requirements.filter(~is_valid), "skipped_line", "line_text"
    )
    missing_latest = build_warnings(
        audit.filter(F.isnull("latest")), "no_latest_version", "plugin"
    )
    lake.overwrite(skipped_lines.unionByName(missing_latest), f"{output_dir}/warnings")
    return audit
