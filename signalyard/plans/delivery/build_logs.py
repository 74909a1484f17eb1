"""Jobs that process build server logs and load test result files."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.functions.columns import first_matching_label, first_match, is_true
from signalyard.functions.patterns import is_full_match
from signalyard.operators.ranking import top_per_group
from signalyard.sources import lake
from signalyard.sources.files import read_shipped_lines
from signalyard.workspace import resolve_output_dir, spill

LINES_PER_SLICE = 20_000


class LogFormat(NamedTuple):
    log_type: str
    entry_start: str


# Maps each file kind to its log type and the regex that matches the first line of an entry.
LOG_FORMATS = {
    "server_log": LogFormat("application", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
    "build_log": LogFormat("build", r"^\["),
}


def merge_multiline_entries(
    lines: DataFrame, is_entry_start: Column, lines_per_slice: int = LINES_PER_SLICE
) -> DataFrame:
    """Merge continuation lines into the preceding log entry, without processing a whole file in one task.

    Each entry takes ``host`` and ``read_at`` from its first line. Lines before a file's first entry start
    form a single entry. Each slice of a file is merged independently, and only the fragments at slice
    boundaries are shuffled again.
    """
    file_keys = ["file_path", "kind"]
    entry_id = F.col("entry")

    def forward_fill_entry_id(df: DataFrame, *partition_cols: str) -> DataFrame:
        return df.withColumn(
            "entry",
            F.max(entry_id).over(
                Window.partitionBy(*partition_cols).orderBy("first_line")
            ),
        )

    def merge_fragments(df: DataFrame, *keys: str) -> DataFrame:
        sorted_fragments = F.sort_array(
            F.collect_list(F.struct("first_line", "message"))
        )
        return df.groupBy(*keys).agg(
            F.min("first_line").alias("first_line"),
            F.min_by("host", "first_line").alias("host"),
            F.min_by("read_at", "first_line").alias("read_at"),
            F.sum("line_count").alias("line_count"),
            F.array_join(sorted_fragments["message"], "\n").alias("message"),
        )

    line_no = F.col("line_no")
    sliced_lines = lines.withColumns(
        {
            "entry": F.when(is_entry_start, line_no),
            "slice": F.floor(line_no / lines_per_slice),
            "line_count": F.lit(1),
        }
    ).withColumnsRenamed({"line_no": "first_line", "line_text": "message"})
    is_complete = is_true(
        entry_id < F.max(entry_id).over(Window.partitionBy(*file_keys, "slice"))
    )
    flagged_lines = forward_fill_entry_id(sliced_lines, *file_keys, "slice").withColumn(
        "is_whole", is_complete
    )
    fragments = spill(
        merge_fragments(flagged_lines, *file_keys, "slice", "entry", "is_whole")
    )
    boundary_entries = merge_fragments(
        forward_fill_entry_id(fragments.filter("NOT is_whole"), *file_keys),
        *file_keys,
        "entry",
    ).drop("entry")
    return (
        fragments.filter("is_whole")
        .select(*boundary_entries.columns)
        .unionByName(boundary_entries)
    )


def ci_log_shipping(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    service: str = "jenkins",
    formats: Mapping[str, LogFormat] = LOG_FORMATS,
) -> DataFrame:
    """Upsert merged log entries into ``entries``, partitioned by daily index.

    Reprocessing an entry overwrites its existing row. Entries from files removed by log rotation are retained.
    """
    output_dir = resolve_output_dir(spark, "ci_log_shipping", out_dir)
    format_cases = [
        (F.col("kind") == kind, log_format) for kind, log_format in formats.items()
    ]
    is_entry_start = first_match(
        (is_kind, F.col("line_text").rlike(fmt.entry_start))
        for is_kind, fmt in format_cases
    )
    entries = merge_multiline_entries(
        read_shipped_lines(spark, data_dir, *formats), is_entry_start
    ).select(
        "file_path",
        "first_line",
        first_match((is_kind, fmt.log_type) for is_kind, fmt in format_cases).alias(
            "log_type"
        ),
        "host",
        F.concat(
            F.lit(f"{service}-logs-"), F.date_format("read_at", "yyyy.MM.dd")
        ).alias("index_name"),
        "line_count",
        "message",
        F.lit(service).alias("service"),
    )
    return lake.upsert_partitions(
        entries, f"{output_dir}/entries", ["file_path", "first_line"], "index_name"
    ).drop("service")


def log_file_grep(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "(?i)error|exception",
    exclude_text: str | None = "[DEBUG",
    tail: int = 10,
) -> DataFrame:
    """Search all build server logs for lines that match ``pattern`` and do not contain ``exclude_text``.

    Returns one row per file with its line and match counts, the line number of the first match, the last
    ``tail`` matches and the number of distinct matching lines that occur more than once.
    """
    lines = read_shipped_lines(spark, data_dir, *LOG_FORMATS)
    is_match = F.col("line_text").rlike(pattern)
    if exclude_text:
        is_match &= ~F.col("line_text").contains(exclude_text)
    has_matched_text = F.isnotnull("matched_text")
    counts = (
        lines.groupBy(
            "file_path", F.when(is_match, F.col("line_text")).alias("matched_text")
        )
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first"))
        .groupBy("file_path")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(F.when(has_matched_text, F.col("lines")).otherwise(0)).alias(
                "matches"
            ),
            F.min(F.when(has_matched_text, F.col("first"))).alias("first_match"),
            F.count_if(has_matched_text & (F.col("lines") > 1)).alias("repeated_texts"),
        )
    )
    tail_matches = (
        top_per_group(lines.filter(is_match), ["file_path"], [F.desc("line_no")], tail)
        .groupBy("file_path")
        .agg(
            F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
                "line_text"
            ].alias("texts")
        )
    )
    last_matches = F.coalesce("texts", F.array()).alias("last_matches")
    return counts.join(tail_matches, "file_path", "left").select(
        "file_path",
        "line_count",
        "matches",
        "first_match",
        last_matches,
        "repeated_texts",
    )


def load_test_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limit_ms: float = 2000,
) -> DataFrame:
    """Check the mean response time of each load test result file against ``limit_ms``.

    The ``trend`` table retains the latest verdict for every run, even after its source file is deleted.
    """
    trend_table = lake.SnapshotTable(
        spark, f"{resolve_output_dir(spark, 'load_test_gate', out_dir)}/trend"
    )
    line_text = F.col("line_text")
    mean_ms = F.col("mean_ms")
    is_data_row = (line_text != "") & ~line_text.startswith("timeStamp")
    raw_elapsed = F.get(F.split(line_text, ",", 3), 1)
    elapsed_ms = F.when(
        is_data_row & is_full_match(raw_elapsed, "[0-9]{1,9}"),
        raw_elapsed.try_cast("bigint"),
    )
    runs = (
        read_shipped_lines(spark, data_dir, "load_test")
        .groupBy("file_path")
        .agg(
            F.count(elapsed_ms).alias("samples"),
            (F.count_if(is_data_row) - F.count(elapsed_ms)).alias("bad_lines"),
            F.avg(elapsed_ms).alias("mean_ms"),
        )
        .withColumn(
            "verdict",
            first_matching_label(
                {"NO_DATA": mean_ms.isNull(), "FAIL": mean_ms > limit_ms}, "PASS"
            ),
        )
    )
    if trend_table.version:
        runs = runs.unionByName(trend_table.read().join(runs, "file_path", "left_anti"))
    return trend_table.write(runs)
