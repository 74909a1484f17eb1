"""Test that more samples increase the task count without changing task size or results. All samples are synthetic.

A simulated 40 MB input yields 40 tasks for sorting samples, 10 batches, and 5 tasks for grouping by step.
"""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from signalyard.operators import sizing
from signalyard.operators.series import is_metric
from signalyard.plans import metrics
from signalyard.plans.metrics import sql
from signalyard.session import overridden
from signalyard.sources.catalog import SCHEMAS, read_table
from signalyard.sources.metrics import read_samples
from signalyard.workspace import releasing_spills
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    at,
    rows,
    count_tasks_per_stage,
    stored,
)


def make_increasing_series(metric, start_value, increment, **labels):
    """Build two series that cross an hour boundary, where their samples are split across tasks."""
    points = [(at(60 * n - 600), float(start_value + increment * n)) for n in range(20)]
    return [
        (metric, address, list(labels.items()), *point)
        for address in ("a:1", "b:1")
        for point in points
    ]


@pytest.fixture
def tasks_of(spark, data, as_if_megabytes):
    """Return a function that checks a job against its reference SQL and returns the task count per stage."""
    as_if_megabytes(40)

    def run(job, samples, table="metric_samples", **options):
        path = data.add(table, samples)
        reference_sql = getattr(sql, job.__name__.upper())
        return count_tasks_per_stage(
            spark,
            lambda: assert_matches_sql(
                job(spark, path, **options), reference_sql, path
            ),
        )

    return run


def test_relabel_batches_samples_regardless_of_day_or_label_order(spark, tasks_of, out):
    labels = [("a", "1"), ("b", "2")]
    points = [
        (labels, at(), 1.0),
        (labels, at(), 1.0),
        (labels[::-1], at(), None),
        (labels, at(-(10**6)), 2.0),
    ]
    assert 10 in tasks_of(
        metrics.metric_relabel, [("up", "h:1", *point) for point in points], out_dir=out
    )
    expected_labels = [*labels, ("instance", "h")]
    assert_rows_equal(
        stored(spark, f"{out}/samples"),
        [("up", "h:1", expected_labels, *point[1:]) for point in points],
    )


def test_counter_rates_bounds_task_size(tasks_of):
    assert 40 in tasks_of(
        metrics.counter_rates,
        make_increasing_series("calls_total", 0, 3)
        + make_increasing_series("calls_total", 30, -1),
    )


def test_retention_rollup_bounds_task_size(tasks_of):
    samples = (
        make_increasing_series("load", 0, 3)
        + make_increasing_series("load", 30, -1)
        + [("load", "a:1", [], at(-(10**7)), 1.0)]
    )
    assert tasks_of(metrics.metric_retention_rollup, samples).count(40) == 2


@pytest.fixture
def files_per_scan_task(spark, data, as_if_megabytes):
    """Return a function that checks a job against its SQL on simulated 8 MB files and returns files per scan task."""
    num_files = 3 * spark.sparkContext.defaultParallelism
    as_if_megabytes(8 * num_files)

    def run(job, samples):
        for i in range(num_files):
            data.add("metric_samples", samples[i::num_files])
        original_conf = spark.conf.getAll
        reference_sql = getattr(sql, job.__name__.upper())
        task_counts = count_tasks_per_stage(
            spark,
            lambda: assert_matches_sql(job(spark, data.path), reference_sql, data.path),
        )
        assert spark.conf.getAll == original_conf and not spark.catalog.listTables(
            "global_temp", "scan_*"
        )
        return num_files / task_counts[0]

    return run


def test_counter_rates_bounds_input_split_size(files_per_scan_task):
    samples = make_increasing_series("calls_total", 0, 3) + make_increasing_series(
        "calls_total", 30, -1
    )
    assert files_per_scan_task(metrics.counter_rates, samples) == 1


def count_rows_per_partition(samples_df):
    return [
        count for _, count in rows(samples_df.groupBy(F.spark_partition_id()).count())
    ]


@pytest.fixture
def as_if_huge_row_groups(monkeypatch):
    """Simulate oversized row groups by lowering the per-task limits to 20 rows or bytes."""
    for limit_name in ("SCAN_ROWS", "SORT_ROWS", "COPY_FILE_ROWS", "COPY_SPLIT_BYTES"):
        monkeypatch.setattr(sizing, limit_name, 20, raising=False)


def test_counters_in_oversized_row_group_are_split_across_tasks(
    spark, data, as_if_huge_row_groups
):
    samples = make_increasing_series(
        "calls_total", 0, 3, a="1", b=None
    ) + make_increasing_series("calls_total", 30, -1, b=None, a="1")
    samples += [
        ("calls_total", "a:1", [], at(), reading)
        for reading in (None, float("nan"), float("inf"))
    ]
    path = data.add("metric_samples", samples + make_increasing_series("load", 0, 1))
    partition_sizes = count_rows_per_partition(
        read_samples(spark, path, is_metric("calls_total"))
    )
    assert max(partition_sizes) <= 20 and sum(partition_sizes) == 80
    assert_matches_sql(metrics.counter_rates(spark, path), sql.COUNTER_RATES, path)


def test_task_count_uses_source_table_size_after_copying_oversized_row_group(
    spark, data, as_if_huge_row_groups
):
    path = data.add(
        "metric_samples",
        make_increasing_series("calls_total", 0, 3)
        + make_increasing_series("load", 0, 1),
    )
    source_df = read_table(spark, path, "metric_samples")
    samples_df = read_samples(spark, path, is_metric("calls_total"))
    assert samples_df.inputFiles() != source_df.inputFiles() and sizing.task_count(
        samples_df, 1
    ) == sizing.task_count(source_df, 1)


def test_selective_read_of_oversized_row_group_skips_copy(
    spark, data, as_if_huge_row_groups
):
    path = data.add(
        "metric_samples",
        make_increasing_series("calls_total", 0, 3)[:20]
        + make_increasing_series("load", 0, 1),
    )
    source_df = read_table(spark, path, "metric_samples")
    samples_df = read_samples(spark, path, is_metric("calls_total"))
    assert (
        samples_df.inputFiles() == source_df.inputFiles() and samples_df.count() == 20
    )


def test_oversized_row_group_without_counters_returns_no_rates(
    spark, data, as_if_huge_row_groups
):
    assert_rows_equal(
        metrics.counter_rates(
            spark, data.add("metric_samples", make_increasing_series("load", 0, 1))
        ),
        [],
    )


@pytest.mark.parametrize(
    "job", [metrics.metric_relabel, metrics.metric_retention_rollup]
)
def test_jobs_preserve_all_samples_in_oversized_row_group(
    spark, data, as_if_huge_row_groups, job
):
    samples = make_increasing_series(
        "container_spec_cpu_quota", 100, 0
    ) + make_increasing_series("container_spec_cpu_period", 100, 0)
    for table in ("metric_samples", "platform_samples"):
        data.add(
            table,
            samples
            + 2 * make_increasing_series("container_cpu_usage_seconds_total", 0, 1),
        )
    assert_matches_sql(
        job(spark, data.path), getattr(sql, job.__name__.upper()), data.path
    )


def test_single_file_with_small_row_groups_keeps_splits_without_copy(
    spark, tmp_path, as_if_megabytes, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    file = tmp_path / "metric_samples.parquet"
    samples = [
        row
        for i in range(4 * cores)
        for row in make_increasing_series("calls_total", 0, 3, number=str(i))
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["metric_samples"], samples), file, row_group_size=20
    )
    as_if_megabytes(8 * 4 * cores)
    monkeypatch.setattr(sizing, "TRIVIAL_BYTES", 0)
    with overridden(spark, "spark.sql.files.openCostInBytes", 1):
        samples_df = read_samples(spark, str(tmp_path), is_metric("calls_total"))
        partition_sizes = count_rows_per_partition(samples_df)
    assert (
        len(partition_sizes) > cores
        and sum(partition_sizes) == len(samples)
        and samples_df.inputFiles() == [file.as_uri()]
    )


def test_small_files_with_many_rows_are_split_by_row_count_without_copy(
    spark, data, monkeypatch
):
    num_files = 4 * spark.sparkContext.defaultParallelism
    for i in range(num_files):
        data.add(
            "metric_samples", make_increasing_series("calls_total", 0, 3, number=str(i))
        )
    for limit_name, value in {
        "SCAN_ROWS": 40,
        "SORT_ROWS": 80,
        "COPY_SPLIT_BYTES": 20,
    }.items():
        monkeypatch.setattr(sizing, limit_name, value)
    samples_df = read_samples(spark, data.path, is_metric("calls_total"))
    assert count_rows_per_partition(samples_df) == [40] * num_files
    assert set(samples_df.inputFiles()) == set(
        read_table(spark, data.path, "metric_samples").inputFiles()
    )
    assert_matches_sql(
        metrics.counter_rates(spark, data.path), sql.COUNTER_RATES, data.path
    )


def test_single_small_file_with_many_rows_is_split_by_row_count_without_copy(
    spark, tmp_path, monkeypatch
):
    num_row_groups = 4 * spark.sparkContext.defaultParallelism
    file = tmp_path / "metric_samples.parquet"
    samples = [
        row
        for i in range(num_row_groups)
        for row in make_increasing_series("calls_total", 0, 3, number=str(i))
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["metric_samples"], samples), file, row_group_size=40
    )
    for limit_name, value in {
        "SCAN_ROWS": 20,
        "SORT_ROWS": 80,
        "COPY_SPLIT_BYTES": 20,
    }.items():
        monkeypatch.setattr(sizing, limit_name, value)
    samples_df = read_samples(spark, str(tmp_path), is_metric("calls_total"))
    partition_sizes = count_rows_per_partition(samples_df)
    assert (
        max(partition_sizes) <= 80
        and sum(partition_sizes) == len(samples)
        and samples_df.inputFiles() == [file.as_uri()]
    )


def test_oversized_row_group_copy_is_cleaned_up_with_other_spills(
    spark, data, as_if_huge_row_groups
):
    path = data.add("metric_samples", make_increasing_series("calls_total", 0, 3))
    with releasing_spills(spark):
        spill_files = [
            Path(urlparse(file).path)
            for file in metrics.counter_rates(spark, path).inputFiles()
        ]
        assert spill_files and all(file.exists() for file in spill_files)
    assert not any(file.exists() for file in spill_files)
    assert read_table(spark, path, "metric_samples").count() == 40
