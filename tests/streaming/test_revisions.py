"""Test that the cost of revising earlier results scales with the incoming batch. All events are synthetic."""

import random
from pathlib import Path

import pytest

from signalyard import streaming
from signalyard.clock import DAY
from signalyard.streaming import sql, tables
from signalyard.streaming.revisions import AffectedTimeRanges
from signalyard.streaming.runner import StreamSettings
from signalyard.workspace import spill
from tests.support import assert_matches_sql, at, make_df, physical_plan, rows

INCREMENTAL_JOBS = [
    "stream_sliding_average",
    "stream_snapshot_groups",
    "stream_threshold_triggers",
    "gauge_alerts_stream",
]


def add_events_and_samples(data, points, first_offset):
    """Add ``(key, second, value)`` points as both user events and metric samples."""
    events = [
        {"timestamp": at(second).isoformat(), "user_id": key, "value": value}
        for key, second, value in points
    ]
    data.add_records("user-events", events, first_offset)
    metrics = "MemoryUtilization", "jenkins_node_offline_value"
    samples = [
        (name, str(key), [], at(second), value)
        for key, second, value in points
        for name in metrics
    ]
    return data.add("metric_samples", samples)


def test_stored_rows_are_filtered_to_affected_ranges_before_shuffle(spark, out):
    schema = "key int, ends timestamp"
    table = tables.KeyedTable(spark, out, schema, ["key"])
    table.upsert(make_df(spark, schema, [(1, at(9)), (2, at(9)), (3, at(9))]), 0)
    table.replace(
        make_df(spark, schema, [(1, at(9))]), make_df(spark, schema, [(1, at(0))]), 1
    )
    affected_ranges = AffectedTimeRanges(
        spill, make_df(spark, schema, [(1, at(9)), (2, at(9))]), ["key"], "ends"
    )
    filtered_df = table.read(
        only=lambda stored_df: affected_ranges.near(stored_df, "ends")
    )
    plan = physical_plan(filtered_df)
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
        < plan.index("GreaterThanOrEqual(ends")
    )
    assert rows(filtered_df) == [(2, at(9))]


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_unaffected_history_partitions_are_not_read(spark, data, out, name):
    job = getattr(streaming, name)
    job(
        spark,
        add_events_and_samples(
            data,
            [(1, day * DAY + second, 90) for day in (-5, 0, 5) for second in (0, 60)],
            0,
        ),
        out,
    )
    # Corrupt the earlier and later day partitions so that the job fails if it reads either of them.
    earlier_partition, _, later_partition = sorted(Path(out, "history").glob("day=*"))
    for file in [
        *earlier_partition.rglob("*.parquet"),
        *later_partition.rglob("*.parquet"),
    ]:
        file.write_text("no Parquet")
    revised_df = job(
        spark,
        add_events_and_samples(data, [(1, -30, 0), (1, 60, 95), (1, 200, 0)], 100),
        out,
    )
    assert_matches_sql(revised_df, getattr(sql, name.upper()), data.path)


@pytest.mark.parametrize(
    "name", ["stream_sliding_average", "stream_snapshot_groups", "stream_user_sessions"]
)
def test_late_event_reads_and_compacts_only_affected_result_partitions(
    spark, data, out, name, monkeypatch
):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 2)
    job = getattr(streaming, name)
    job(
        spark,
        add_events_and_samples(
            data,
            [(1, day * DAY + second, 90) for day in (-5, 0, 5) for second in (0, 60)],
            0,
        ),
        out,
    )
    # Temporarily corrupt the day partition between the two new events to verify that it is not read.
    earlier_partition, middle_partition, later_partition = sorted(
        Path(out).glob("*/days=*")
    )
    original_contents = {
        file: file.read_bytes() for file in middle_partition.rglob("*.parquet")
    }
    for file in original_contents:
        file.write_text("no Parquet")
    job(
        spark,
        add_events_and_samples(data, [(1, -5 * DAY, 0), (1, 5 * DAY + 70, 0)], 100),
        out,
    )
    assert sorted(
        snapshot_dir.parents[1] for snapshot_dir in Path(out).rglob("is_snapshot=true")
    ) == [earlier_partition, later_partition]
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_matches_sql(
        job(spark, data.path, out), getattr(sql, name.upper()), data.path
    )


@pytest.mark.parametrize("name", [*INCREMENTAL_JOBS, "stream_user_sessions"])
def test_out_of_order_time_ranges_match_sql(
    spark, data, name, as_if_large, monkeypatch
):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 2)
    rng, batches = random.Random(9), [[], [], [], []]
    for key in range(30):
        second, value = DAY // 2 - 600, 0
        for batch in rng.choices(batches, k=6):
            for _ in range(rng.randint(1, 8)):
                second += rng.choices(
                    [0, 30, 45, 280, 1700, 2 * DAY], [1, 9, 9, 5, 2, 1]
                )[0]
                value = rng.choice([value, value, value, 0, 85, 99])
                batch.append((key, second, value))
    for batch_index, batch in enumerate(batches):
        add_events_and_samples(data, batch, 1000 * batch_index)
    result_df = getattr(streaming, name)(
        spark, data.path, settings=StreamSettings(files_per_batch=1)
    )
    assert_matches_sql(result_df, getattr(sql, name.upper()), data.path)
