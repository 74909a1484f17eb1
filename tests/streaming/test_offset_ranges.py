"""Test splitting a large file into micro-batches with a bounded record count. All records are synthetic."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from signalyard import streaming
from signalyard.session import overridden
from signalyard.streaming import sql, tables
from signalyard.streaming.offset_ranges import OffsetRanges
from signalyard.streaming.runner import StreamSettings
from tests.support import NOON, assert_matches_sql, stored


def inject_failure_after_call(monkeypatch, target, method_name, at_call):
    """Patch a method to raise once, after the call with zero-based index ``at_call`` completes."""
    original_method = getattr(target, method_name)
    call_counter = iter(range(1000))

    def call_then_fail(*args):
        result = original_method(*args)
        if next(call_counter) == at_call:
            raise OSError("crashed")
        return result

    monkeypatch.setattr(target, method_name, call_then_fail)


def test_batches_are_consecutive_offset_ranges_processed_exactly_once_despite_crashes(
    spark, data, out, monkeypatch
):
    monkeypatch.setattr("signalyard.streaming.offset_ranges.RANGES_PER_TASK", 2)
    positions = [
        (partition, 7 * offset)
        for partition, count in enumerate([250, 1, 69])
        for offset in range(count)
    ]
    shuffled = random.Random(0).sample(positions, len(positions))
    data.add(
        "topic_records",
        [
            ("user-events", *position, None, "x", NOON)
            for position in shuffled + shuffled[:20]
        ],
    )
    inject_failure_after_call(monkeypatch, OffsetRanges, "_publish", at_call=0)
    inject_failure_after_call(monkeypatch, tables.BatchLog, "append", at_call=1)
    settings = StreamSettings(records_per_batch=100)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="crashed"):
            streaming.uppercase_stream(spark, data.path, out, settings=settings)
    data.add(
        "topic_records",
        [("user-events", 3, 0, None, "x", NOON), ("other", 0, 0, None, "x", NOON)],
    )
    streaming.uppercase_stream(spark, data.path, out, settings=settings)
    output_rows = sorted(
        stored(
            spark, f"{out}/output_topic", "batch_id", "partition_id", "record_offset"
        )
    )
    batch_ids = [batch_id for batch_id, *_ in output_rows]
    assert [row[1:] for row in output_rows] == [*positions, (3, 0)]
    assert max(map(batch_ids.count, batch_ids)) <= 100 and len(set(batch_ids)) <= 6


def test_sample_file_is_consumed_in_batches_of_at_most_1000_records(
    spark, sample_dir, out
):
    result_df = streaming.consume_with_dead_letters(
        spark, sample_dir, out, settings=StreamSettings(records_per_batch=1000)
    )
    assert_matches_sql(result_df, sql.CONSUME_WITH_DEAD_LETTERS, sample_dir)
    batch_ids = stored(spark, f"{out}/events", "batch_id") + stored(
        spark, f"{out}/dead_letters", "batch_id"
    )
    assert len(set(batch_ids)) > 2 and max(map(batch_ids.count, set(batch_ids))) <= 1000


def test_running_job_splits_and_consumes_files_on_arrival(spark, data, out):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (
            Path(out, f"checkpoint/commits/{batch_id}").exists()
            or future.done()
            or time.monotonic() > deadline
        ):
            time.sleep(0.1)

    data.add_records("user-events", ["a", "b", "c"])
    settings = StreamSettings(records_per_batch=2, every="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.uppercase_stream, spark, data.path, out, settings=settings
        )
        wait_for_batch(1)
        data.add_records("user-events", ["d"], first_offset=3)
        wait_for_batch(2)
        for query in spark.streams.active:
            query.stop()
        future.result()
    assert sorted(stored(spark, f"{out}/output_topic", "batch_id", "payload")) == list(
        zip([0, 0, 1, 2], "ABCD")
    )


def test_bounded_batch_task_count_does_not_grow_with_shuffle_partitions(
    spark, data, out, monkeypatch
):
    monkeypatch.setattr(
        "signalyard.streaming.runner.is_single_machine", lambda _: False
    )
    data.add_records("user-events", [{"timestamp": "2025-03-14T12:00:00Z"}, "x", None])
    cores = spark.sparkContext.defaultParallelism
    with overridden(spark, "spark.sql.shuffle.partitions", cores + 50):
        result_df = streaming.consume_with_dead_letters(spark, data.path, out)
    assert_matches_sql(result_df, sql.CONSUME_WITH_DEAD_LETTERS, data.path)
    assert len(list(Path(out).glob("checkpoint/state/0/[0-9]*"))) == max(cores, 10)
