"""Test the streaming jobs. All events and users in this module are synthetic."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from signalyard import streaming
from signalyard.operators.log_filters import LogFilter
from signalyard.streaming.logs import MetricFilter
from signalyard.streaming.runner import StreamSettings
from signalyard.streaming.topics import read_archive
from tests.support import NOON, assert_rows_equal, at, rows, stored


def make_event(second, event_type="view", **fields):
    return {
        "timestamp": at(second).isoformat(),
        "user_id": 1,
        "event_type": event_type,
        "product": "p",
        **fields,
    }


def test_late_event_merges_two_stored_sessions(spark, data, out):
    data.add_records(
        "user-events", [make_event(0), make_event(3600, "purchase", value=5)]
    )
    assert streaming.stream_user_sessions(spark, data.path, out).count() == 2
    data.add_records("user-events", [make_event(1800)], first_offset=2)
    assert rows(streaming.stream_user_sessions(spark, data.path, out)) == [
        (1, at(0), at(3600), 3, 1, 5.0)
    ]


def test_join_matches_clicks_within_ten_minutes_before_purchase(spark, data):
    clicks = [make_event(second, "click") for second in (0.999, 1, 601, 601.001)]
    data.add_records(
        "user-events",
        [
            make_event(601, "purchase"),
            *clicks,
            make_event(600, "click", product="other"),
        ],
    )
    assert_rows_equal(
        streaming.stream_click_purchase_join(spark, data.path).select("delay_ms"),
        [(600_000,), (0,)],
    )


def test_pending_alert_survives_restart_and_late_sample_retracts_it(spark, data, out):
    def run_with_samples(*points):
        samples = [
            ("jenkins_node_offline_value", "h", [], at(second), value)
            for second, value in points
        ]
        alerts_df = streaming.gauge_alerts_stream(
            spark, data.add("metric_samples", samples), out
        )
        return rows(alerts_df, "active_since", "resolved_at")

    assert run_with_samples((0, 1.0), (90, 0.0)) == []
    assert run_with_samples((90, 1.0), (150, 0.0)) == [(at(0), at(150))]
    assert run_with_samples((60, 0.0)) == []


def test_cdc_ignores_stale_change_to_deleted_user_and_new_column_is_null_for_old_rows(
    spark, data, out
):
    def make_create_event(user_id):
        return {"op": "c", "after": {"id": user_id, "name": "Kim", "tier": "plus"}}

    data.add_records(
        "cdc.users",
        [make_create_event(1), {"op": "d", "before": {"id": 2}}, None, "garbled"],
        first_offset=10,
    )
    streaming.cdc_user_replica(spark, data.path, out, columns=["name"])
    data.add_records("cdc.users", [make_create_event(2), make_create_event(3)])
    replica_df = streaming.cdc_user_replica(
        spark, data.path, out, columns=["name", "tier"]
    )
    assert_rows_equal(replica_df, [(1, "Kim", None, 10), (3, "Kim", "plus", 1)])
    assert stored(spark, f"{out}/unreadable", "payload") == [("garbled",)]


def test_archive_compacts_small_batches_into_full_files(spark, data, out):
    for first_offset in (0, 3, 6):
        data.add_records("t", ["é"] * 4, first_offset=first_offset)
    settings = StreamSettings(files_per_batch=1)
    summary_df = streaming.topic_archive_sink(
        spark, data.path, out, file_records=6, settings=settings
    )
    assert rows(summary_df) == [("t", 0, 10, 0, 20, 0, 9, 2)]
    assert sorted(
        pq.read_metadata(file).num_rows
        for file in Path(out, "archive").rglob("*.parquet")
    ) == [4, 6]
    data.add_records("t", ["é", None], first_offset=9)
    assert rows(
        streaming.topic_archive_sink(spark, data.path, out, file_records=6)
    ) == [("t", 0, 11, 1, 20, 0, 10, 2)]


def test_archive_compacts_three_small_runs_into_one_active_file(spark, data, out):
    for first_offset in (0, 2, 4):
        streaming.topic_archive_sink(
            spark, data.add_records("t", ["a", None], first_offset=first_offset), out
        )
    archive_df = read_archive(spark, out)
    assert_rows_equal(
        archive_df, [("t", 0, n, None, None if n % 2 else "a", at(n)) for n in range(6)]
    )
    assert len(set(rows(archive_df, F.input_file_name()))) == 1


def test_mirror_pattern_must_match_full_topic_name(spark, data, out):
    for topic in ("orders", "orders-old"):
        data.add_records(topic, ["x"], first_offset=5)
    assert rows(
        streaming.topic_mirror(spark, data.path, out, pattern="order."), "payload"
    ) == [("x",)]
    offsets = stored(
        spark, f"{out}/offset_map", "target_topic", "source_offset", "target_offset"
    )
    assert offsets == [("primary.orders", 5, 5)]


def test_start_time_resolves_to_offset_and_keeps_later_records_with_older_timestamps(
    spark, data, out
):
    def consume_records(*records):
        data.add(
            "topic_records",
            [
                ("user-events", partition, offset, None, None, at(s))
                for partition, offset, s in records
            ],
        )
        result_df = streaming.consume_with_dead_letters(
            spark, data.path, out, start=at(0)
        )
        return sorted(rows(result_df, "partition_id", "record_offset"))

    assert consume_records(
        (0, 0, -9), (0, 1, 0), (0, 2, -5), (0, 3, 3), (1, 0, -1)
    ) == [(0, 1), (0, 2), (0, 3)]
    assert consume_records((0, 0, -9), (1, 1, -2), (2, 0, -3))[3:] == [(1, 1), (2, 0)]


def test_multi_file_table_is_consumed_in_byte_limited_batches(spark, data, out):
    for offset in range(3):
        data.add_records(
            "user-events", [{"timestamp": "2025-03-14T12:00Z"}], first_offset=offset
        )
    max_batch_bytes = 2 * max(
        file.stat().st_size for file in Path(data.path).rglob("part-*")
    )
    streaming.consume_with_dead_letters(
        spark, data.path, out, settings=StreamSettings(bytes_per_batch=max_batch_bytes)
    )
    assert_rows_equal(
        stored(spark, f"{out}/events", "batch_id", "event_time"),
        [(0, NOON), (0, NOON), (1, NOON)],
    )


def test_rows_dropped_by_watermark_are_counted(spark, data, out):
    settings = StreamSettings(forget_after="1 hour")
    streaming.uppercase_stream(
        spark, data.add_records("user-events", ["new"], 200_000), out, settings=settings
    )
    result_df = streaming.uppercase_stream(
        spark, data.add_records("user-events", ["old", "older"]), out, settings=settings
    )
    assert rows(result_df, "payload") == [("NEW",)]
    assert stored(spark, f"{out}/dropped_rows", "dropped", "watermark") == [
        (2, at(200_000 - 3600))
    ]


def test_only_events_past_allowed_delay_are_routed_to_late_events(spark, data, out):
    data.add(
        "log_events",
        [
            (n, "/g", "s", at(1), at(arrival), f"m{n}")
            for n, arrival in enumerate([0, 360, 361])
        ]
        * 2,
    )
    counts_df = streaming.stream_late_arrivals(
        spark, data.path, out, allowed_delay_s=60
    )
    assert rows(counts_df) == [(NOON, "/g", 2, 1, 360_000)]
    assert stored(spark, f"{out}/late_events", "event_id", "message") == [(2, "m2")]


def test_only_high_severity_log_patterns_trigger_notifications(spark, data, out):
    lines = [
        "java.lang.OutOfMemoryError",
        "Build step x failed with exception",
        "connection refused",
    ]
    alerts_df = streaming.ci_log_pattern_alerts(
        spark, data.add_lines("server_log", lines), out
    )
    assert_rows_equal(
        alerts_df.select("line_no", "rule_no", "notify"),
        [(1, 1, True), (1, 2, True), (2, 8, False)],
    )
    assert_rows_equal(
        stored(spark, f"{out}/notifications", "rule_no", "severity"),
        [(1, "CRITICAL"), (2, "CRITICAL")],
    )


def test_consumer_starts_at_timestamp_and_preserves_raw_dead_letter_payload(
    spark, data, out
):
    data.add_records("other", [make_event(0), make_event(1), "not json"])
    result_df = streaming.consume_with_dead_letters(
        spark, data.path, out, topics=["other"], start=at(1)
    )
    assert_rows_equal(
        result_df.select("record_offset", "sink"),
        [(1, "processed"), (2, "dead_letter")],
    )
    assert stored(spark, f"{out}/dead_letters", "payload", "reason") == [
        ("not json", "not_json_object")
    ]


def test_redeliveries_within_watermark_are_deduplicated(spark, data):
    for _ in range(2):
        data.add_records(
            "user-events", [make_event(0, value=1), make_event(1, value=2)]
        )
    settings = StreamSettings(files_per_batch=1, forget_after="1 day")
    assert rows(
        streaming.stream_tumbling_totals(spark, data.path, settings=settings),
        "events",
        "total_value",
    ) == [(2, 3.0)]


def count_state_rows(spark, out, **options):
    return (
        spark.read.format("statestore")
        .options(**options)
        .load(f"{out}/checkpoint")
        .count()
    )


def test_watermark_evicts_old_windows_from_state_but_not_from_table(spark, data, out):
    data.add_records("user-events", [make_event(0), make_event(200_000)])
    settings = StreamSettings(forget_after="1 hour")
    assert (
        streaming.stream_tumbling_totals(
            spark, data.path, out, settings=settings
        ).count()
        == 2
    )
    assert count_state_rows(spark, out) == 1


def test_watermark_evicts_old_clicks_from_join_state(spark, data, out):
    data.add_records(
        "user-events",
        [
            make_event(second, event_type)
            for second in (0, 200_000)
            for event_type in ("click", "purchase")
        ],
    )
    settings = StreamSettings(forget_after="1 hour")
    assert (
        streaming.stream_click_purchase_join(
            spark, data.path, out, settings=settings
        ).count()
        == 2
    )
    assert (
        count_state_rows(spark, out, joinSide="left"),
        count_state_rows(spark, out, joinSide="right"),
    ) == (1, 2)


def test_long_running_job_processes_new_files_until_stopped(spark, data, out):
    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 120
        while not Path(out, "checkpoint", "commits", str(batch_id)).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    data.add_records("user-events", ["a"])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.uppercase_stream,
            spark,
            data.path,
            out,
            settings=StreamSettings(every="1 second"),
        )
        try:
            wait_for_commit(0)
            data.add_records("user-events", ["b"], first_offset=1)
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(future.result().select("payload"), [("A",), ("B",)])


def test_days_past_retention_are_removed_and_recorded(spark, data, out):
    timestamps = [NOON - timedelta(days=9), NOON]
    data.add(
        "log_events",
        [
            (n, "/app/shop", "s", ts, NOON, "plain text")
            for n, ts in enumerate(timestamps)
        ],
    )
    assert streaming.app_log_ingest(spark, data.path, out).count() == 2
    retained_df = streaming.app_log_ingest(spark, data.path, out, retention_days=7)
    assert rows(retained_df, "event_id", "service", "body") == [
        (1, "shop", "plain text")
    ]
    assert rows(spark.newSession().table("app_logs"), "event_id") == [(1,)]
    assert stored(spark, f"{out}/expired_days") == [(date(2025, 3, 5),)]


def test_subscription_filter_accepts_multiple_values(spark, data, out):
    states = ["stopped", "terminated", "Stopped", None]
    data.add_events("/audit/trail", [{"detail": {"state": state}} for state in states])
    subscriptions = {
        "gone": LogFilter(members={"detail.state": ["stopped", "terminated"]})
    }
    streaming.log_subscription_routing(
        spark, data.path, out, subscriptions=subscriptions
    )
    assert sorted(
        stored(spark, f"{out}/destinations/destination=gone", "event_id")
    ) == [(0,), (1,)]


def test_new_file_with_old_modification_time_is_ingested(spark, data, out):
    order_line = {"order_date": date(2025, 1, 1), "amount": Decimal(1)}
    streaming.table_stream_to_table(
        spark, data.add("stage_orders", [order_line | {"stage_id": 1}]), out
    )
    data.add("stage_orders", [order_line | {"stage_id": 2}])
    os.utime(Path(data.path, "stage_orders.parquet", "part-1.parquet"), (1, 1))
    assert_rows_equal(
        streaming.table_stream_to_table(spark, data.path, out).select("stage_id"),
        [(1,), (2,)],
    )


def test_incremental_runs_continue_from_full_refresh(spark, data, out):
    def run_with_order(stage_id, **options):
        data.add("stage_orders", [{"stage_id": stage_id, "amount": Decimal(stage_id)}])
        return rows(
            streaming.materialized_daily_summary(spark, data.path, out, **options),
            "order_lines",
            "avg_amount",
        )

    assert run_with_order(1) == [(1, 1.0)]
    assert run_with_order(2, full_refresh=True) == [(2, 1.5)]
    assert run_with_order(6) == [(3, 3.0)]
    assert len(list(Path(out).glob("generation=*"))) == 2


def test_custom_metric_filters_count_matches_or_sum_a_field(spark, data):
    data.add_events("/batch", ["sent 12", "sent 30", "sent -", "idle 5"])
    filters = {
        "Sends": MetricFilter(LogFilter(contains="sent")),
        "Bytes": MetricFilter(LogFilter(contains="sent"), 2),
    }
    metrics_df = streaming.log_metric_filters(spark, data.path, filters=filters)
    assert_rows_equal(
        metrics_df.select("metric", "matches", "total"),
        [("Sends", 3, 3.0), ("Bytes", 2, 42.0)],
    )
