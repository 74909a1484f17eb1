"""Tests for the Kafka topic jobs. All personal data is synthetic."""

from datetime import timedelta

from signalyard import clock
from signalyard.plans import topics
from signalyard.sources.topics import kafka_options
from tests.support import assert_rows_equal, at, rows, stored


def test_publish_routes_each_key_to_one_partition_in_order(spark, sample_dir, out):
    topics.publish_keyed_records(spark, sample_dir, out)
    records = sorted(rows(topics.publish_keyed_records(spark, sample_dir, out)))
    assert len({(partition, offset) for *_, partition, offset in records}) == len(
        records
    )
    last_position = {}
    for _, key, _, partition, offset in records:
        assert 0 <= partition < 24
        if key is not None and key in last_position:
            assert last_position[key][0] == partition and last_position[key][1] < offset
        last_position[key] = partition, offset
    assert dict(spark.read.parquet(f"{out}/order-events").dtypes)["value"] == "binary"


def test_replay_includes_out_of_order_records_after_starting_offset(spark, data, out):
    timestamps = [at(-9), at(0), at(-5), at(3)]
    records = [("t", 0, offset, None, None, ts) for offset, ts in enumerate(timestamps)]
    data.add("topic_records", [*records, records[2], ("t", 1, 7, None, None, at(-1))])
    summary_df = topics.replay_from_timestamp(spark, data.path, out, since=at())
    assert_rows_equal(summary_df, [("t", 0, 1, 3, 3, 1), ("t", 1, None, 7, 0, 0)])
    assert sorted(stored(spark, f"{out}/replayed", "record_offset")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_compaction_retains_recent_records_and_unexpired_tombstones(spark, data):
    log_entries = [
        ("a", "1", 50),
        ("a", "2", 30),
        ("b", "1", 50),
        ("b", None, 25),
        ("c", None, 24),
        ("d", "1", 0.5),
        ("d", "2", 2),
    ]
    records = [
        ("doc-writes", 0, offset, key, value, clock.now() - timedelta(hours=age))
        for offset, (key, value, age) in enumerate(log_entries)
    ]
    compacted_df = topics.topic_compaction(
        spark, data.add("topic_records", records * 2)
    )
    assert_rows_equal(
        compacted_df.select("record_offset", "is_latest"),
        [(1, True), (4, True), (5, False), (6, True)],
    )


def test_signup_validation_reports_first_error(spark, data, out):
    valid_signup = {
        "username": "testuser",
        "email": "TEST@Example.COM",
        "birth_date": "1990-03-16",
    }
    cases = [
        (valid_signup, None),
        ('{"username":', "malformed"),
        (valid_signup | {"username": " ", "birth_date": None}, "empty_field"),
        (valid_signup | {"email": 7}, "empty_field"),
        (
            valid_signup | {"birth_date": "1990-02-30", "username": "ab"},
            "birth_date_required",
        ),
        (valid_signup | {"username": "with_score"}, "invalid_username"),
        (valid_signup | {"username": "testuser\n"}, "invalid_username"),
        (valid_signup | {"email": "no-at-sign"}, "invalid_email"),
        (
            valid_signup | {"birth_date": str(clock.today() - timedelta(days=4744))},
            "underage",
        ),
        (
            valid_signup | {"birth_date": str(clock.today() - timedelta(days=4745))},
            None,
        ),
    ]
    data.add_records("signups", [request for request, _ in cases])
    topics.signup_validation_job(spark, data.path, out)
    result_df = topics.signup_validation_job(spark, data.path, out).orderBy(
        "record_offset"
    )
    assert rows(result_df, "error") == [(error,) for _, error in cases]
    assert rows(result_df, "username", "email", "age")[:2] == [
        ("testuser", "test@example.com", 34),
        (None, None, None),
    ]
    assert len(set(stored(spark, f"{out}/users", "user_id"))) == 2


def test_email_retries_apply_backoff_and_totals_count_every_attempt(spark, data, out):
    attempts = [(False, 1, 2), (False, 0, 5), (False, 3, 1), (True, 0, 1), (None, 0, 1)]
    field_names = ("success", "retries", "priority")
    data.add_records(
        "email-results",
        [dict(zip(field_names, attempt), duration_ms=10) for attempt in attempts],
    )
    decisions_df = topics.email_retry_job(spark, data.path, out).orderBy(
        "record_offset"
    )
    assert rows(decisions_df, "action", "next_retries", "next_priority", "due_at") == [
        ("retry", 2, 3, at(0 + 4)),
        ("retry", 1, 5, at(1 + 1)),
        ("give_up", None, None, None),
    ]
    assert stored(spark, f"{out}/retry_queue/next_priority=3", "record_offset") == [
        (0,)
    ]
    assert stored(spark, f"{out}/totals") == [(1, 3, 10.0)]


def test_kafka_options_set_subscription_and_starting_position():
    custom_options = kafka_options("broker:9092", ["a", "b"], at(), 500)
    assert (custom_options["subscribe"], custom_options["maxOffsetsPerTrigger"]) == (
        "a,b",
        "500",
    )
    assert custom_options["startingTimestamp"] == "1741953600000"
    default_options = kafka_options("broker:9092")
    assert (
        default_options["subscribePattern"],
        default_options["startingOffsets"],
    ) == (".*", "earliest")


def test_delivery_latency_reports_discrete_percentiles_per_partition_and_overall(
    spark, data
):
    payload = '{"timestamp": "2025-03-14T13:00+01:00"}'
    records = [
        (0, 0, payload, -1),
        (0, 1, payload, 3),
        (0, 1, payload, 3),
        (1, 0, payload, 1),
        (2, 0, "{}", 9),
    ]
    data.add(
        "topic_records",
        [
            ("user-events", partition, offset, None, value, at(seconds))
            for partition, offset, value, seconds in records
        ],
    )
    assert_rows_equal(
        topics.delivery_latency_report(spark, data.path),
        [
            (0, 2, 1e3, 3e3, 3e3, 3e3),
            (1, 1, 1e3, 1e3, 1e3, 1e3),
            (None, 3, 1e3, 1e3, 3e3, 3e3),
        ],
    )


def test_partition_sizing_uses_peak_bytes_per_second(spark, data):
    busy_topic_records = [
        ("t", 0, 0, "é", "x" * 98, at(0)),
        ("t", 0, 1, None, "x" * 34, at(0.999)),
        ("t", 1, 0, "k", None, at(1)),
    ]
    data.add(
        "topic_records",
        [*busy_topic_records, *busy_topic_records, ("idle", 0, 0, None, None, at(0))],
    )
    sizing_df = topics.topic_partition_sizing(spark, data.path)
    assert_rows_equal(
        sizing_df, [("t", 3, 135, 2 / 3, 134, 3), ("idle", 1, 0, 1.0, 0, 1)]
    )
