"""Boundary tests for the log reports, with hand-computed expected values. All events are synthetic."""

import json

from signalyard.functions.patterns import EntityPattern
from signalyard.plans import logs
from tests.support import NOON, assert_rows_equal, at, rows, stored

NOW_S = 12 * 3600


def add_log_events(data, log_group, *events):
    """Add ``(second, message)`` events with IDs starting at 0, each written twice to simulate duplicate delivery."""
    serialized = [
        (second, json.dumps(body) if isinstance(body, dict) else body)
        for second, body in events
    ]
    return data.add(
        "log_events",
        [
            (n, log_group, "s", at(s), at(s), text)
            for n, (s, text) in enumerate(serialized)
        ]
        * 2,
    )


def error(second, **fields):
    return second, {"level": "ERROR", **fields}


def took(second, ms, **fields):
    return second, {"duration": ms, "service": "shop", **fields}


def test_error_timechart_fills_gaps_and_breaks_ties_by_name(spark, data):
    events = [error(0, errorType="b"), error(299, errorType="B"), error(1), error(2)]
    events += [error(600), (900, {"level": "error"})]
    chart_df = logs.error_timechart(
        spark, add_log_events(data, "/app/a", *events), spike_above=1
    )
    assert_rows_equal(
        chart_df,
        [(at(0), 4, True, "B"), (at(300), 0, False, None), (at(600), 1, False, None)],
    )


def test_error_timechart_fills_all_bins_from_epoch_zero_outlier(spark, data):
    chart_df = logs.error_timechart(
        spark,
        add_log_events(data, "/app/a", error(-NOON.timestamp()), error(0)),
        bin_s=3600,
    )
    assert chart_df.count() == NOON.timestamp() // 3600 + 1


def test_recent_errors_returns_latest_case_insensitive_matches(spark, data):
    events = [
        error(0, message="Timeout"),
        error(5, message="TIMEOUT"),
        error(5, message="a timeout"),
        error(9),
    ]
    assert rows(
        logs.recent_errors(
            spark, add_log_events(data, "/app/a", *events), count=2, like="%timeout"
        ),
        "event_id",
    ) == [
        (2,),
        (1,),
    ]


def test_http_errors_require_at_least_two_per_bin_pod_and_status(spark, data):
    def make_request(second, status=400, method="GET", namespace="production", ms=None):
        return took(
            second,
            ms,
            statusCode=status,
            method=method,
            kubernetes={"namespace_name": namespace},
        )

    ignored = [
        make_request(300),
        make_request(0, 399),
        make_request(0, 399),
        make_request(0, "400"),
    ]
    ignored += [make_request(0, method="get"), make_request(0, namespace="staging")]
    add_log_events(
        data,
        "/app/a",
        make_request(0, ms=10),
        make_request(1, ms=30),
        make_request(299),
        *ignored,
    )
    assert rows(logs.http_errors_by_pod(spark, data.path)) == [
        (at(0), None, 400, 3, 20.0, 30.0)
    ]


def test_level_mix_band_bounds_are_inclusive(spark, data):
    levels = [
        (NOW_S - 3601, "INFO"),
        (NOW_S - 3600, "INFO"),
        (NOW_S, "INFO"),
        (NOW_S + 1, "ERROR"),
        (0, "info"),
    ]
    add_log_events(
        data, "/app/a", *((second, {"level": level}) for second, level in levels)
    )
    assert_rows_equal(
        logs.service_level_mix(spark, data.path),
        [
            (None, "INFO", 3, 2, 60.0, True),
            (None, "ERROR", 1, 0, 20.0, False),
            (None, "info", 1, 0, 20.0, None),
        ],
    )


def test_consecutive_failing_and_slow_periods_merge_into_one_notification(
    spark, data, out
):
    errors = [
        took(second, ms, level="ERROR")
        for second, ms in [(0, 2001), (300, 2500), (600, 2000), (900, 3000)]
    ]
    logs.service_degraded_from_logs(
        spark,
        add_log_events(data, "/app/a", *errors, took(301, 1), took(1200, 9000)),
        out,
    )
    expected = [
        ("shop", at(0), at(600), 3, 2, 2500.0),
        ("shop", at(900), at(1200), 1, 1, 3000.0),
    ]
    assert_rows_equal(stored(spark, f"{out}/notifications"), expected)
    metrics = sorted(
        stored(spark, f"{out}/service_metrics", "period_start", "error_pct", "p95_ms")
    )
    assert [row[1:] for row in metrics] == [
        (100, 2001),
        (50, 2500),
        (100, 2000),
        (100, 3000),
        (0, 9000),
    ]


def test_latency_percentiles_interpolate_between_sorted_durations(spark, data):
    add_log_events(
        data,
        "/app/a",
        took(0, 10),
        took(1, 10),
        took(299, 110),
        took(2, "7"),
        took(300, 5),
    )
    assert_rows_equal(
        logs.latency_percentiles_by_bin(spark, data.path),
        [
            (at(0), 3, 130.0, 130 / 3, 10.0, 100.0, 108.0),
            (at(300), 1, 5.0, 5.0, 5.0, 5.0, 5.0),
        ],
    )


def test_latency_band_uses_previous_twelve_bins_regardless_of_gaps(spark, data):
    add_log_events(
        data, "/app/a", *(took(3000 * n, ms) for n, ms in enumerate([8] * 13 + [20, 1]))
    )
    actual = sorted(
        rows(logs.latency_anomaly_band(spark, data.path).drop("service", "mean_ms"))
    )
    assert {row[1:] for row in actual[:12]} == {(None, None, "warming_up")}
    assert_rows_equal(
        [row[1:] for row in actual[12:]],
        [(8.0, 0.0, "normal"), (8.0, 0.0, "high"), (9.0, 12**0.5, "low")],
    )


def test_slowest_transactions_returns_top_twenty_and_breaks_ties_by_event_id(
    spark, data
):
    add_log_events(
        data,
        "/app/a",
        took(0, 1000),
        *(took(0, 1000.5) for _ in range(20)),
        took(7, 4000, traceId="t", userId=5),
    )
    actual = sorted(rows(logs.slowest_transactions(spark, data.path)))
    assert actual[0] == (1, 21, at(7), "s", "t", None, None, 4000.0)
    assert [row[:2] for row in actual[1:]] == [(n + 1, n) for n in range(1, 20)]


def test_message_counts_ignore_case_whitespace_repeated_words_and_continuation_lines(
    spark, data
):
    messages = {3: " Disk\tdisk  FULL\nat x", 9: "disk full", 1: 5}
    add_log_events(
        data,
        "/app/a",
        *(error(second, message=message) for second, message in messages.items()),
    )
    assert rows(logs.log_message_counts(spark, data.path)) == [
        ("ERROR", "disk full", 2, 1, at(3), at(9))
    ]


def test_glob_parsing_is_non_greedy_and_unanchored(spark, data):
    lines = [
        'x {"user":"a","action":"buy","duration":1.5} }',
        '{"user":"","action":"buy","duration":-3}',
    ]
    add_log_events(
        data,
        "/legacy/portal",
        *enumerate([*lines, '{"action":"buy","user":"a","duration":1}']),
    )
    assert rows(logs.glob_parsed_actions(spark, data.path)) == [("buy", 2, 2, 1.5)]


def test_latest_observation_tile_covers_last_30_minutes_inclusive(spark, data):
    add_log_events(
        data,
        "/app/checkout",
        *(
            (NOW_S + second, f"m{n}")
            for n, second in enumerate([-1801, -1800, 0, 0, 1])
        ),
    )
    data.add("log_events", [(9, "/other", "s", NOON, at(NOW_S), "m9")])
    checkout_row = ("/app/checkout", "s", 3, at(NOW_S), "m3", 3)
    expected = [
        ("all", *checkout_row),
        ("chosen", *checkout_row),
        ("all", "/other", "s", 9, at(NOW_S), "m9", 1),
    ]
    assert_rows_equal(logs.latest_observation_tile(spark, data.path), expected)


def test_tied_queries_get_same_rank(spark, data):
    runs = [
        took(0, 5, queryHash="a", query="old", status="Succeeded"),
        took(0, 9, queryHash="a", query="new"),
    ]
    runs += [
        took(0, 9, queryHash="b"),
        took(0, None, queryHash="c"),
        took(0, 1, queryHash=7),
    ]
    add_log_events(data, "/db/warehouse", *runs)
    assert_rows_equal(
        logs.query_history_insights(spark, data.path),
        [
            ("a", 2, 1, 7.0, 9.0, "new", 1, 1),
            ("b", 1, 1, 9.0, 9.0, None, 2, 1),
            ("c", 1, 1, None, None, None, 2, None),
        ],
    )


def report(ms, memory_size, **fields):
    return took(0, ms, type="REPORT", memorySize=memory_size, **fields)


def test_power_tuning_breaks_cost_and_speed_ties_by_smaller_memory_size(spark, data):
    runs = [(1500, 512), (2500, 512), (1000, 1024), (1000, 2048), (1, 0)]
    add_log_events(data, "/function/f", *(report(*run) for run in runs))
    assert_rows_equal(
        logs.function_power_tuning(spark, data.path).drop("function_name"),
        [
            (512, 2, 2000.0, 1.0, True, False),
            (1024, 1, 1000.0, 1.0, False, True),
            (2048, 1, 1000.0, 2.0, False, False),
        ],
    )


def test_runtime_report_computes_stats_from_report_events_only(spark, data):
    with_memory = [
        report(9, 200, maxMemoryUsed=50, initDuration=0),
        report(10, 100, maxMemoryUsed=75, initDuration=40),
    ]
    without_memory = [report(ms, 0, maxMemoryUsed=1) for ms in range(8)]
    add_log_events(
        data, "/function/f", *without_memory, *with_memory, took(0, 99, type="ERROR")
    )
    assert rows(logs.function_runtime_report(spark, data.path)) == [
        ("f", 10, 1, 1, 40.0, 40.0, 50.0, 75.0, 9.0, 1)
    ]


def test_back_to_back_invocations_are_not_concurrent(spark, data):
    add_log_events(
        data, "/function/f", *(took(end_s, 2000, type="REPORT") for end_s in (2, 4, 5))
    )
    assert rows(
        logs.function_concurrency_sizing(spark, data.path, runs_per_subnet=2)
    ) == [("f", 2, at(3), 2)]


def test_streams_are_ranked_by_error_count_across_json_and_plain_text(spark, data):
    json_error = '{"type":"ERROR","message":"out of memory"}'
    events = [
        ("b", json_error),
        ("b", "ERROR ERROR"),
        ("b", json_error),
        ("c", "ERROR b"),
    ]
    events += [("a", '{"message":7,"ERROR":1}'), ("d", "error")]
    data.add(
        "log_events",
        [
            (n, "/function/f", stream, NOON, NOON, text)
            for n, (stream, text) in enumerate(events)
        ]
        * 2,
    )
    assert_rows_equal(
        logs.function_errors_by_stream(spark, data.path),
        [
            ("f", "b", 3, "out of memory", 2, 1),
            ("f", "a", 1, events[4][1], 1, 2),
            ("f", "c", 1, "ERROR b", 1, 3),
        ],
    )


def test_trace_timeline_orders_services_by_first_occurrence(spark, data):
    events = [
        error(5, traceId="t", service="c"),
        error(1, traceId="t", service="z"),
        took(1, 0, traceId="t"),
    ]
    add_log_events(
        data,
        "/app/a",
        *events,
        took(9, 0, traceId="t"),
        (0, {"traceId": "T"}),
        error(0),
    )
    assert_rows_equal(
        logs.trace_timelines(spark, data.path),
        [
            ("t", 4, 2, at(1), at(9), ["z", "shop", "c"], 1),
            ("T", 1, 0, at(0), at(0), [], None),
        ],
    )


def make_span(span_id, parent_span_id, **fields):
    return {"traceId": "t", "spanId": span_id, "parentSpanId": parent_span_id, **fields}


def test_span_parent_comes_from_first_record_and_cycles_have_no_root(spark, data):
    edges = [
        ("a", None),
        ("b", "a"),
        ("b", "gone"),
        ("c", "b"),
        ("d", "gone"),
        ("e", "e"),
        ("f", "e"),
    ]
    add_log_events(data, "/app/a", *((0, make_span(*edge)) for edge in edges))
    assert_rows_equal(
        logs.trace_span_tree(spark, data.path).drop("trace_id"),
        [
            ("a", "a", 0, False),
            ("b", "a", 1, False),
            ("c", "a", 2, False),
            ("d", "d", 0, True),
        ]
        + [("e", None, None, True), ("f", None, None, True)],
    )


def test_call_graph_edge_requires_distinct_parent_span_in_same_trace(spark, data):
    records = [
        ("web", make_span("a", "a")),
        ("db", make_span("b", "a", duration=10)),
        ("late", make_span("b", None, level="ERROR")),
    ]
    records += [
        ("db", make_span("c", "a", duration=30)),
        ("db", make_span("d", "c")),
        ("db", make_span("e", "a", traceId="other")),
    ]
    for n, (service, body) in enumerate(records):
        data.add(
            "log_events", [(n, f"/app/{service}", "s", NOON, NOON, json.dumps(body))]
        )
    expected = [("web", "db", 2, 1, 1, 20.0, 30.0), ("db", "db", 1, 1, 0, None, None)]
    assert_rows_equal(logs.service_call_graph(spark, data.path), expected)


def test_first_only_pattern_redacts_only_first_occurrence(spark, data):
    add_log_events(
        data,
        "/app/web",
        (0, {"message": "𝄞 10.0.0.1 via 10.0.0.2 for kim, kim"}),
        (1, {"message": "none"}),
    )
    entity_patterns = {
        "CLIENT": EntityPattern(r"\d+(\.\d+){3}", first_only=True),
        "NAME": EntityPattern("kim"),
    }
    assert_rows_equal(
        logs.log_pii_redaction(spark, data.path, kinds=entity_patterns),
        [
            (
                0,
                "𝄞 [CLIENT] via 10.0.0.2 for [NAME], [NAME]",
                ["CLIENT:10.0.0.1", "NAME:kim", "NAME:kim"],
            ),
            (1, "none", []),
        ],
    )
