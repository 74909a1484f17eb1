"""Tests for log, proxy, metric and cloud job behaviour that the reference SQL comparison cannot cover."""

import bisect
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

from signalyard.plans import cloud, logs, metrics, proxy
from signalyard.plans.logs import sql
from signalyard.sources.logs import read_app_records
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    physical_plan,
    rows,
    stored,
)


def test_approx_distinct_users_is_within_two_percent(spark, data):
    users_by_endpoint = {
        "/none": [None],
        "/blank": ["", ""],
        "/few": list("aabc"),
        "/many": [f"u{n}" for n in range(30_000)],
    }
    requests = [
        {"endpoint": path, "method": "GET", "userId": user}
        for path, ids in users_by_endpoint.items()
        for user in ids
    ]
    result_rows = rows(
        logs.approx_distinct_users(spark, data.add_events("/app/shop", requests))
    )
    assert len(result_rows) == len(users_by_endpoint)
    for path, _, count, estimate in result_rows:
        exact_count = len(set(users_by_endpoint[path]) - {None})
        assert (
            count == len(users_by_endpoint[path])
            and abs(estimate - exact_count) <= 0.02 * exact_count
        )


def test_approx_quantiles_are_observed_durations_within_rank_tolerance(
    spark, sample_dir
):
    durations = defaultdict(list)
    for _, ts, service, duration_ms in rows(
        read_app_records(spark, sample_dir, "ts", "service", "duration_ms").dropna()
    ):
        for day in (ts.date(), None):
            bisect.insort(durations[service, day], duration_ms)
    result_rows = rows(logs.approx_latency_quantiles(spark, sample_dir))
    assert len(result_rows) == len(durations)
    for service, day, count, *estimates in result_rows:
        sorted_durations = durations[service, day]
        tolerance = 0.01 * count + 1
        assert count == len(sorted_durations)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert (
                sorted_durations.index(estimate) + 1 - tolerance
                <= quantile * count
                <= bisect.bisect(sorted_durations, estimate) + tolerance
            )


def test_redaction_does_not_persist_detected_pii(spark, data, out):
    # The email address is synthetic.
    logs.log_pii_redaction(
        spark, data.add_events("/app/shop", [{"message": "mail kim@example.org"}]), out
    )
    assert stored(spark, f"{out}/redacted_messages") == [(0, "mail [EMAIL]")]


def test_embedded_metrics_require_value_and_all_dimensions(spark, data):
    definition = {
        "Dimensions": [[], ["b", "a"], ["a", "n"], "a"],
        "Metrics": [{"Name": "n"}, {"Name": "a"}, {}],
    }
    event = {
        "_aws": {"Timestamp": 1000, "CloudWatchMetrics": [definition, None]},
        "a": "x",
        "b": "y",
        "n": 2,
    }
    samples_df = logs.embedded_metric_extraction(
        spark, data.add_events("/metrics/embedded", [event, {"_aws": 1}, "[]"])
    )
    assert_rows_equal(
        samples_df.select("metric", "dimensions", "reading"),
        [("n", "", 2.0), ("n", "a=x,b=y", 2.0)],
    )
    assert_matches_sql(samples_df, sql.EMBEDDED_METRIC_EXTRACTION, data.path)


def test_log_reports_push_down_log_group_filter_and_prune_columns(spark, sample_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(logs.latency_sla_histogram(spark, sample_dir))
    assert "StringStartsWith(log_group,/app/)" in plan
    assert "ReadSchema: struct<event_id:bigint,log_group:string,message:string>" in plan
    assert "Python" not in plan


def test_access_log_ingest_is_idempotent_and_preserves_other_partitions(
    spark, data, sample_dir, out
):
    initial_count = proxy.access_log_ingest(spark, sample_dir, out).count()
    line = '1.2.3.4 - - [10/Oct/2000:23:55:36 -0700] "GET /a?b?c HTTP/1.0" 200 - "-" "an IPHONE"'
    data.add_lines(
        "access", [line, line[:-1], line.replace("10/Oct", "31/Nov")], "old.log"
    )
    proxy.access_log_ingest(spark, data.path, out)
    assert proxy.access_log_ingest(spark, data.path, out).count() == initial_count + 1
    new_rows = stored(
        spark,
        f"{out}/requests/request_day=2000-10-11",
        "url_path",
        "query",
        "bytes_sent",
        "is_mobile",
    )
    assert new_rows == [("/a", "b?c", None, True)]
    assert sorted(
        line_no
        for path, line_no in stored(spark, f"{out}/quarantine", "file_path", "line_no")
        if path == "old.log"
    ) == [2, 3]


def cost(line_id, day, billed, cluster="a"):
    return {
        "line_id": line_id,
        "account": "x",
        "usage_date": day,
        "cluster_tag": cluster,
        "billed": Decimal(billed),
    }


def test_budget_alert_fires_when_forecast_equals_threshold(spark, data):
    lines = [
        cost(1, date(2025, 2, 28), "3.1"),
        cost(2, date(2025, 3, 14), "1.26"),
        cost(3, date(2025, 3, 15), "99"),
    ]
    alerts_df = cloud.budget_alerts(spark, data.add("cost_lines", lines * 2))
    assert_rows_equal(
        alerts_df.select("basis", "threshold_pct", "spend"),
        [("forecast", 50, 2.79), ("forecast", 90, 2.79)],
    )


def test_cost_breakdown_filters_by_cluster_and_date_range(spark, data):
    day = date(2025, 3, 2)
    data.add(
        "cost_lines",
        [cost(1, day, "1"), cost(2, day, "2", "b"), cost(3, date(2025, 3, 3), "4")],
    )
    report_df = cloud.cluster_cost_breakdown(
        spark, data.path, cluster="a", first_day=day, last_day=day
    )
    assert rows(report_df, "billed") == [(Decimal(1),)]


def test_lifecycle_actions_change_at_age_boundaries(spark, data):
    objects = [
        ("logs/a", "1.5kB", 29),
        ("logs/b", "2B", 30),
        ("logs/c", "2.9B", 89),
        ("logs/d", "big", 90),
    ]
    objects += [("backups/a", "1MB", 30), ("backups/b", "1GB", 31), ("Logs", "1B", 400)]
    lines = [
        f"{key},{size},{date(2025, 3, 15) - timedelta(age_days)}"
        for key, size, age_days in objects
    ]
    assert_rows_equal(
        cloud.object_lifecycle_plan(
            spark,
            data.add_lines("inventory", ["Key,Size,LastModified", *lines, "a,b,c,d"]),
        ),
        [
            ("logs", "KEEP", 1, 1500, "logs/a"),
            ("logs", "STANDARD_IA", 2, 4, "logs/b"),
            ("logs", "GLACIER", 1, 0, None),
            ("backups", "KEEP", 1, 10**6, "backups/a"),
            ("backups", "EXPIRE", 1, 10**9, "backups/b"),
            ("Logs", "KEEP", 1, 1, "Logs"),
        ],
    )


def request(client, target="/", time="12:00:00 +0000"):
    """Build a synthetic access log line."""
    return f'{client} - - [14/Mar/2025:{time}] "GET {target} HTTP/1.1" 200 1 "-" "-"'


def test_rate_limit_allows_burst_of_21_then_10_per_second(spark, data):
    lines = [request("1.1.1.1")] * 23 + [request("1.1.1.1", time="13:00:01 +0100")] * 11
    lines += [request("2.2.2.2")] * 21 + [request("2.2.2.2", "/api/public/x")] * 5
    assert_rows_equal(
        proxy.rate_limit_audit(spark, data.add_lines("access", lines)),
        [("host", "1.1.1.1", 34, 3, 20, at(0)), ("host", "2.2.2.2", 21, 0, 20, None)],
    )


def test_region_uses_longest_prefix_match_and_deny_rules_check_only_query_string(
    spark, data
):
    targets = ["/?q=SELECT+1+From", "/select/from", "/?from=select"]
    lines = [request("10.8.255.255", target) for target in targets] + [
        request("10.9.0.0")
    ]
    data.add_lines("access", [*lines, request("::1", time="23:30:00 -0100")])
    day = date(2025, 3, 14)
    expected = [
        (day, "vpn", 3, 1, 1),
        (day, "internal", 1, 0, 1),
        (date(2025, 3, 15), "us-east", 1, 0, 1),
    ]
    assert_rows_equal(proxy.edge_traffic_screening(spark, data.path), expected)
    custom_rules_df = proxy.edge_traffic_screening(
        spark, data.path, regions={"10.0.0.0/8": "own"}, deny_rules=["^q=", "from"]
    )
    assert_rows_equal(
        custom_rules_df.select("region", "denied"), [("own", 2), ("us-east", 0)]
    )
