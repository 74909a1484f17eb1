"""Tests for jobs that check logs against stored rules and thresholds. All log lines and addresses are synthetic."""

import json

from signalyard.plans import logs, proxy
from signalyard.plans.proxy import sql, traffic
from tests.support import NOON, assert_matches_sql, assert_rows_equal, at, rows, stored


def make_access_log_line(second=0, **fields):
    return json.dumps(
        {"time_local": at(second).strftime("%d/%b/%Y:%H:%M:%S %z"), **fields}
    )


def test_default_owner_applies_to_unmatched_clients_but_not_to_ranges_with_null_owner(
    spark, data, out
):
    client_ips = ["10.0.0.1", "10.0.0.1", "10.9.0.1", "2001:db8::1", "192.0.2.1"]
    data.add_lines(
        "access",
        [
            *(make_access_log_line(remote_addr=ip, status=200) for ip in client_ips),
            "junk",
        ],
    )
    ranges = [
        ("10.0.0.0/8", 1, None),
        ("10.0.0.0/8", 2, 5),
        ("10.9.0.0/16", None, 0),
        ("2001:db8::/48", 3, 0),
    ]
    data.add("network_ranges", [*ranges, ("ten/8", 4, 0)])
    assert_rows_equal(
        proxy.client_network_attribution(spark, data.path, out, default_owner=-1),
        [
            ("10.0.0.1", 2, "10.0.0.0/8", 2),
            ("10.9.0.1", 1, "10.9.0.0/16", None),
            ("2001:db8::1", 1, "2001:db8::/48", 3),
            ("192.0.2.1", 1, None, -1),
        ],
    )
    assert stored(spark, f"{out}/rejected_ranges") == [("ten/8", 4, 0)]


def test_failures_during_outage_do_not_extend_it_or_start_another(spark, data):
    seconds = 0, 1, 30, 30, 59, 60, 61
    failures = [
        make_access_log_line(second, upstream_addr="a, b", upstream_status="502, 200")
        for second in seconds
    ]
    malformed = [
        make_access_log_line(upstream_addr=addr, upstream_status=status)
        for addr, status in (("b,-, ,c", "501"), ("c", 500))
    ]
    data.add_lines(
        "access",
        [
            *failures,
            *malformed,
            json.dumps({"upstream_addr": "c", "time_local": "soon"}),
        ],
    )
    assert_rows_equal(
        proxy.upstream_health_audit(spark, data.path).drop("host"),
        [
            ("a", 7, 7, 1, at(30), at(30)),
            ("b", 8, 0, 0, None, None),
            ("c", 2, 0, 0, None, None),
        ],
    )
    strict_audit_df = proxy.upstream_health_audit(
        spark, data.path, max_failures=1, span_s=60, failing_statuses=[501, 502]
    )
    assert_rows_equal(
        strict_audit_df.select("backend", "outages"), [("a", 2), ("b", 1), ("c", 0)]
    )


def test_watchlist_emits_one_alert_per_event_and_pattern_and_rejects_invalid_patterns(
    spark, data, out
):
    rules = [
        ("(?i)disk \\w+", "LOW"),
        ("(?i)disk \\w+", "HIGH"),
        ("\\d\\d", None),
        ("(open", "LOW"),
        (None, "LOW"),
    ]
    data.add("watchlist", rules)
    messages = {1: "DISK full, disk gone at 12", 2: "diskette", 3: ""}
    data.add(
        "log_events",
        [
            (event_id, "/os", "s", NOON, NOON, text)
            for event_id, text in messages.items()
        ]
        * 2,
    )
    alerts_df = logs.log_watchlist_scan(spark, data.path, out)
    assert_rows_equal(
        alerts_df, [(1, "(?i)disk \\w+", "HIGH", "/os"), (1, "\\d\\d", None, "/os")]
    )
    assert_rows_equal(stored(spark, f"{out}/alerts"), rows(alerts_df))
    assert_rows_equal(stored(spark, f"{out}/rejected_rules"), rules[3:])


def test_screening_is_unaffected_by_non_matching_rules_in_large_lookup_tables(
    spark, sample_dir, data
):
    non_matching_ranges = [
        (f"240.{n // 256}.{n % 256}.0/24", "nowhere") for n in range(5000)
    ]
    data.add("client_regions", [*traffic.REGIONS.items(), *non_matching_ranges])
    data.add(
        "deny_rules",
        [
            (rule,)
            for rule in [*traffic.DENY_RULES, *(f"probe{n}=.*x" for n in range(5000))]
        ],
    )
    result_df = proxy.edge_traffic_screening(
        spark, sample_dir, regions={}, deny_rules=[], rules_dir=data.path
    )
    assert_matches_sql(result_df, sql.EDGE_TRAFFIC_SCREENING, sample_dir)
