import random
from statistics import mean

import pytest

from signalyard.operators.rate_limit import audit_rate_limit
from signalyard.operators.sequences import (
    find_threshold_crossings,
    merge_sessions,
    with_trailing_mean,
)
from tests.support import assert_rows_equal, at, make_df


@pytest.mark.parametrize("plan", ["spark", "as_if_large"])
def test_trailing_mean_includes_window_bounds_and_tied_timestamps(spark, request, plan):
    request.getfixturevalue(plan)
    rng = random.Random(6)
    events = [
        (n, n % 2, 20 * rng.randrange(40), rng.choice([None, rng.random()]))
        for n in range(150)
    ]
    expected = []
    for n, user, second, _ in events:
        window = [
            value
            for _, other_user, other_second, value in events
            if other_user == user and second - 60 <= other_second <= second
        ]
        non_null_values = [value for value in window if value is not None]
        expected.append(
            (n, len(window), mean(non_null_values) if non_null_values else None)
        )
    events_df = make_df(
        spark,
        "n int, user_id int, ts timestamp, v double",
        [(n, u, at(t), v) for n, u, t, v in events],
    )
    result_df = with_trailing_mean(events_df, ["user_id"], "ts", "v", 60)
    assert_rows_equal(result_df.select("n", "window_events", "moving_avg"), expected)


def test_gap_equal_to_timeout_continues_session(spark):
    spans = [(0, 0), (60, 60), (121, 500), (200, 200), (550, 550)]
    schema = "user_id int, session_start timestamp, session_end timestamp, events long"
    sessions_df = merge_sessions(
        make_df(spark, schema, [(1, at(start), at(end), 1) for start, end in spans]),
        ["user_id"],
        60,
    )
    assert_rows_equal(sessions_df, [(1, at(0), at(60), 2), (1, at(121), at(550), 3)])


def test_detects_threshold_crossings_across_long_time_gaps(spark):
    readings = [
        ("h", at(0), 90),
        ("h", at(0), 10),
        ("h", at(90_000), 85),
        ("h", at(200_000), 80),
        ("low", at(0), 5),
    ]
    result_df = find_threshold_crossings(
        make_df(spark, "key string, ts timestamp, reading double", readings),
        ["key"],
        80,
    )
    assert_rows_equal(
        result_df,
        [("h", at(0), "above", 90.0, None), ("h", at(200_000), "below", 80.0, 85.0)],
    )


def simulate_rate_limiter(request_seconds, rate, burst):
    last_accepted_at = request_seconds[0]
    excess = 0
    peak_excess = 0
    rejections = []
    for second in request_seconds[1:]:
        new_excess = max(excess + 1 - rate * (second - last_accepted_at), 0)
        if new_excess > burst:
            rejections.append(at(second))
        else:
            last_accepted_at = second
            excess = new_excess
            peak_excess = max(peak_excess, new_excess)
    return (
        len(request_seconds),
        len(rejections),
        peak_excess,
        min(rejections, default=None),
    )


@pytest.mark.parametrize(
    ("rate", "burst", "block_s"), [(10, 20, 86_400), (10, 20, 2), (1, 30, 5), (3, 0, 1)]
)
def test_rate_limit_audit_matches_sequential_simulation(spark, rate, burst, block_s):
    rng = random.Random(7)
    request_counts = [0, 0, 1, rate, rate + 2, 2 * rate, 4 * rate]
    seconds_by_client = {
        client: [
            s
            for s in range(90)
            for _ in range(rng.choice(request_counts[: client + 3]))
        ]
        for client in range(5)
    }
    requests_df = make_df(
        spark,
        "client int, ts timestamp",
        [(c, at(s)) for c, seconds in seconds_by_client.items() for s in seconds],
    )
    assert_rows_equal(
        audit_rate_limit(requests_df, ["client"], rate, burst, block_s),
        [
            (client, *simulate_rate_limiter(seconds, rate, burst))
            for client, seconds in seconds_by_client.items()
        ],
    )
