import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from signalyard.operators import outages
from tests.support import assert_rows_equal, make_df


def outage_starts_by_replay(failure_times, failure_threshold, span_s):
    counted_times, starts = [], []
    for time in sorted(failure_times):
        if not starts or time >= starts[-1] + span_s:
            counted_times.append(time)
            if (
                sum(counted_time > time - span_s for counted_time in counted_times)
                >= failure_threshold
            ):
                starts.append(time)
    return starts


@pytest.mark.parametrize(
    ("failures", "span_s", "block_s"),
    [(3, 30, 86_400), (3, 30, 100), (1, 7, 20), (12, 10, 4)],
)
def test_outages_match_sequential_replay_for_any_block_size(
    spark, monkeypatch, failures, span_s, block_s
):
    monkeypatch.setattr(outages, "BLOCK_S", block_s)
    rng = random.Random(span_s)
    times_by_key = {
        key: rng.choices(range(-300, 600), k=rng.choice([2, 30, 100, 1500]))
        for key in [None, *range(40)]
    }
    failure_counts = [
        (key, *time_and_count)
        for key in times_by_key
        for time_and_count in Counter(times_by_key[key]).items()
    ]
    result_df = outages.count_outages(
        make_df(spark, "key int, at long, failures long", failure_counts),
        ["key"],
        failures,
        span_s,
    )
    starts_by_key = {
        key: outage_starts_by_replay(times_by_key[key], failures, span_s)
        for key in times_by_key
    }
    assert_rows_equal(
        result_df.select(
            "key",
            "outages",
            F.unix_seconds("first_outage_at"),
            F.unix_seconds("last_outage_at"),
        ),
        [
            (key, len(starts), starts[0], starts[-1])
            for key, starts in starts_by_key.items()
            if starts
        ],
    )
