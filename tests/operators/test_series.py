import math
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from signalyard.operators.relabel import ADDRESS, LabelRule, NameRule, relabel
from signalyard.operators.series import (
    EvaluationGrid,
    counter_windows,
    histogram_quantile,
    latest_readings,
    select_series,
)
from signalyard.sources.catalog import SCHEMAS
from tests.support import assert_rows_equal, at, make_df, rows


def make_series_df(spark, points):
    """Build a series DataFrame from (address, second, reading) tuples."""
    samples = [
        ("m", address, [], at(second), reading) for address, second, reading in points
    ]
    return select_series(
        make_df(spark, SCHEMAS["metric_samples"], samples), F.lit(True)
    )


def test_select_series_keeps_one_finite_reading_per_timestamp_regardless_of_label_order(
    spark,
):
    labels = [("a", "1"), ("b", "2")]
    samples = [
        ("m", "h", labels, at(), 1.0),
        ("m", "h", labels[::-1], at(), 2.0),
        ("m", "h", labels, at(), math.nan),
    ]
    series_df = select_series(
        make_df(spark, SCHEMAS["metric_samples"], samples), F.lit(True), ["b"]
    )
    assert rows(series_df) == [("m", "h", "a=1,b=2", "2", at(), 2.0)]


def test_counter_reset_counts_new_reading_as_increase(spark):
    counter_df = make_series_df(
        spark,
        [
            ("h", 60 * n, reading)
            for n, reading in enumerate([0.0, 10.0, 30.0, 5.0, 15.0])
        ],
    )
    window_df = counter_windows(counter_df, EvaluationGrid()).filter(
        F.col("step_ts") == at(240)
    )
    assert_rows_equal(
        window_df.select("increase", "rate", "instant_rate"),
        [(45.0, 45 / 240, 10 / 60)],
    )


def test_large_increase_causes_no_precision_loss_in_later_windows(spark):
    counter_df = make_series_df(
        spark,
        [("h", 15 * n, float(x)) for n, x in enumerate([5, 1.8e19, *range(1, 60)])],
    )
    later_windows_df = counter_windows(counter_df, EvaluationGrid()).filter(
        F.col("step_ts").between(at(315), at(900))
    )
    assert set(rows(later_windows_df, "increase")) == {(19.0,)}


@pytest.mark.parametrize(
    "grid", [EvaluationGrid(15, 60), EvaluationGrid(7, 30), EvaluationGrid(45, 20)]
)
def test_windows_match_brute_force_lookback_at_every_step(spark, grid):
    rng, points = random.Random(5), []
    for address in "abc":
        second, reading = 0, 0.0
        for _ in range(120):
            second += rng.choice([0.5, 1, 15, 15, 15, 30, 60, 200])
            reading = rng.choice(
                [reading + rng.random(), reading + 7, reading, rng.random()]
            )
            points.append((address, second, reading))

    expected_latest, expected_rates = [], []
    first_step = -int(at().timestamp() % grid.step_s)
    for address in "abc":
        for step in range(first_step, 12_000, grid.step_s):
            in_window = [
                (t, r)
                for addr, t, r in points
                if addr == address and step - grid.window_s < t <= step
            ]
            deltas = [
                curr if curr < prev else curr - prev
                for (_, prev), (_, curr) in pairwise(in_window)
            ]
            if in_window:
                expected_latest.append((address, at(step), in_window[-1][1]))
            if deltas:
                span = in_window[-1][0] - in_window[0][0]
                last_gap = in_window[-1][0] - in_window[-2][0]
                expected_rates.append(
                    (
                        address,
                        at(step),
                        sum(deltas),
                        sum(deltas) / span,
                        deltas[-1] / last_gap,
                    )
                )

    series_df = make_series_df(spark, points)
    series_df = series_df.union(series_df).union(
        series_df.withColumn("reading", F.col("reading") - 1)
    )
    assert_rows_equal(
        latest_readings(series_df, grid).drop("metric", "label_text"), expected_latest
    )
    assert_rows_equal(
        counter_windows(series_df, grid).drop("metric", "label_text"), expected_rates
    )


@pytest.mark.parametrize(
    ("quantile", "expected"), [(0.05, 0.05), (0.5, 0.3), (0.95, 0.5)]
)
def test_histogram_quantile_interpolates_within_bucket(spark, quantile, expected):
    buckets = [
        ("ok", le, rate)
        for le, rate in [
            ("0.5", 90),
            ("+Inf", 100),
            ("0.1", 10),
            ("0.2", 30),
            ("junk", 1),
        ]
    ]
    buckets += [
        ("no total", "1", 5),
        ("no bounds", "+Inf", 5),
        ("idle", "1", 0),
        ("idle", "+Inf", 0),
    ]
    histograms_df = make_df(spark, "key string, le string, rate double", buckets)
    assert_rows_equal(
        histogram_quantile(histograms_df, ["key"], quantile, "q"), [("ok", expected)]
    )


def test_relabel_applies_first_matching_name_rule_and_overwrites_existing_labels(spark):
    samples = [
        ("Bean<Size>", "h:1", [("kind", "old")], at(), 1.0),
        ("x Bean<Size>", "h", [], at(), 1.0),
    ]
    relabelled_df = relabel(
        make_df(spark, SCHEMAS["metric_samples"], samples),
        [
            NameRule("Bean<(.+)>", "bean_$1", {"kind": "$1"}),
            NameRule("Bean.*", "never"),
        ],
        [LabelRule([ADDRESS, "kind"], "port", ".*:(.+);Size")],
    )
    assert rows(relabelled_df, "metric", "label_set") == [
        ("bean_size", [("kind", "Size"), ("port", "1")]),
        ("x Bean<Size>", []),
    ]
