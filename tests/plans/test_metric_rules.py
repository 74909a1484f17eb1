"""Boundary tests for the metric jobs, with hand-computed expected values.

Most tests use two samples, at 0 and 240 seconds. On the default grid, both are in the window for steps 240 to 285.
"""

import math

import pytest
from signalyard.operators.relabel import LabelRule
from signalyard.plans import metrics
from tests.support import assert_rows_equal, at, rows

BOTH_PRESENT_STEPS = [at(second) for second in range(240, 300, 15)]


def series(metric, *readings, every=240, address="h", **labels):
    return [
        (metric, address, list(labels.items()), at(every * n), reading)
        for n, reading in enumerate(readings)
    ]


def expected_rule_states(first_firing_s, *key_values, figure=()):
    """Return the expected state rows for an alert rule whose condition is true at ``BOTH_PRESENT_STEPS``."""
    return [
        (
            *key_values,
            step,
            *figure,
            at(240),
            "firing" if step >= at(first_firing_s) else "pending",
        )
        for step in BOTH_PRESENT_STEPS
    ]


def test_counter_rates_require_two_finite_samples_in_window(spark, data):
    data.add(
        "metric_samples",
        series("a_total", 100, math.nan, 60, every=120, z="1", a=None)
        + series("gauge", 1, 2),
    )
    expected = [
        ("a_total", "h", "a=,z=1", step, 60.0, 0.25, 0.25)
        for step in BOTH_PRESENT_STEPS
    ]
    assert_rows_equal(metrics.counter_rates(spark, data.path), expected)


@pytest.fixture
def autoscalers(data):
    for cluster, nodes_created, pending_pods in [
        ("stuck", 0, 2),
        ("growing", 3, 1),
        ("quiet", 0, 0),
    ]:
        data.add(
            "metric_samples",
            series(
                "autoscaler_nodes_created_total", 5, 5 + nodes_created, cluster=cluster
            ),
        )
        data.add(
            "metric_samples",
            series(
                "kube_pod_status_phase", pending_pods, cluster=cluster, phase="Pending"
            ),
        )
    return data.add(
        "metric_samples",
        series("kube_pod_status_phase", 8, cluster="quiet", phase="Running"),
    )


def test_relabel_rewrites_every_sample_of_jmx_bean(spark, data, out):
    bean = "kafka.server<type=Fetcher, name=Lag, clientId=X, brokerHost=b, brokerPort=9><>Value"
    data.add("metric_samples", series(bean, 1, None, address="h:80", instance="old"))
    expected_labels = "broker=b:9,clientId=X,instance=h"
    assert rows(metrics.metric_relabel(spark, data.path, out)) == [
        (bean, "h:80", "instance=old", "kafka_server_fetcher_lag", expected_labels, 2)
    ]
    samples_df = spark.read.parquet(f"{out}/samples").select(
        "metric", "label_set.broker", "reading"
    )
    assert_rows_equal(
        samples_df,
        [("kafka_server_fetcher_lag", "b:9", reading) for reading in (1.0, None)],
    )
    copied_label_df = metrics.metric_relabel(
        spark, data.path, name_rules=[], label_rules=[LabelRule(["instance"], "was")]
    )
    assert rows(copied_label_df, "new_metric", "new_labels") == [
        (bean, "instance=old,was=old")
    ]


def test_extrapolation_extends_to_nearby_window_bounds_else_half_an_interval_and_clamps_at_zero(
    spark, data
):
    with_reset = series("a_total", 100, 110, 120, 5, 15, every=60)
    near_zero = series("b_total", 1, 11, 21, 31, 41, every=60)
    data.add(
        "metric_samples",
        [
            *with_reset,
            *near_zero,
            *series("c_total", 7, 7, 13, every=20),
            *series("d_total", 3, 3),
        ],
    )
    rates_df = metrics.counter_rates(spark, data.path, extrapolate=True)
    expected_increases = {
        "a_total": 35 * 300 / 240,
        "b_total": 40 * 276 / 240,
        "c_total": 6 * 60 / 40,
        "d_total": 0.0,
    }
    assert_rows_equal(
        rates_df.filter(rates_df["step_ts"] == at(270)).select(
            "metric", "increase", "rate"
        ),
        [
            (metric, increase, increase / 300)
            for metric, increase in expected_increases.items()
        ],
    )
