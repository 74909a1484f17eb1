"""Tests that sliced scans, ranks and percentiles match an unsliced window or a global sort."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from signalyard.operators import ordered, ranking
from tests.support import assert_rows_equal, make_df, physical_plan, rows


@pytest.fixture(scope="module")
def records():
    rng = random.Random(2)
    keys = rng.choices(["hot", "cold", None], weights=[8, 1, 1], k=400) + ["lone"]
    values = [None, None, -3.5, 0.0, 1.0, 1.001, 250.0, 1e9]
    return [
        (key, n, rng.choice([*values, rng.uniform(-50, 50)]))
        for n, key in enumerate(keys)
    ]


@pytest.fixture
def table(spark, records):
    return make_df(spark, "key string, n long, value double", records)


@pytest.mark.parametrize("slices", ["n div 7", None])
def test_ordered_scan_matches_window_functions(table, slices):
    scanned_df = ordered.ordered_scan(
        table,
        ["key"],
        ["n"],
        slices and F.expr(slices),
        place=ordered.position(),
        so_far=ordered.running_sum("value"),
        total=ordered.group_total("n"),
        known=ordered.last_non_null("value"),
        before=ordered.previous_row("value"),
    )
    window = Window.partitionBy("key").orderBy("n")
    expected_df = table.select(
        "*",
        F.row_number().over(window),
        F.coalesce(F.sum("value").over(window), F.lit(0.0)),
        F.sum("n").over(Window.partitionBy("key")),
        F.last("value", ignorenulls=True).over(window),
        F.lag(F.struct("value")).over(window),
    )
    assert_rows_equal(scanned_df, rows(expected_df))


def test_ranks_and_ntiles_match_window_functions(table):
    ranked_df = ranking.with_value_ranks(table, ["key"], "value", "rank", "dense")
    numbered_df = ranking.with_row_numbers(ranked_df, ["key"], ["n"])
    value_window, n_window = (
        Window.partitionBy("key").orderBy(order)
        for order in (F.desc_nulls_last("value"), "n")
    )
    assert_rows_equal(
        numbered_df.select(
            "n", "rank", "dense", ranking.ntile_bucket("row_no", "group_rows", 7)
        ),
        rows(
            table.select(
                "n",
                F.rank().over(value_window),
                F.dense_rank().over(value_window),
                F.ntile(7).over(n_window),
            )
        ),
    )


def test_surrogate_keys_are_consecutive_and_independent_of_partitioning(table):
    keyed_rows = rows(ranking.with_new_keys(table, ["n"], "id", above=1000), "n", "id")
    assert sorted(key for _, key in keyed_rows) == list(range(1001, 1402))
    assert_rows_equal(
        ranking.with_new_keys(table.repartition(3), ["n"], "id", above=1000).select(
            "n", "id"
        ),
        keyed_rows,
    )


def test_latest_per_key_deduplicates_before_shuffle(table):
    assert "Partial" in physical_plan(ranking.latest_per_key(table, ["key"], ["n"]))
