import pytest
from pyspark.sql import functions as F

from signalyard.operators import joins
from tests.support import assert_rows_equal, make_df, physical_plan, rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def facts(spark):
    keys = [0] * 120 + [None] * 60 + list(range(1, 120))
    return make_df(spark, "key long, n long", [(key, n) for n, key in enumerate(keys)])


@pytest.fixture
def versions(spark):
    return make_df(
        spark,
        "key long, since long",
        [(0, 0), (0, 100), (5, 0), (6, 999), (None, 0), (500, 0)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, versions, how):
    salted_df = joins.skew_join(facts, versions, ["key"], how)
    assert "_salt" in physical_plan(salted_df)
    assert_rows_equal(salted_df, rows(facts.join(versions, "key", how)))


def test_skew_join_applies_extra_join_condition(facts, versions):
    is_effective = F.col("since") <= F.col("n")
    expected_df = facts.join(
        versions, (facts.key == versions.key) & is_effective, "left"
    ).select(facts.key, "n", "since")
    assert_rows_equal(
        joins.skew_join(facts, versions, ["key"], "left", is_effective),
        rows(expected_df),
    )


def test_only_hot_keys_are_salted_in_proportion_to_frequency(facts):
    salt_counts = dict(rows(joins.find_hot_keys(facts, ["key"])))
    assert set(salt_counts) == {0, None} and salt_counts[0] > salt_counts[None] > 1


def test_null_safe_skew_join_matches_null_keys(facts):
    joined_df = joins.null_safe_skew_join(facts, facts.groupBy("key").count(), ["key"])
    assert rows(joined_df.filter("key IS NULL"), "count") == [(60,)] * 60


def test_skew_join_rejects_full_outer_join(facts, versions):
    with pytest.raises(ValueError, match="full"):
        joins.skew_join(facts, versions, ["key"], "full")
