import math
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from signalyard.functions import masks, network, numbers, times
from signalyard.functions.labels import label_text
from tests.support import NOON, evaluate_expression


def check(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_finite_returns_null_for_nan_and_infinity(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, numbers.finite("x"), values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_integers_are_parsed_strictly(spark):
    cases = {
        "42": 42,
        "-7": -7,
        " 42": None,
        "42\n": None,
        "4.0": None,
        "": None,
        "9" * 19: None,
    }
    check(spark, numbers.parse_integer("x"), cases)


def test_decimals_must_fit_without_rounding(spark):
    cases = {
        "1.5": Decimal("1.5"),
        "1.500": Decimal("1.5"),
        "1.505": None,
        "1e2": None,
        "1000": None,
    }
    check(spark, numbers.parse_decimal("x", 5, 2), cases)


def test_parse_size_has_no_floating_point_error(spark):
    cases = {
        "8.2MB": 8_200_000,
        "1.0019kB": 1001,
        "0.9B": 0,
        "4.35GB": 4_350_000_000,
        "5KB": None,
        "?": None,
    }
    check(spark, numbers.parse_size("x"), cases)


def test_zero_pad_does_not_truncate(spark):
    check(
        spark, numbers.zero_pad("x", 3), {7: "007", 12345: "12345", None: None}, "long"
    )


def test_magnitude_buckets_preserve_order(spark):
    values = [-math.inf, -1e9, -1.0, -1e-9, 0.0, 1e-9, 0.5, 1.0, 1e300, math.inf]
    buckets = evaluate_expression(
        spark, numbers.magnitude_bucket("x"), values, "double"
    )
    assert buckets == sorted(buckets)


def test_iso_timestamp_requires_valid_date_and_time(spark):
    ten_am_utc = datetime(2025, 3, 12, 10, tzinfo=timezone.utc)
    cases = {
        "2025-03-12T10:00:00": ten_am_utc,
        "2025-03-12T10:00:00.000Z": ten_am_utc,
        "2025-03-12T12:00:00+02:00": ten_am_utc,
        "2025-02-30T10:00:00": None,
        "2025-03-12": None,
        "now": None,
    }
    check(spark, times.iso_timestamp("x"), cases)


def test_iso_timestamp_seconds_are_optional_with_or_without_timezone(spark):
    noon_cases = {
        f"2025-03-14T{time}": NOON
        for time in ("12:00", "12:00Z", "13:00+01:00", "10:00-02")
    }
    check(
        spark,
        times.iso_timestamp("x"),
        noon_cases | {"2025-03-14T12Z": None, "2025-03-14T12:60Z": None},
    )


@pytest.mark.parametrize(
    ("today", "ages"),
    [
        (
            date(2025, 6, 15),
            {date(2000, 6, 15): 25, date(1995, 6, 14): 30, date(2007, 6, 16): 17},
        ),
        (date(2025, 2, 28), {date(2004, 2, 29): 20}),
        (date(2025, 3, 1), {date(2004, 2, 29): 21}),
    ],
)
def test_age_counts_completed_years(spark, today, ages):
    check(spark, times.age_in_years("x", today), ages, "date")


def test_ip_label_uses_longest_prefix_match(spark):
    region = network.longest_prefix_label(
        "x", {"10.0.0.0/8": "inside", "10.8.0.0/16": "vpn"}, "other"
    )
    cases = {
        "10.8.255.255": "vpn",
        "10.9.0.0": "inside",
        "11.0.0.0": "other",
        "10.8.0.256": "other",
        "::1": "other",
    }
    check(spark, region, cases)


def test_labels_sort_by_name_not_by_formatted_string(spark):
    label_sets = [[("a-b", "1"), ("a", None)], []]
    assert evaluate_expression(
        spark, label_text("x"), label_sets, "map<string,string>"
    ) == ["a=,a-b=1", ""]


def test_masks_preserve_null_and_do_not_duplicate_characters(spark):
    check(
        spark,
        masks.email()(F.col("x")),
        {"ada@example.org": "aXXX@XXXX.com", "": "XXX@XXXX.com", None: None},
    )
    check(
        spark,
        masks.partial_mask(2, "-", 2)(F.col("x")),
        {"abcdef": "ab-ef", "abc": "ab-c"},
    )
    check(
        spark,
        masks.year_only_mask()(F.col("x")),
        {date(1990, 5, 6): date(1990, 1, 1), None: None},
        "date",
    )
