from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from signalyard.plans import warehouse
from signalyard.plans.warehouse.stored_queries import (
    CUSTOMER_TOP_ORDERS,
    register_sales_functions,
)
from tests.support import assert_rows_equal, at, make_df, physical_plan, rows


@pytest.fixture
def shop(data):
    order_lines = [
        (1, 1, 7, 50, 0),
        (1, 1, 7, 10, 9),
        (1, None, 7, -4, None),
        (2, 1, 7, 6, 0),
        (3, 1, 7, None, 0),
    ]
    order_lines += [
        (4, 1, 7, 99, None),
        (4, 1, 8, 99, 0),
        (5, 1, 7, -1, 0),
        (6, 1, None, 1, 0),
    ]
    staged_rows = [
        {
            "stage_id": stage_id,
            "order_number": order,
            "line_item": item,
            "cust_no": customer,
        }
        | {
            "amount": amount and Decimal(amount),
            "modified_at": None if offset_seconds is None else at(offset_seconds),
        }
        | {"order_date": date(2025, 1, order)}
        for stage_id, (order, item, customer, amount, offset_seconds) in enumerate(
            order_lines
        )
    ]
    data.add("stage_orders", staged_rows)
    customer_versions = [
        (1, "customer", 7, 1, 2, False),
        (2, "customer", 7, 2, 31, True),
        (3, "customer", 9, 1, 31, True),
    ]
    members = [
        (
            surrogate_key,
            dimension,
            source_key,
            None,
            None,
            None,
            date(2025, 1, start),
            date(2025, 1, end),
            is_active,
        )
        for surrogate_key, dimension, source_key, start, end, is_active in [
            *customer_versions,
            (4, "store", 7, 1, 31, True),
        ]
    ]
    return data.add("dim_members", members)


def test_returns_top_current_orders_per_active_customer_without_nested_loop_join(
    spark, shop
):
    result_df = warehouse.customer_top_orders(spark, shop)
    assert not any(
        operator in physical_plan(result_df)
        for operator in ("NestedLoop", "Cartesian", "Python")
    )
    expected = [
        (2, 1, 7, 1, 2, "6.00"),
        (2, 2, 7, 2, 1, "6.00"),
        (2, 3, 7, 5, 1, "-1.00"),
        (3, 0, 9, None, 0, None),
    ]
    assert_rows_equal(
        result_df.withColumn("revenue", result_df["revenue"].cast("string")), expected
    )


def test_version_revenue_includes_start_date_and_excludes_end_date(spark, shop):
    result_df = warehouse.customer_version_revenue(spark, shop)
    assert not any(
        operator in physical_plan(result_df)
        for operator in ("NestedLoop", "Cartesian", "Python")
    )
    assert_rows_equal(
        result_df.drop("source_key", "category"),
        [(1, 1, 2, 6), (2, 3, 3, 5), (3, 0, 0, None)],
    )


def test_stored_query_accepts_literal_and_lateral_arguments(spark, shop):
    register_sales_functions(spark, shop)
    assert_rows_equal(
        spark.sql("SELECT order_number FROM customer_top_orders(7)"), [(1,), (2,), (5,)]
    )
    assert_rows_equal(
        CUSTOMER_TOP_ORDERS.call(spark, n=9, customer=7).select("order_number"),
        [(1,), (2,), (5,), (3,)],
    )
    arguments_df = make_df(
        spark, "who long, most int", [(7, 1), (7, 2), (8, 5), (8, 0), (None, 1)]
    )
    result_df = spark.sql(
        "SELECT most, order_number FROM {w}, LATERAL customer_top_orders(who, most)",
        w=arguments_df,
    )
    assert_rows_equal(result_df, [(1, 1), (2, 1), (2, 2), (5, 4)])


def test_register_replaces_existing_query(spark, shop):
    register_sales_functions(spark, shop)
    replace(
        CUSTOMER_TOP_ORDERS, query=CUSTOMER_TOP_ORDERS.query.replace("<= n", "= n")
    ).register(spark)
    assert rows(spark.sql("SELECT order_number FROM customer_top_orders(7, 2)")) == [
        (2,)
    ]
