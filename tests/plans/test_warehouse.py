from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from signalyard.operators.dimensions import OPEN_END_DATE
from signalyard.plans import warehouse
from signalyard.plans.warehouse import nightly, sql
from tests.support import NOON, assert_matches_sql, assert_rows_equal, at, rows, stored

LAST_YEAR = date(2024, 1, 1)
TODAY = date(2025, 3, 15)


def make_dimension_member(member_key, source_key, name, active=True):
    return (
        member_key,
        "product",
        source_key,
        name,
        None,
        None,
        LAST_YEAR,
        OPEN_END_DATE if active else LAST_YEAR,
        active,
    )


def change(change_id, source_key, name, second=0):
    return (
        change_id,
        "product",
        source_key,
        name,
        None,
        None,
        None if second is None else at(second),
    )


def line(stage_id, **columns):
    return {
        "stage_id": stage_id,
        "order_number": stage_id,
        "loaded_at": at(),
        **columns,
    }


def test_scd2_load_versions_only_changed_members_and_is_idempotent(spark, data, out):
    data.add(
        "dim_members",
        [
            make_dimension_member(1, 10, "Old"),
            make_dimension_member(2, 20, None),
            make_dimension_member(3, 30, "Back", active=False),
        ],
    )
    changes = [
        change(1, 10, "New"),
        change(2, 10, "Untimed", None),
        change(3, 20, None),
        change(4, 30, "Back"),
    ]
    data.add(
        "stage_members", [*changes, change(5, 40, None), change(6, None, "No key")]
    )
    first_load_df = warehouse.dimension_scd2_load(spark, data.path, out)
    assert_rows_equal(
        first_load_df.select(
            "source_key", "old_key", "member_name", "end_date", "is_active"
        ),
        [
            (10, 1, "Old", TODAY, False),
            (10, None, "New", OPEN_END_DATE, True),
            (20, 2, None, OPEN_END_DATE, True),
            (30, 3, "Back", LAST_YEAR, False),
            (30, None, "Back", OPEN_END_DATE, True),
            (40, None, None, OPEN_END_DATE, True),
        ],
    )
    assert sorted(rows(first_load_df, "member_key")) == [(key,) for key in range(1, 7)]
    assert_rows_equal(
        warehouse.dimension_scd2_load(spark, data.path, out).drop("old_key"),
        rows(first_load_df.drop("old_key")),
    )


def test_incremental_load_advances_watermark_and_is_idempotent(spark, data, out):
    old_load_time = at() - timedelta(days=100)
    data.add(
        "stage_orders",
        [
            line(1, loaded_at=old_load_time, modified_at=at(10)),
            line(2, modified_at=at(10)),
            line(3),
        ],
    )
    data.add("stage_orders", [line(4, order_number=1, modified_at=at(20))])
    for _ in range(2):
        assert rows(
            warehouse.incremental_order_load(spark, data.path, out),
            "stage_id",
            "load_run",
        ) == [(4, 2)]
    data.add("stage_orders", [line(5, modified_at=at(15)), line(6, modified_at=at(21))])
    third_load_df = warehouse.incremental_order_load(spark, data.path, out, run=3)
    assert_rows_equal(third_load_df.select("stage_id", "load_run"), [(4, 2), (6, 3)])


def test_fact_load_appends_only_new_order_lines(spark, data, out):
    data.add(
        "dim_members",
        [
            make_dimension_member(1, 10, "Old", active=False),
            make_dimension_member(2, 10, "New"),
        ],
    )
    warehouse.fact_load_with_key_lookup(
        spark, data.add("stage_orders", [line(1, product_id=10)]), out
    )
    facts_df = warehouse.fact_load_with_key_lookup(
        spark, data.add("stage_orders", [line(2, product_id=99)]), out
    )
    assert_rows_equal(facts_df.select("stage_id", "product_key"), [(1, 2), (2, None)])


def test_interrupted_warehouse_load_resumes_without_rerunning_completed_stages(
    spark, sample_dir, out, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(nightly, "as_facts", interrupt)
        warehouse.warehouse_load_run(spark, sample_dir, out)
    dimension_files = set(Path(out, "dim_members").iterdir())
    assert_matches_sql(
        warehouse.warehouse_load_run(spark, sample_dir, out),
        sql.WAREHOUSE_LOAD_RUN,
        sample_dir,
    )
    assert set(Path(out, "dim_members").iterdir()) == dimension_files
    keys = stored(spark, f"{out}/dim_members", "member_key")
    assert len(keys) == len(set(keys) - {(None,)})
    staging_dirs = [
        f"staging/{name}" for name in ("dim_members", "stage_members", "stage_orders")
    ]
    parquet_file_dirs = sorted(
        str(file.parent.relative_to(out)) for file in Path(out).rglob("*.parquet")
    )
    assert parquet_file_dirs == [
        "dim_date",
        "dim_members",
        "fact_sales",
        "quarterly_revenue",
        *staging_dirs,
    ]


def test_dataflow_overwrites_or_appends_each_output_as_configured(spark, data, out):
    data.add(
        "stage_orders",
        [line(1), line(2, quantity=-1, amount=Decimal(5), channel=" TEL/North/2 ")],
    )
    for _ in range(2):
        warehouse.order_dataflow_shaping(spark, data.path, out, append_to=["returns"])
    assert (
        stored(spark, f"{out}/returns", "medium", "area") == [("phone", "north/2")] * 2
    )
    assert stored(spark, f"{out}/incomplete", "stage_id", "line_ref") == [(1, None)]


def test_unpivoted_table_has_one_row_per_non_null_cell(spark, data, out):
    days = [date(2024, 2, 1), date(2024, 3, 1), date(2024, 12, 1)]
    data.add(
        "stage_orders",
        [line(n, order_date=day, amount=Decimal(2)) for n, day in enumerate(days)],
    )
    warehouse.tenant_quarter_pivot(spark, data.path, out)
    assert_rows_equal(
        stored(spark, f"{out}/long"),
        [(None, 2024, "q1", Decimal("4.00")), (None, 2024, "q4", Decimal("2.00"))],
    )


def test_customer_sets_ignore_duplicates_other_years_and_null_customers(spark, data):
    orders = [
        ("a", 1, 2024),
        ("a", 1, 2024),
        ("a", 1, 2025),
        ("a", 2, 2024),
        ("a", 3, 2023),
        ("a", None, 2025),
    ]
    orders += [(None, 1, 2025), ("A", 1, 2026)]
    lines = [
        line(n, tenant=t, cust_no=customer, order_date=date(y, 1, 1))
        for n, (t, customer, y) in enumerate(orders)
    ]
    customer_sets_df = warehouse.customer_year_sets(
        spark, data.add("stage_orders", lines)
    )
    assert_rows_equal(customer_sets_df, [("a", 2, 1, 1, 0), (None, 1, 0, 0, 1)])


def test_revenue_hierarchy_distinguishes_null_dates_from_subtotals(spark, data):
    data.add("region", [(0, "EAST")])
    data.add("nation", [(5, "X", 0)])
    data.add("customer", [(1, 5), (2, 99)])
    data.add("orders", [(10, 1, NOON), (11, 1, None), (12, 2, NOON)])
    lines = [
        (10, 100.0, 0.1),
        (10, 100.0, 0.1),
        (11, float("nan"), 0.0),
        (12, 7.0, 0.0),
        (13, 7.0, 0.0),
    ]
    data.add(
        "lineitem",
        [
            dict(zip(["l_orderkey", "l_extendedprice", "l_discount"], values))
            for values in lines
        ],
    )
    dated_groups = [
        (2, "EAST", 2025, None, None),
        (3, "EAST", 2025, 1, None),
        (4, "EAST", 2025, 1, 3),
    ]
    assert_rows_equal(
        warehouse.revenue_hierarchy(spark, data.path),
        [
            (0, None, None, None, None, 3, 2, 180.0),
            (1, "EAST", None, None, None, 3, 2, 180.0),
        ]
        + [(*group, 2, 1, 180.0) for group in dated_groups]
        + [(depth, "EAST", None, None, None, 1, 1, None) for depth in (2, 3, 4)],
    )
