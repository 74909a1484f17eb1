import pytest
from pyspark.sql import functions as F

from signalyard.operators import dml, sizing
from tests.support import assert_rows_equal, make_df


@pytest.fixture
def table(spark):
    return make_df(
        spark, "key int, version int", [(1, 5), (2, 5), (3, None), (None, 5)]
    )


def test_update_and_delete_skip_rows_where_condition_is_null(table):
    is_current = F.col("version") == 5
    assert_rows_equal(dml.delete(table, is_current), [(3, None)])
    swapped_df = dml.update(
        table, is_current, {"key": F.col("version"), "version": F.col("key")}
    )
    assert_rows_equal(swapped_df, [(5, 1), (5, 2), (3, None), (5, None)])


@pytest.mark.parametrize(("one_task_bytes", "set_aside"), [(2**62, 0), (-1, 1)])
def test_upsert_keeps_latest_row_and_supports_schema_evolution(
    spark, table, monkeypatch, one_task_bytes, set_aside
):
    monkeypatch.setattr(sizing, "ONE_TASK_BYTES", one_task_bytes)
    changes_df = make_df(
        spark,
        "key int, version int, note string",
        [(2, 4, "old"), (3, 1, "a"), (None, 6, "b"), (4, 1, "c")],
    )
    assert dml.split_unaffected_rows(table, changes_df, ["key"])[0].count() == set_aside
    assert_rows_equal(
        dml.upsert(table, changes_df, ["key"], ["version"]),
        [(1, 5, None), (2, 5, None), (3, 1, "a"), (None, 6, "b"), (4, 1, "c")],
    )
