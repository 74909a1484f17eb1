"""Tests for the data lake jobs. All personal data and malformed records are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from signalyard.plans import lake as jobs
from signalyard.plans.lake.medallion import publish_gold, refine_silver
from signalyard.sources import files, lake
from tests.support import assert_rows_equal, at, rows, stored


@pytest.fixture
def raw(tmp_path):
    def write_files(**contents_by_name):
        raw_dir = tmp_path / "raw"
        raw_dir.mkdir()
        for name, content in contents_by_name.items():
            (raw_dir / name).write_text(content, encoding="utf-8")
        return str(raw_dir)

    return write_files


PRODUCTS_CSV = """ProductID,ProductName,Category,ListPrice
1,"Pole, 12"" long",Café/Bar ,3.5
1,Again,Café/Bar ,
2,Plain,,10
P-3,Bad id,Tents,1
4,Bad price,Tents,call us
5,Short,Tents
6,Long,Tents,1,extra
"""


def test_line_numbers_are_consecutive_across_file_splits(spark, raw):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        lines_df = files.read_numbered_lines(
            spark, raw(a="\n".join(map(str, range(1, 400))))
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows_equal(lines_df.drop("file_path"), [(n, str(n)) for n in range(1, 400)])


def test_medallion_layers_quarantine_invalid_events_and_rerun_independently(
    spark, data, out
):
    valid = {
        "event_id": 1,
        "user_id": 1,
        "timestamp": "2025-03-14T23:30:00-02:00",
        "event_type": "VIEW",
        "value": 2,
    }
    invalid_fields = [
        {"user_id": "1"},
        {"timestamp": "soon"},
        {"event_type": "wave"},
        {"value": "2"},
        {"value": -1},
    ]
    data.add_records(
        "user-events",
        [
            valid,
            valid | {"value": 9},
            None,
            *(valid | field for field in invalid_fields),
        ],
    )
    jobs.medallion_user_events(spark, data.path, out)
    refine_silver(spark, out)
    assert rows(publish_gold(spark, out)) == [
        (date(2025, 3, 15), "view", None, 1, 1, 2.0)
    ]
    reasons = [
        reason
        for _, reason in sorted(
            stored(spark, f"{out}/quarantine", "record_offset", "reason")
        )
    ]
    assert reasons == [
        "not_json_object",
        "bad_id",
        "bad_timestamp",
        "bad_event_type",
        "bad_value",
        "bad_value",
    ]


def test_uncommitted_snapshot_is_not_visible_and_is_overwritten(spark, out):
    table = lake.SnapshotTable(spark, out)
    table.write(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.write(
            table.read().selectExpr("if(id = 1, raise_error('stopped'), 9) AS id")
        )
    assert_rows_equal(lake.SnapshotTable(spark, out).read(), [(0,), (1,)])
    assert_rows_equal(table.write(table.read().filter("id = 1")), [(1,)])


def test_compaction_sizes_files_by_bytes_only_and_preserves_rows(spark, out):
    small_files_df = lake.overwrite(spark.range(1000, numPartitions=3), f"{out}/small")
    compacted_df = lake.compact(small_files_df, f"{out}/large")
    assert len(compacted_df.inputFiles()) == 1
    assert_rows_equal(compacted_df, rows(small_files_df))
