"""Test that streaming jobs produce the same result regardless of input order, batching and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from signalyard import streaming
from signalyard.streaming import sql, tables
from tests.support import assert_matches_sql

SOURCES = {
    "app_log_ingest": "log_events",
    "cdc_user_replica": "topic_records",
    "ci_log_pattern_alerts": "file_lines",
    "consume_with_dead_letters": "topic_records",
    "gauge_alerts_stream": "metric_samples",
    "live_alarm_transitions": "metric_samples",
    "log_metric_filters": "log_events",
    "log_subscription_routing": "log_events",
    "materialized_daily_summary": "stage_orders",
    "stream_click_purchase_join": "topic_records",
    "stream_hopping_totals": "topic_records",
    "stream_late_arrivals": "log_events",
    "stream_product_demand": "topic_records",
    "stream_sliding_average": "topic_records",
    "stream_snapshot_groups": "topic_records",
    "stream_threshold_triggers": "metric_samples",
    "stream_tumbling_totals": "topic_records",
    "stream_user_sessions": "topic_records",
    "table_stream_to_table": "stage_orders",
    "topic_mirror": "topic_records",
    "uppercase_stream": "topic_records",
}


@pytest.mark.parametrize("name", SOURCES)
def test_out_of_order_input_split_across_two_runs_matches_sql(
    spark, sample_dir, data, out, name
):
    data.add("bucket_docs", pq.read_table(f"{sample_dir}/bucket_docs.parquet"))
    source_table = pq.read_table(f"{sample_dir}/{SOURCES[name]}.parquet")
    for row_indices in np.array_split(
        np.random.default_rng(12).permutation(source_table.num_rows), 2
    ):
        result_df = getattr(streaming, name)(
            spark, data.add(SOURCES[name], source_table.take(row_indices)), out
        )
    assert_matches_sql(result_df, getattr(sql, name.upper()), sample_dir)


@pytest.mark.parametrize(
    "name",
    [
        "gauge_alerts_stream",
        "stream_threshold_triggers",
        "stream_sliding_average",
        "stream_user_sessions",
    ],
)
def test_recomputing_only_recent_history_matches_sql(
    spark, sample_dir, data, out, name, monkeypatch
):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 2)
    source_table = pq.read_table(f"{sample_dir}/{SOURCES[name]}.parquet")
    key_column = "address" if "address" in source_table.column_names else "record_key"
    ts_percentile = (
        source_table.select([key_column, "ts"])
        .to_pandas()
        .groupby(key_column, dropna=False)["ts"]
        .rank(pct=True)
        .to_numpy()
    )
    for low, high in ((0, 0.4), (0.4, 0.7), (0.7, 1)):
        batch = source_table.filter((low < ts_percentile) & (ts_percentile <= high))
        result_df = getattr(streaming, name)(spark, data.add(SOURCES[name], batch), out)
    assert_matches_sql(result_df, getattr(sql, name.upper()), sample_dir)


@pytest.mark.parametrize(
    "name",
    ["consume_with_dead_letters", "materialized_daily_summary", "stream_user_sessions"],
)
def test_crash_between_write_and_commit_creates_no_duplicates(
    spark, sample_dir, data, out, name, monkeypatch
):
    job = getattr(streaming, name)
    source_table = pq.read_table(f"{sample_dir}/{SOURCES[name]}.parquet")
    job(spark, data.add(SOURCES[name], source_table.slice(0, 1000)), out)
    data.add(SOURCES[name], source_table.slice(1000))
    table_cls, method_name = (
        (tables.DayPartitionedKeyedTable, "_write")
        if name == "stream_user_sessions"
        else (tables.BatchLog, "append")
    )
    original_write = getattr(table_cls, method_name)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("crashed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(table_cls, method_name, write_then_fail)
        job(spark, data.path, out)
    assert_matches_sql(
        job(spark, data.path, out), getattr(sql, name.upper()), sample_dir
    )
