"""Test that every job with a reference SQL query returns the same rows as DuckDB on the sample tables."""

import importlib

import pytest

from signalyard.jobs import get_job_packages
from tests.support import assert_matches_sql

# Jobs with implementation-defined or approximate columns: job name -> (reference SQL constant, columns to exclude).
PARTIAL_SQL_REFERENCES = {
    "dimension_scd2_load": ("DIMENSION_VERSIONS_AFTER_LOAD", ["member_key"]),
    "feature_engineering_job": ("ENGINEERED_FEATURES", ["income_filled"]),
    "publish_keyed_records": (
        "PUBLISHED_KEYS_AND_PAYLOADS",
        ["partition_id", "record_offset"],
    ),
    "secured_user_view": ("SECURED_USER_FIELDS", ["skill_count"]),
    "topic_archive_sink": ("ARCHIVED_RECORD_TOTALS", ["files"]),
}


# Jobs that switch to a different plan, such as a salted join, when their inputs are large.
SIZE_DEPENDENT_PLAN_JOBS = """
    cdc_user_replica dimension_hybrid_history dimension_scd2_load document_field_census document_key_lookup
    faceted_search fact_load_with_key_lookup grounded_prompt_assembly hybrid_search incremental_order_load key_phrases
    keyword_search metric_relabel plugin_audit product_order_coverage product_price_ranks query_history_insights
    question_answer_lookup replay_from_timestamp service_call_graph stream_product_demand topic_archive_sink
    fielded_search live_alarm_transitions upstream_health_audit user_orders_nested warehouse_load_run""".split()


def iter_jobs_with_reference_sql(job_names=None):
    for package in get_job_packages():
        sql_module = importlib.import_module(f"{package.__name__}.sql")
        for name in package.__all__:
            constant_name, excluded_columns = PARTIAL_SQL_REFERENCES.get(
                name, (name.upper(), [])
            )
            if hasattr(sql_module, constant_name) and (
                job_names is None or name in job_names
            ):
                yield pytest.param(
                    getattr(package, name),
                    getattr(sql_module, constant_name),
                    excluded_columns,
                    id=name,
                )


@pytest.mark.parametrize(
    ("job", "statement", "open_columns"), list(iter_jobs_with_reference_sql())
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement, open_columns):
    assert_matches_sql(
        job(spark, sample_dir).drop(*open_columns), statement, sample_dir
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "statement", "open_columns"),
    list(iter_jobs_with_reference_sql(SIZE_DEPENDENT_PLAN_JOBS)),
)
def test_large_input_plan_matches_reference_sql(
    spark, sample_dir, job, statement, open_columns
):
    assert_matches_sql(
        job(spark, sample_dir).drop(*open_columns), statement, sample_dir
    )
