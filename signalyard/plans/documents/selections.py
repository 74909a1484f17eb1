"""Project nested records onto a client-specified field selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators.selection import read_selection
from signalyard.session import configure

AGENTS_AND_JOBS_SELECTION = """
    poll_id, controller,
    agents: computers { node_name, executors { running: current_executable } },
    jobs { outcome, job_name }"""


def nested_field_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "ci_polls",
    selection: str = AGENTS_AND_JOBS_SELECTION,
) -> DataFrame:
    """Project ``table`` onto the fields in ``selection``, at any nesting depth.

    Braces select fields inside structs, arrays and map values, and ``new: old`` aliases a field.
    Only the selected fields are read.
    """
    return read_selection(configure(spark), f"{data_dir}/{table}.parquet", selection)
