"""Test helpers for building small inputs and comparing results."""

import io
import json
import math
import re
import uuid
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalyard.sources.catalog import SCHEMAS

NOON = datetime(2025, 3, 14, 12, tzinfo=timezone.utc)


def at(seconds=0):
    """Return the timestamp ``seconds`` after noon on the last day of the sample data."""
    return NOON + timedelta(seconds=seconds)


def make_arrow_table(schema, records):
    """Build an Arrow table from tuples in column order, or from dicts whose missing columns default to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    record_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(record_dicts, arrow_schema)


def make_df(spark, schema, records):
    return spark.createDataFrame(make_arrow_table(schema, records))


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate ``expression`` over a column ``x`` containing ``values`` and return the results in order."""
    return [
        row[0]
        for row in rows(
            make_df(spark, f"x {data_type}", [(value,) for value in values]).select(
                expression
            )
        )
    ]


class DataFolder:
    """A test data directory with one subdirectory per table. Each ``add`` writes a new file for streams to discover."""

    def __init__(self, root):
        self.path = str(root)

    def add(self, table, records):
        table_dir = Path(self.path, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = (
            records
            if isinstance(records, pa.Table)
            else make_arrow_table(SCHEMAS[table], records)
        )
        # Write to a hidden file and then rename it, so that a running stream never reads a partial file.
        pq.write_table(arrow_table, table_dir / "_incoming")
        (table_dir / "_incoming").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
        return self.path

    def add_lines(self, kind, lines, file_path="file", host="host"):
        return self.add(
            "file_lines",
            [(file_path, n, kind, host, NOON, line) for n, line in enumerate(lines, 1)],
        )

    def add_events(self, log_group, messages):
        return self.add(
            "log_events",
            [
                (n, log_group, "s", at(n), at(n), _serialize_if_dict(m))
                for n, m in enumerate(messages)
            ],
        )

    def add_records(self, topic, payloads, first_offset=0, key=None):
        offset_payloads = enumerate(payloads, first_offset)
        return self.add(
            "topic_records",
            [
                (topic, 0, n, key, _serialize_if_dict(payload), at(n))
                for n, payload in offset_payloads
            ],
        )

    def add_documents(self, documents):
        return self.add(
            "bucket_docs",
            [(key, _serialize_if_dict(doc), NOON) for key, doc in documents.items()],
        )


def _serialize_if_dict(value):
    return json.dumps(value) if isinstance(value, dict) else value


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples of Python values, preserving row order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [_normalize_value(record) for record in table.to_pylist()]


def stored(spark, path, *columns):
    return rows(spark.read.parquet(path), *columns)


def _sort_key(row):
    floats = [round(value, 6) for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float | list)]), floats


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual = sorted(actual if isinstance(actual, list) else rows(actual), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _values_equal(actual_row, expected_row)
    ]
    assert not mismatches[:3] and len(actual) == len(expected)


def assert_matches_sql(df, statement, data_dir):
    """Assert that ``df`` has the columns and rows that DuckDB returns for ``statement`` over the same tables."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        expected = connection.sql(statement).to_arrow_table()
    assert df.columns == expected.column_names
    assert expected.num_rows, "the input gives the comparison nothing to check"
    assert_rows_equal(df, [_normalize_value(record) for record in expected.to_pylist()])


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_tasks_per_stage(spark, action):
    """Run ``action`` and return the task count of each executed stage, in stage order."""
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        info.numTasks
        for info in map(tracker.getStageInfo, sorted(stage_ids))
        if info and info.numCompletedTasks
    ]


def shuffled_columns(df):
    """Return the set of input column names for each shuffle in the physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\s+Input \[\d+\]: \[(.*)\]", plan.getvalue()
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def count_shuffled_rows(df):
    """Collect ``df`` and return the total number of shuffle records written."""

    def count_records_written(node):
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        count = metric.get().value() if metric.isDefined() else 0
        return count + sum(
            count_records_written(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan().executedPlan())
