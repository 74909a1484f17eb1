"""Parquet table writers. Each write function returns the table as stored after the write."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.functions.columns import ColumnOrName
from signalyard.operators.sizing import input_bytes
from signalyard.sources import folders

TARGET_FILE_BYTES = 128 * 2**20

# Spark's defaults, pinned because versioned and streaming tables rely on the _SUCCESS marker.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


def partitioned_writer(
    rows: DataFrame, split_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer partitioned by the ``split_by`` columns.

    The rebalance hint produces one file per small partition while spreading skewed partitions across tasks.
    """
    writer = (
        rows.hint("rebalance", *split_by).write.partitionBy(*split_by)
        if split_by
        else rows.write
    )
    return writer.options(**_WRITE_OPTIONS)


def read_with_matching_schema(rows: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` using the schema and column order of ``rows``."""
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def overwrite(rows: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the entire table with ``rows``."""
    partitioned_writer(rows, split_by).mode("overwrite").parquet(path)
    return read_with_matching_schema(rows, path)


def append(rows: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Append all ``rows`` to the table."""
    partitioned_writer(rows, split_by).mode("append").parquet(path)
    return read_with_matching_schema(rows, path)


def lacking(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` are not yet in the table (anti join). Keys are expected to be non-null."""
    if not folders.exists(rows.sparkSession, path):
        return rows
    return rows.join(
        read_with_matching_schema(rows, path), list(keys), "left_anti"
    ).select(*rows.columns)


def append_new_rows(
    rows: DataFrame, path: str, keys: Sequence[str], split_by: Sequence[str] = ()
) -> DataFrame:
    """Append only rows with new keys (see :func:`lacking`), so that reruns are idempotent."""
    return append(lacking(rows, path, keys), path, split_by)


def partition_overwrite_writer(
    rows: DataFrame, split_by: Sequence[str]
) -> DataFrameWriter:
    """Return a writer for dynamic partition overwrite. Partitions not in ``rows`` are neither listed nor modified."""
    return (
        partitioned_writer(rows, split_by)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def overwrite_partitions(
    rows: DataFrame, path: str, split_by: Sequence[str]
) -> DataFrame:
    """Overwrite the partitions present in ``rows`` (e.g. specific dates), leaving the others unchanged."""
    partition_overwrite_writer(rows, split_by).parquet(path)
    return read_with_matching_schema(rows, path)


def upsert_partitions(
    rows: DataFrame, path: str, keys: Sequence[str], split_by: str
) -> DataFrame:
    """Upsert ``rows`` by ``keys`` within each affected partition, leaving other partitions unchanged."""
    if folders.exists(rows.sparkSession, path):
        partition_values = [
            value for (value,) in rows.select(split_by).distinct().collect()
        ]
        retained_rows = (
            read_with_matching_schema(rows, path)
            .filter(F.col(split_by).isin(partition_values))
            .join(rows, [split_by, *keys], "left_anti")
        )
        rows = rows.unionByName(retained_rows)
    return overwrite_partitions(rows, path, [split_by])


def require_low_cardinality(rows: DataFrame, name: str, most: int) -> None:
    """Raise ``ValueError`` if partition column ``name`` has over ``most`` distinct values, to avoid small files."""
    cardinality = rows.select(name).distinct().count()
    if cardinality > most:
        raise ValueError(
            f"{name} has {cardinality} values, too many for one folder each (limit {most})"
        )


def register(
    rows: DataFrame, name: str, path: str | None = None, split_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite catalog table ``name`` and create the temporary view ``<name>_view`` over it.

    The table is external if ``path`` is given, and managed otherwise.
    """
    writer = partitioned_writer(rows, split_by).format("parquet").mode("overwrite")
    (writer.option("path", path) if path else writer).saveAsTable(name)
    table = rows.sparkSession.table(name).select(*rows.columns)
    table.createOrReplaceTempView(f"{name.rpartition('.')[2]}_view")
    return table


def publish_view(table: DataFrame, name: str, path: str, condition: str) -> DataFrame:
    """Create or replace the permanent view ``name`` over the table at ``path``, filtered by a SQL ``condition``."""
    if table.inputFiles():
        query = f"SELECT * FROM parquet.`{path.replace('`', '``')}` WHERE {condition}"
    else:
        query = f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS `{column}`' for column, dtype in table.dtypes)} LIMIT 0"
    table.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return table.filter(condition)


def compact(
    table: DataFrame, path: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite a stored table to ``path`` in files of about ``target_file_bytes``, without a shuffle."""
    return overwrite(
        table.coalesce(max(1, math.ceil(input_bytes(table) / target_file_bytes))), path
    )


def get_max_value(rows: DataFrame, value: ColumnOrName) -> int | None:
    """Return the maximum of ``value`` (e.g. the last key or a high-water mark), or None if there is none."""
    return rows.agg(F.max(value)).first()[0]


class SnapshotTable:
    """A table with atomic updates: each write creates a new ``version=N`` snapshot directory.

    Readers use the latest fully written version, so a job that fails mid-write leaves the table
    unchanged, and a new version can be derived from the current one. Superseded versions are
    retained until storage lifecycle rules delete them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None

    @property
    def version(self) -> int:
        """The current version number, starting at 1, or 0 if nothing has been written."""
        return max(
            folders.list_completed_partitions(self.spark, self.path, "version"),
            default=0,
        )

    def read(self) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(f"{self.path}/version={self.version}")

    def read_all_versions(self) -> DataFrame:
        """Read the rows of all retained versions."""
        versions = folders.list_completed_partitions(self.spark, self.path, "version")
        return self.spark.read.parquet(
            *(f"{self.path}/version={version}" for version in versions)
        )

    def read_or(self, initial: DataFrame) -> DataFrame:
        """Read the current version, or return ``initial`` if nothing has been written."""
        return self.read() if self.version else initial

    def write(self, rows: DataFrame) -> DataFrame:
        snapshot = overwrite(rows, f"{self.path}/version={self.version + 1}")
        self._schema = rows.schema
        return snapshot
