"""Tables with exactly-once micro-batch writes.

Each batch writes its own ``batch_id=N`` partition and reads only what earlier batches wrote. Writes are
idempotent: when Spark retries an interrupted batch, the retry overwrites that partition with the same rows.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.operators.joins import null_safe_skew_join
from signalyard.operators.ranking import latest_per_key
from signalyard.sources import folders, lake

SNAPSHOT_EVERY = 20

DataFrameFilter = Callable[[DataFrame], DataFrame]


def _empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


class BatchLog:
    """An append-only table partitioned by batch ID."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self) -> list[int]:
        return folders.list_completed_partitions(self.spark, self.path, "batch_id")

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        partition_by: Sequence[str] = (),
        max_records_per_file: int = 0,
    ) -> DataFrame:
        """Write one batch and return the stored rows. A ``max_records_per_file`` of 0 means no limit."""
        writer = lake.partitioned_writer(rows.select(*self.schema.names), partition_by)
        writer.option("maxRecordsPerFile", max_records_per_file).mode(
            "overwrite"
        ).parquet(f"{self.path}/batch_id={batch_id}")
        return self.read([batch_id])

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all completed batches by default."""
        return self.read_with_batch_id(
            self.batches() if batch_ids is None else batch_ids
        ).drop("batch_id")

    def read_with_batch_id(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch_id", "long")
        if not batch_ids:
            return _empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/batch_id={batch_id}" for batch_id in batch_ids)
        ).select(*schema.names)


class DayPartitionedLog:
    """An append-only table partitioned as ``day=D/batch_id=N``, so selected days can be read without listing the rest.

    ``D`` is the epoch day (days since 1970-01-01) of the ``time`` column.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.time = time

    def append(self, rows: DataFrame, batch_id: int) -> None:
        partition_cols = {
            "day": F.unix_date(F.to_date(self.time)),
            "batch_id": F.lit(batch_id),
        }
        lake.partition_overwrite_writer(
            rows.withColumns(partition_cols), list(partition_cols)
        ).parquet(self.path)

    def read(self, days: Sequence[int]) -> DataFrame:
        paths = [
            path
            for day in days
            if folders.exists(self.spark, path := f"{self.path}/day={day}")
        ]
        if not paths:
            return _empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


class KeyedTable:
    """A merge-on-read table with one row per key, supporting inserts, updates and deletes.

    A batch writes only its changes, so write cost does not depend on table size. Every
    ``SNAPSHOT_EVERY``-th batch writes a full snapshot, which bounds the number of partitions a reader must merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ) -> None:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = schema.names
        self.keys = list(keys)
        self.changes = BatchLog(
            spark, path, StructType(list(schema)).add("is_live", "boolean")
        )

    def read(
        self, before: int | None = None, only: DataFrameFilter | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as of the start of batch ``before``.

        ``only`` filters the stored changes before the merge, so excluded rows are never shuffled. It may reference
        the key columns, or any column if the table is updated through :meth:`replace`.
        """
        batch_ids = [
            batch_id
            for batch_id in self.changes.batches()
            if before is None or batch_id < before
        ]
        snapshot_id = max(batch_ids, default=0) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
        ids_to_merge = [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]
        return self._merged(
            self.changes.read_with_batch_id(ids_to_merge), len(ids_to_merge), only
        )

    def _merged(
        self, rows: DataFrame, num_batches: int, only: DataFrameFilter | None
    ) -> DataFrame:
        if only:
            rows = only(rows)
        if num_batches > 1:
            rows = latest_per_key(rows, self.keys, ["batch_id", "is_live"])
        return rows.filter("is_live").select(*self.columns)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert ``rows``, replacing existing rows with the same key."""
        self._commit(self._marked(rows, True), batch_id)

    def merge(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int
    ) -> None:
        """Union ``rows`` with the stored rows that have matching keys, apply ``combine`` and upsert the result."""
        if batch_id:
            keys_df = rows.select(*self.keys).distinct()
            rows = self.read(
                batch_id,
                lambda stored_df: null_safe_skew_join(
                    stored_df, keys_df, self.keys, "left_semi"
                ),
            ).unionByName(rows)
        self.upsert(combine(rows), batch_id)

    def replace(self, stale_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Delete the stored rows in ``stale_df`` and insert ``new_df``. Rows present in both are not rewritten."""
        changes_df = (
            self._marked(stale_df, False)
            .unionByName(self._marked(new_df, True))
            .groupBy(*self.columns)
            .agg(F.bool_or("is_live").alias("is_live"), F.count("*").alias("sides"))
            .filter("sides = 1")
            .drop("sides")
        )
        self._commit(changes_df, batch_id)

    def _marked(self, rows: DataFrame, is_live: bool) -> DataFrame:
        return rows.select(*self.columns, F.lit(is_live).alias("is_live"))

    def _commit(self, changes_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            stored_df = self._marked(self.read(before=batch_id), True)
            combined_df = stored_df.unionByName(
                changes_df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
            )
            changes_df = latest_per_key(
                combined_df, self.keys, ["is_new", "is_live"]
            ).filter("is_live")
        self.changes.append(changes_df, batch_id)


class DayPartitionedKeyedTable(KeyedTable):
    """A keyed table partitioned by day range, so a batch reads and rewrites only the days it affects.

    Each row spans column ``start`` to column ``end`` and is stored under ``days=F_L``, its first and last
    epoch day. Each partition gets its own snapshot once ``SNAPSHOT_EVERY`` batches have changed it.
    Time columns that are not part of the key must be updated through :meth:`replace`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        start: str,
        end: str,
    ) -> None:
        super().__init__(spark, path, schema, keys)
        self.spark = spark
        self.path = path
        self.times = (start, end)

    def read(
        self,
        before: int | None = None,
        only: DataFrameFilter | None = None,
        days: Sequence[int] | None = None,
    ) -> DataFrame:
        """Like :meth:`KeyedTable.read`, but limited to rows overlapping ``days`` (sorted ascending) if given."""
        partitions = folders.glob_relative_paths(self.spark, self.path, "days=*")
        if days is not None:
            bounds = {
                partition: map(int, partition.removeprefix("days=").split("_"))
                for partition in partitions
            }
            partitions = [
                partition
                for partition, (low, high) in bounds.items()
                if bisect_left(days, low) < bisect_right(days, high)
            ]
        return self._read_parts(
            [
                part
                for partition in partitions
                for part in self._live_parts(partition, before)
            ],
            only,
        )

    def _live_parts(
        self, partition: str, before: int | None = None
    ) -> list[tuple[int, str]]:
        """Return ``(batch_id, path)`` pairs for a partition's latest snapshot and all subsequent changes."""
        paths = folders.glob_relative_paths(
            self.spark, self.path, f"{partition}/batch_id=*/is_snapshot=*"
        )
        sorted_parts = sorted(
            (int(re.search(r"batch_id=(\d+)", path)[1]), path) for path in paths
        )
        parts = [
            (batch_id, path)
            for batch_id, path in sorted_parts
            if before is None or batch_id < before
        ]
        return parts[
            max(
                (
                    index
                    for index, (_, path) in enumerate(parts)
                    if path.endswith("=true")
                ),
                default=0,
            ) :
        ]

    def _read_parts(
        self, parts: Sequence[tuple[int, str]], only: DataFrameFilter | None = None
    ) -> DataFrame:
        rows = self.changes.read_with_batch_id([])
        if parts:
            reader = self.spark.read.schema(rows.schema).option("basePath", self.path)
            rows = reader.parquet(*(f"{self.path}/{path}" for _, path in parts)).select(
                *rows.columns
            )
        return self._merged(rows, len({batch_id for batch_id, _ in parts}), only)

    def _write(self, changes_df: DataFrame, batch_id: int, is_snapshot: bool) -> None:
        day_range = F.concat_ws(
            "_", *(F.unix_date(F.to_date(time_col)) for time_col in self.times)
        )
        partition_cols = {
            "days": day_range,
            "batch_id": F.lit(batch_id),
            "is_snapshot": F.lit(is_snapshot),
        }
        lake.partition_overwrite_writer(
            changes_df.withColumns(partition_cols), list(partition_cols)
        ).parquet(self.path)

    def _commit(self, changes_df: DataFrame, batch_id: int) -> None:
        self._write(changes_df, batch_id, is_snapshot=False)
        changed_paths = folders.glob_relative_paths(
            self.spark, self.path, f"days=*/batch_id={batch_id}"
        )
        parts_per_partition = (
            self._live_parts(path.partition("/")[0]) for path in changed_paths
        )
        if parts_to_compact := [
            part
            for parts in parts_per_partition
            if len(parts) >= SNAPSHOT_EVERY
            for part in parts
        ]:
            self._write(
                self._marked(self._read_parts(parts_to_compact), True),
                batch_id,
                is_snapshot=True,
            )
