"""Shared infrastructure for streaming jobs: sources, checkpoints, triggers and output tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from signalyard.functions.columns import is_true
from signalyard.session import configure, overridden
from signalyard.sources import folders, lake
from signalyard.sources.catalog import read_table, stream_table
from signalyard.sources.topics import BROKER_FORMAT, from_kafka_schema, kafka_options
from signalyard.streaming.offset_ranges import OffsetRanges
from signalyard.streaming.tables import BatchLog, DayPartitionedKeyedTable, KeyedTable
from signalyard.workspace import cached, is_single_machine, resolve_output_dir

PROGRESS_POLL_S = 5

# Target records per partition in a batch, enough to justify the fixed overhead of a task.
RECORDS_PER_PARTITION = 10_000

_AQE_SETTING = "spark.sql.adaptive.enabled"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamSettings:
    """Execution settings for a streaming job, separate from its transformation logic.

    records_per_batch: maximum topic records per micro-batch. Records read from a table are first split into
        ``offset_ranges``, which requires copying them. Cannot be enabled or disabled between runs of a job.
    files_per_batch, bytes_per_batch: maximum input read from a table per micro-batch. Only one of the two may be set,
        and a file is never split.
    every: a trigger interval such as ``"1 minute"`` to keep running; by default the job stops when caught up.
    forget_after: a watermark delay such as ``"7 days"``. It bounds the state for deduplication, windows and
        joins, but rows later than the delay are dropped and counted in the ``dropped_rows`` table.
        By default state is retained indefinitely.
    brokers: Kafka bootstrap servers to read topics from instead of the ``topic_records`` table.
    """

    records_per_batch: int | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    every: str | None = None
    forget_after: str | None = None
    brokers: str | None = None

    def __post_init__(self) -> None:
        if self.files_per_batch and self.bytes_per_batch:
            raise ValueError("bound a batch by files or by bytes, not by both")


class StreamJob:
    """A streaming query whose checkpoint and tables share one output directory."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        out_dir: str | None,
        settings: StreamSettings,
    ) -> None:
        self.spark = configure(spark)
        self.data_dir = data_dir
        self.folder = resolve_output_dir(spark, name, out_dir)
        self.settings = settings
        self._ranges: list[OffsetRanges] = []

    def source(self, table: str) -> DataFrame:
        settings = self.settings
        return stream_table(
            self.spark,
            self.data_dir,
            table,
            settings.files_per_batch,
            settings.bytes_per_batch,
        )

    def records(self, *topics: str, start: datetime | None = None) -> DataFrame:
        """Stream records from ``topics`` (all by default), from the earliest offset or from timestamp ``start``.

        As in Kafka, ``start`` resolves to an offset per partition. Older records after that offset are also read.
        """
        if self.settings.brokers:
            options = kafka_options(
                self.settings.brokers, topics, start, self.settings.records_per_batch
            )
            return from_kafka_schema(
                self.spark.readStream.format(BROKER_FORMAT).options(**options).load()
            )
        records = self.source("topic_records")
        if topics:
            records = records.filter(F.col("topic").isin(*topics))
        if start:
            joined_df = records.join(
                self._start_offsets(start), ["topic", "partition_id"], "left"
            )
            records = joined_df.filter(
                ~is_true(F.col("record_offset") < F.col("start_offset"))
            ).drop("start_offset")
        if not self.settings.records_per_batch:
            return records
        path = f"{self.folder}/offset_ranges/{len(self._ranges)}"
        ranges = OffsetRanges(records, path, self.settings.records_per_batch)
        self._ranges.append(ranges)
        return ranges.stream()

    def _start_offsets(self, start: datetime) -> DataFrame:
        """Return each partition's first offset at or after ``start``, or its end offset. Persisted on the first run."""
        path = f"{self.folder}/start_offsets"
        offset = F.col("record_offset")
        start_offset = F.coalesce(
            F.min(F.when(F.col("ts") >= start, offset)), F.max(offset) + 1
        ).alias("start_offset")
        offsets = (
            read_table(self.spark, self.data_dir, "topic_records")
            .groupBy("topic", "partition_id")
            .agg(start_offset)
        )
        return (
            lake.read_with_matching_schema(offsets, path)
            if folders.is_complete(self.spark, path)
            else lake.overwrite(offsets, path)
        )

    def once(
        self, stream: DataFrame, dedup_keys: Sequence[str], time_col: str = "ts"
    ) -> DataFrame:
        """Deduplicate ``stream`` across batches and restarts. The watermark, if configured, is set on ``time_col``."""
        if self.settings.forget_after:
            return stream.withWatermark(
                time_col, self.settings.forget_after
            ).dropDuplicatesWithinWatermark([*dedup_keys])
        return stream.dropDuplicates([*dedup_keys])

    def log(self, name: str, schema: StructType | str) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{name}", schema)

    def keyed(
        self, name: str, schema: StructType | str, keys: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def daily(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        start: str,
        end: str | None = None,
    ) -> DayPartitionedKeyedTable:
        return DayPartitionedKeyedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, start, end or start
        )

    def append_to(
        self, name: str, stream: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``stream`` to a Parquet table using Spark's built-in exactly-once file sink."""
        path = f"{self.folder}/{name}"
        writer = stream.writeStream.format("parquet").option("path", path)
        self._run(writer.partitionBy(*partition_by) if partition_by else writer)
        return lake.read_with_matching_schema(stream, path)

    def upsert_to(
        self, name: str, aggregates: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Write a streaming aggregation to a keyed table, upserting each group whenever it changes."""
        table = self.keyed(name, aggregates.schema, keys)
        self._run(
            aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)
        )
        return table.read()

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        cache: bool = True,
    ) -> None:
        """Run ``handler`` on every micro-batch. Progress is committed only after it returns.

        Disable ``cache`` if the handler reads its batch only once.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables AQE for stateful streams. Restore the setting, since the handler runs batch queries.
            aqe_override = overridden(
                batch_df.sparkSession, _AQE_SETTING, self.spark.conf.get(_AQE_SETTING)
            )
            with aqe_override, cached(batch_df) if cache else nullcontext():
                handler(batch_df, batch_id)

        self._run(stream.writeStream.foreachBatch(process_batch))

    def _state_partitions(self) -> int:
        """Return the number of state partitions to use. A job keeps the count from its first run.

        Every partition, even an empty one, costs a task, a state store commit and a report to the driver per batch.
        A single machine therefore gains nothing from more partitions than cores, nor a bounded batch from more
        partitions than it can fill.
        """
        configured = int(self.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
        cores = self.spark.sparkContext.defaultParallelism
        if is_single_machine(self.spark):
            return min(configured, cores)
        if self.settings.records_per_batch:
            return min(
                configured,
                max(
                    cores,
                    math.ceil(self.settings.records_per_batch / RECORDS_PER_PARTITION),
                ),
            )
        return configured

    def _start(
        self, writer: DataStreamWriter, base_dir: str, exit_stack: ExitStack
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.settings.every}
            if self.settings.every
            else {"availableNow": True}
        )
        with overridden(
            self.spark, _SHUFFLE_PARTITIONS_SETTING, self._state_partitions()
        ):
            query = (
                writer.option("checkpointLocation", f"{base_dir}/checkpoint")
                .trigger(**trigger)
                .start()
            )
        exit_stack.callback(self._count_dropped, query)
        exit_stack.callback(query.stop)
        return query

    def _run(self, writer: DataStreamWriter) -> None:
        with ExitStack() as exit_stack:
            range_queries = [
                self._start(ranges.cutter(), ranges.path, exit_stack)
                for ranges in self._ranges
            ]
            if not self.settings.every:
                for range_query in range_queries:
                    range_query.awaitTermination()
            query = self._start(writer, self.folder, exit_stack)
            while not query.awaitTermination(PROGRESS_POLL_S):
                self._count_dropped(query)
                for range_query in range_queries:
                    if error := range_query.exception():
                        raise error

    def _count_dropped(self, query: StreamingQuery) -> None:
        """Record the number of rows dropped by the watermark for each recent batch that dropped any."""
        if not self.settings.forget_after:
            return
        table = self.log("dropped_rows", "dropped long, watermark timestamp")
        recorded_batch_ids = table.batches()
        for progress in query.recentProgress:
            dropped_count = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if dropped_count and progress.batchId not in recorded_batch_ids:
                values = F.lit(dropped_count).cast("long"), F.lit(
                    progress.eventTime["watermark"]
                ).cast("timestamp")
                table.append(
                    self.spark.range(1).select(*values).toDF(*table.schema.names),
                    progress.batchId,
                )
