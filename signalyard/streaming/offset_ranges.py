"""Stream a table in micro-batches with a bounded record count, regardless of input file size.

Spark's file source never splits a file across batches. Each batch of new files is therefore first sorted by
topic, partition and offset, and split into files of consecutive offset ranges. A second file stream reads one
of these files per batch, and its checkpoint tracks which ranges have been processed.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from signalyard.sources import folders
from signalyard.sources.catalog import stream_files
from signalyard.sources.topics import RECORD_ID_COLUMNS
from signalyard.workspace import cached

# Only a task's last range can be undersized, so this many ranges per task keeps nearly all batches full.
RANGES_PER_TASK = 16


class OffsetRanges:
    """Split the ``records`` stream into offset ranges of at most ``size`` records, stored under ``path``."""

    def __init__(self, records: DataFrame, path: str, size: int) -> None:
        self.records = records
        self.path = path
        self.size = size

    def cutter(self) -> DataStreamWriter:
        """Return the writer that produces the range files. It must run before or alongside :meth:`stream`."""
        return self.records.writeStream.foreachBatch(self._cut)

    def stream(self) -> DataFrame:
        path_glob = f"{self.path}/delivery-*"
        return stream_files(
            self.records.sparkSession, path_glob, self.records.schema, files_per_batch=1
        )

    def _cut(self, batch: DataFrame, batch_id: int) -> None:
        target_dir = f"{self.path}/delivery-{batch_id}"
        staging_dir = f"{self.path}/_draft-{uuid.uuid4().hex}"
        with cached(batch):
            num_partitions = math.ceil(batch.count() / (self.size * RANGES_PER_TASK))
            if num_partitions and not folders.exists(batch.sparkSession, target_dir):
                sorted_records = batch.repartitionByRange(
                    num_partitions, *RECORD_ID_COLUMNS
                ).sortWithinPartitions(*RECORD_ID_COLUMNS)
                sorted_records.write.option("maxRecordsPerFile", self.size).parquet(
                    staging_dir
                )
                self._publish(staging_dir, target_dir)

    def _publish(self, staging_dir: str, target_dir: str) -> None:
        """Publish a batch's range files atomically.

        Modification times are set in offset order because the file source reads the oldest file first.
        """
        file_system, pattern = folders.resolve_hadoop_path(
            self.records.sparkSession, f"{staging_dir}/part-*"
        )
        files = [
            (status.getPath(), status.getModificationTime())
            for status in file_system.globStatus(pattern)
        ]
        for new_mtime, (file, _) in enumerate(files, min(mtime for _, mtime in files)):
            file_system.setTimes(file, new_mtime, -1)
        if not file_system.rename(
            pattern.getParent(),
            folders.resolve_hadoop_path(self.records.sparkSession, target_dir)[1],
        ):
            raise OSError(f"could not publish {target_dir}")
