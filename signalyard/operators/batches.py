"""Partition rows into batches that each stay in one task while they are exploded, joined and re-aggregated.

Exploding a text into one row per word multiplies its size, so the words are not shuffled to join a table that is too
large to broadcast. Instead, each batch looks up its distinct keys, and the results are shuffled to the batch.
A key is therefore looked up at most once per batch, however frequent it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.operators.sizing import task_count

BATCH_COLUMN = "_batch"

# Target stored size of a batch, or about a million words of prose.
BATCH_BYTES = 4 * 2**20


class Batches:
    """Batch partitioner sized from the source tables of ``rows``.

    Joins and aggregations whose keys include ``BATCH_COLUMN`` need no further shuffle.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.count = task_count(rows, BATCH_BYTES)

    def numbered(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Add ``BATCH_COLUMN``, derived from a hash of ``keys``."""
        # A non-nullable batch id stops joins from inferring a not-null filter, which would prevent shuffle reuse.
        return rows.withColumn(
            BATCH_COLUMN,
            F.coalesce(
                F.pmod(F.xxhash64(*keys), F.lit(self.count)).cast("int"), F.lit(0)
            ),
        )

    def dealt(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Assign batch ids with :meth:`numbered` and repartition to one partition per batch."""
        return self.numbered(rows, *keys).repartitionById(self.count, BATCH_COLUMN)

    def shared(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Like :meth:`dealt`, for rows a query reads repeatedly. Rows are packed whole so all reads reuse one shuffle."""
        packed_rows = self.numbered(rows, *keys).select(
            F.array(F.struct(*rows.columns)).alias("_row"), BATCH_COLUMN
        )
        return packed_rows.repartitionById(self.count, BATCH_COLUMN).select(
            F.inline("_row"), BATCH_COLUMN
        )

    def answered(
        self, rows: DataFrame, lookup_results: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Left join batch-partitioned ``rows`` with ``lookup_results`` on ``BATCH_COLUMN`` and ``keys``."""
        return rows.join(
            lookup_results.repartitionById(self.count, BATCH_COLUMN).hint(
                "shuffle_hash"
            ),
            [BATCH_COLUMN, *keys],
            "left",
        )

    def looked_up(
        self, rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Left join batch-partitioned ``rows`` with a ``lookup_table`` of any size."""
        return self.answered(
            rows,
            rows.select(BATCH_COLUMN, *keys).distinct().join(lookup_table, list(keys)),
            keys,
        )
