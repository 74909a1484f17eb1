"""Exact blockwise top-k search of a corpus for a batch of queries, where each task emits only its local top-k."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.workspace import materialize

# Pickle the task functions by value, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Array elements (terms or vector components) per block, amounting to tens of megabytes.
BLOCK_ELEMENTS = 2_000_000


@dataclass(frozen=True)
class TopKSearch:
    """An exact search for the top ``count`` matches per query, ranked by a score rounded to ``decimals``.

    score_block: scores queries against a block of corpus rows, returning at least that block's top matches.
    array: the numeric array column used to measure the size of both the queries and the corpus.
    ranking: the query and score columns of a match, followed by ascending tie-breaker columns.
    """

    score_block: Callable[[pa.Table, pa.Table], pa.Table]
    schema: str
    array: str
    ranking: Sequence[str]
    count: int
    decimals: int

    def winners(
        self, queries: pa.Table, corpus: Iterable[pa.RecordBatch], block_elements: int
    ) -> list[pa.RecordBatch]:
        """Search one task's rows block by block, keeping a running top-k per query."""
        top_matches = []
        for block in self._blocks(corpus, block_elements):
            top_matches = [
                self._leading(
                    pa.concat_tables([*top_matches, self.score_block(queries, block)])
                )
            ]
        return [batch for table in top_matches for batch in table.to_batches()]

    def _blocks(
        self, batches: Iterable[pa.RecordBatch], block_elements: int
    ) -> Iterator[pa.Table]:
        buffered, num_elements = [], 0
        for batch in batches:
            buffered.append(batch)
            num_elements += len(pc.list_flatten(batch[self.array]))
            if num_elements >= block_elements:
                yield pa.Table.from_batches(buffered)
                buffered, num_elements = [], 0
        if num_elements:
            yield pa.Table.from_batches(buffered)

    def _leading(self, matches: pa.Table) -> pa.Table:
        """Return each query's top matches, plus any that may tie with them after rounding."""
        query_column, score_column, *tie_breakers = self.ranking
        matches = matches.sort_by(
            [
                (query_column, "ascending"),
                (score_column, "descending"),
                *((name, "ascending") for name in tie_breakers),
            ]
        )
        queries = np.asarray(matches[query_column])
        scores = np.asarray(matches[score_column])
        row_index = np.arange(matches.num_rows)
        query_start = np.searchsorted(queries, queries)
        kth_score = scores[np.minimum(query_start + self.count - 1, row_index)]
        is_candidate = (
            scores >= kth_score - (np.abs(kth_score) + 2) * 10.0**-self.decimals
        )
        tie_start = np.maximum.accumulate(
            np.where(np.diff(scores, prepend=np.inf) != 0, row_index, query_start)
        )
        return matches.filter(is_candidate & (row_index - tie_start < self.count))


def _count_required_blocks(
    df: DataFrame, array_column: str, block_elements: int
) -> int:
    return max(
        1,
        math.ceil(
            (df.agg(F.sum(F.size(array_column))).first()[0] or 0) / block_elements
        ),
    )


def _search_in_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    search: TopKSearch,
    num_blocks: int,
    block_elements: int,
) -> DataFrame:
    """Search each pair of query block and corpus shard within one task, which reads the queries first."""
    grid_shape = {
        "block": num_blocks,
        "share": int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    }

    def replicate_to_tiles(
        df: DataFrame, struct_column: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        bucket = F.pmod(
            F.hash(*df.drop(search.array).columns), F.lit(grid_shape[hash_axis])
        )
        replica = F.explode(F.sequence(F.lit(0), F.lit(grid_shape[replica_axis] - 1)))
        return df.select(
            F.struct("*").alias(struct_column),
            bucket.alias(hash_axis),
            replica.alias(replica_axis),
        )

    def unpack_struct(batch: pa.RecordBatch, struct_column: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(batch[struct_column].drop_null())

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batches = []
        for batch in batches:
            query_batches.append(unpack_struct(batch, "query"))
            if batch["query"].null_count:
                corpus_batches = (
                    unpack_struct(remaining, "entry")
                    for remaining in chain([batch], batches)
                )
                yield from search.winners(
                    pa.Table.from_batches(query_batches), corpus_batches, block_elements
                )

    tiles = replicate_to_tiles(queries, "query", "block", "share").unionByName(
        replicate_to_tiles(corpus, "entry", "share", "block"), allowMissingColumns=True
    )
    sorted_tiles = tiles.repartition(*grid_shape).sortWithinPartitions(
        *grid_shape, F.isnull("query")
    )
    return sorted_tiles.groupBy(*grid_shape).applyInArrow(search_tile, search.schema)


def search_in_blocks(
    queries: DataFrame,
    corpus: DataFrame,
    search: TopKSearch,
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Compare every query with every corpus row once and return each task's top matches per query.

    If the queries fit in one block, they are broadcast and the corpus is not shuffled. Otherwise they are split
    into blocks, and the corpus is replicated to each block through a shuffle.
    """
    queries = materialize(queries)
    num_blocks = _count_required_blocks(queries, search.array, block_elements)
    if num_blocks > 1:
        return _search_in_tiles(queries, corpus, search, num_blocks, block_elements)
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(queries.toArrow())
    return corpus.mapInArrow(
        lambda batches: search.winners(
            broadcast_queries.value, batches, block_elements
        ),
        search.schema,
    )
