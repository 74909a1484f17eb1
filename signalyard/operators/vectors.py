"""Nearest neighbours by cosine similarity. Spark partitions the vectors into blocks, and NumPy multiplies them.

Vector tables in this module have the columns ``id`` and ``vector``.
"""

from __future__ import annotations

import math
import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.operators.blocks import BLOCK_ELEMENTS, TopKSearch, search_in_blocks
from signalyard.operators.ranking import top_per_group

# Pickle this module's functions by value, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COSINE_DECIMALS = 9
MATMUL_BATCH_ROWS = 256

PAIR_DDL = "id long, neighbour_id long, cosine double"
PAIR_ARROW_SCHEMA = pa.schema(
    {"id": pa.int64(), "neighbour_id": pa.int64(), "cosine": pa.float64()}
)


def filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, dimensions: int
) -> DataFrame:
    """Return the non-zero vectors that have the expected number of dimensions and only finite elements."""
    max_abs = F.greatest(F.array_max(vector_col), -F.array_min(vector_col))
    is_valid = (
        (F.size(vector_col) == dimensions)
        & ~F.exists(vector_col, F.isnull)
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    return df.filter(is_valid).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of valid vectors to a matrix with L2-normalized rows."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rank_neighbours(
    pairs: DataFrame, count: int, decimals: int = COSINE_DECIMALS
) -> DataFrame:
    """Return the top ``count`` pairs per id by rounded cosine, then neighbour id, with their rank in ``place``."""
    return top_per_group(
        pairs, ["id"], [F.round("cosine", decimals).desc(), "neighbour_id"], count
    )


def _top_k_in_block(
    queries: pa.Table, candidates: pa.Table, count: int, decimals: int
) -> pa.Table:
    """Return each query's top ``count`` candidates within one block, breaking ties by lowest id."""
    pairs = [PAIR_ARROW_SCHEMA.empty_table()]
    if queries.num_rows and candidates.num_rows:
        candidates, count = candidates.sort_by("id"), min(count, candidates.num_rows)
        left = to_unit_matrix(queries["vector"])
        right = to_unit_matrix(candidates["vector"])
        query_ids = np.asarray(queries["id"])
        candidate_ids = np.asarray(candidates["id"])
        for start in range(0, len(left), MATMUL_BATCH_ROWS):
            scores = np.rint(
                (left[start : start + MATMUL_BATCH_ROWS] * 10.0**decimals) @ right.T
            )
            sort_keys = np.arange(len(right)) / len(right) - scores
            candidate_idx = np.argpartition(sort_keys, count - 1, axis=1)[
                :, :count
            ].ravel()
            query_idx = start + np.arange(len(candidate_idx)) // count
            # Recompute row by row so that a pair's cosine is bit-identical regardless of its block.
            cosines = (left[query_idx] * right[candidate_idx]).sum(axis=1)
            pairs.append(
                pa.table(
                    [query_ids[query_idx], candidate_ids[candidate_idx], cosines],
                    schema=pairs[0].schema,
                )
            )
    return pa.concat_tables(pairs)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    decimals: int = COSINE_DECIMALS,
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Return the exact top ``count`` candidates for each query, by cosine similarity rounded to ``decimals``."""
    score_block = partial(_top_k_in_block, count=count, decimals=decimals)
    search = TopKSearch(
        score_block,
        PAIR_DDL,
        "vector",
        ["id", "cosine", "neighbour_id"],
        count,
        decimals,
    )
    return rank_neighbours(
        search_in_blocks(queries, candidates, search, block_elements), count, decimals
    )


def _top_k_excluding_self(
    queries: pa.Table, candidates: pa.Table, count: int
) -> pa.Table:
    """Return pairs that include each query's top ``count`` ids other than its own, even with duplicate ids."""
    rows_per_id = np.sort(np.unique(candidates["id"], return_counts=True)[1])[::-1]
    pairs = _top_k_in_block(
        queries, candidates, int(rows_per_id[:count].sum()) + 1, COSINE_DECIMALS
    )
    return pairs.filter(pc.not_equal(pairs["id"], pairs["neighbour_id"]))


def exact_neighbours(
    vectors: DataFrame, count: int, *, block_elements: int = BLOCK_ELEMENTS
) -> DataFrame:
    """Return each vector's exact top ``count`` neighbours, excluding itself, ranked as in :func:`nearest_neighbours`.

    Vectors are hash-partitioned into blocks and each pair of blocks forms one tile, so task memory is bounded but
    the work is quadratic; ``vector_index`` avoids most of it. A duplicate id counts once, with its highest cosine.
    """
    num_elements = vectors.agg(F.sum(F.size("vector"))).first()[0] or 0
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(max(num_elements / block_elements, math.sqrt(2 * cores)))

    def search_tile(tile: pa.Table) -> pa.Table:
        low, high = tile["low"][0], tile["high"][0]
        left, right = (
            tile.filter(pc.equal(tile["block"], block_id)) for block_id in (low, high)
        )
        block_pairs = [(left, right)] if low == high else [(left, right), (right, left)]
        return pa.concat_tables(
            _top_k_excluding_self(queries, candidates, count)
            for queries, candidates in block_pairs
        )

    block_id = F.pmod(F.hash("id"), F.lit(num_blocks))
    other_block_id = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    pairs = (
        vectors.filter(F.col("id").isNotNull())
        .select("id", "vector", block_id.alias("block"), other_block_id.alias("other"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
        .repartition(num_blocks * num_blocks, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(search_tile, PAIR_DDL)
        .repartition("id")
        .groupBy("id", "neighbour_id")
        .agg(F.max("cosine").alias("cosine"))
    )
    return rank_neighbours(pairs, count)
