"""NumPy kernels for an inverted file (IVF) vector index: centroid training, query routing and list scanning."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from signalyard.operators.vectors import (
    COSINE_DECIMALS,
    PAIR_ARROW_SCHEMA,
    to_unit_matrix,
)

# Pickle the task functions by value, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KMEANS_ITERATIONS = 8

# Maximum number of similarities held in memory at once.
MAX_MATMUL_CELLS = 2**19

# Maximum floating-point difference in the same cosine between two matrix products.
_ROUNDING_TOLERANCE = 1e-12


def _chunk_slices(num_rows: int, width: int) -> list[slice]:
    chunk_size = max(1, MAX_MATMUL_CELLS // width)
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]


def _chunked_similarities(
    vectors: np.ndarray, others: np.ndarray, width: int = 0
) -> Iterator[tuple[slice, np.ndarray]]:
    return (
        (chunk, vectors[chunk] @ others.T)
        for chunk in _chunk_slices(len(vectors), max(width, len(others)))
    )


def closest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            cosines.argmax(axis=1)
            for _, cosines in _chunked_similarities(vectors, centroids)
        ]
    )


def _order_by_similarity(centroids: np.ndarray) -> np.ndarray:
    """Order centroids so that similar ones are adjacent, by recursive bisection along the first principal axis."""
    if len(centroids) <= 8:
        return centroids
    principal_axis = np.linalg.svd(
        centroids - centroids.mean(axis=0), full_matrices=False
    ).Vh[0]
    return np.concatenate(
        [
            *map(
                _order_by_similarity,
                np.array_split(centroids[np.argsort(centroids @ principal_axis)], 2),
            )
        ]
    )


def fit_centroids(sample: np.ndarray, num_lists: int) -> np.ndarray:
    """Run spherical k-means (Dhillon and Modha, 2001) on shuffled unit vectors, initialized from the first ones."""
    centroids = sample[:num_lists].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = closest_centroid(sample, centroids)
        sums = np.array(
            [
                np.bincount(assignments, component, len(centroids))
                for component in sample.T
            ]
        ).T
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return _order_by_similarity(centroids)


@dataclass(frozen=True)
class InvertedLists:
    """The unit centroids and sizes of the non-empty inverted lists, sorted by list number."""

    numbers: np.ndarray
    centroids: np.ndarray
    sizes: np.ndarray

    def probe_order(self, vectors: pa.Array) -> np.ndarray:
        """Return, for each vector, the indices of all lists from nearest to farthest."""
        return np.argsort(-to_unit_matrix(vectors) @ self.centroids.T, kind="stable")

    def shards(self, shard_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each list's first shard and shard count. Adjacent lists can share a shard; large lists span several."""
        return (np.cumsum(self.sizes) - self.sizes) // shard_rows, -(
            -self.sizes // shard_rows
        )

    def routes(self, vectors: pa.Array, probes: int, shard_rows: int) -> pa.Array:
        """Return the ``shards`` holding each vector's ``probes`` nearest lists, and their minimum cosine as ``reach``."""
        first_shard, shard_counts = self.shards(shard_rows)
        list_index = np.repeat(np.arange(len(first_shard)), shard_counts)
        shard_ids = (
            first_shard[list_index]
            + np.arange(len(list_index))
            - (np.cumsum(shard_counts) - shard_counts)[list_index]
        )
        unique_shards, starts = np.unique(shard_ids, return_index=True)
        route_chunks = []
        for _, cosines in _chunked_similarities(
            to_unit_matrix(vectors), self.centroids, len(list_index)
        ):
            min_cosine = (
                np.partition(cosines, -probes)[:, -probes] - _ROUNDING_TOLERANCE
            )
            query_index, shard_index = np.nonzero(
                np.logical_or.reduceat(
                    (cosines >= min_cosine[:, None])[:, list_index], starts, axis=1
                )
            )
            query_shards = pa.ListArray.from_arrays(
                np.searchsorted(query_index, np.arange(len(min_cosine) + 1)),
                unique_shards[shard_index],
            )
            route_chunks.append(
                pa.StructArray.from_arrays(
                    [query_shards, min_cosine], ["shards", "reach"]
                )
            )
        return pa.concat_arrays(route_chunks)

    def scan(self, queries: pa.Table, entries: pa.Table, count: int) -> pa.Table:
        """Return each query's top ``count`` entries from the lists within its ``reach``, breaking ties by lowest id.

        Each list is scored against its queries in single precision, then rescored exactly only for the queries whose
        top-k it may improve. The top-k is stored as numbers that encode both the rounded cosine and the entry index.
        """
        if not (queries.num_rows and entries.num_rows):
            return PAIR_ARROW_SCHEMA.empty_table()
        entries = entries.sort_by([("id", "descending")])
        query_matrix = to_unit_matrix(queries["vector"])
        entry_matrix = to_unit_matrix(entries["vector"])
        scale = 10.0**COSINE_DECIMALS
        query_matrix_f32 = query_matrix.astype(np.float32)
        error_bound = (query_matrix.shape[1] + 2) * np.finfo(np.float32).eps
        top_k = np.full((len(query_matrix), count), -np.inf)
        thresholds = np.full(len(query_matrix), -np.inf)
        for entry_rows, query_rows in self._meetings(
            query_matrix, np.asarray(queries["reach"]), np.asarray(entries["list_no"])
        ):
            query_rows = query_rows[
                (
                    entry_matrix[entry_rows].astype(np.float32)
                    @ query_matrix_f32[query_rows].T
                ).max(axis=0)
                >= thresholds[query_rows]
            ]
            candidates = (
                np.rint(query_matrix[query_rows] @ entry_matrix[entry_rows].T * scale)
                * len(entry_matrix)
                + entry_rows
            )
            top_k[query_rows] = np.partition(
                np.hstack([top_k[query_rows], candidates]), -count
            )[:, -count:]
            thresholds[query_rows] = (
                top_k[query_rows, 0] / len(entry_matrix) / scale - error_bound
            )
        query_index = np.nonzero(top_k > -np.inf)[0]
        entry_index = top_k[top_k > -np.inf].astype(np.int64) % len(entry_matrix)
        # Recompute row by row so that a pair's cosine is bit-identical whichever task scores it.
        cosines = [
            (query_matrix[query_index[chunk]] * entry_matrix[entry_index[chunk]]).sum(
                axis=1
            )
            for chunk in _chunk_slices(len(query_index), entry_matrix.shape[1])
        ]
        columns = (
            queries["id"].take(query_index),
            entries["id"].take(entry_index),
            np.concatenate([[], *cosines]),
        )
        return pa.table(list(columns), schema=PAIR_ARROW_SCHEMA)

    def _meetings(
        self, query_matrix: np.ndarray, min_cosine: np.ndarray, list_numbers: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each list's entry indices, paired with bounded chunks of the indices of the queries that probe it."""
        sort_order = np.argsort(list_numbers)
        unique_lists, starts = np.unique(list_numbers[sort_order], return_index=True)
        entries_by_list = np.split(sort_order, starts[1:])
        for list_chunk, cosines in _chunked_similarities(
            self.centroids[np.searchsorted(self.numbers, unique_lists)], query_matrix
        ):
            for entry_rows, query_rows in zip(
                entries_by_list[list_chunk], map(np.flatnonzero, cosines >= min_cosine)
            ):
                yield from (
                    (entry_rows, query_rows[chunk])
                    for chunk in _chunk_slices(len(query_rows), len(entry_rows))
                )
