"""Near-duplicate embedding detection by collision counting on sorted projections (Huang et al., 2015).

Unit vectors are projected onto many random directions. In each sorted projection, a vector collides with those
inside a window centred on it. Near duplicates collide in almost every projection, so cosine similarity is computed
only for pairs that reach a minimum collision count, which is calibrated to the target recall.

A window contains a fixed fraction of all vectors, so counting over an entire label would be quadratic. Large labels
are therefore first split into LSH buckets ("cells") of roughly equal size by the sign bits of additional
projections, using as many independent hash tables ("cuts") as the recall requires. Vectors with a common direction
agree on most sign bits, so the number of bits is estimated from the data. A pair is reported only by the first hash
table in which it shares a bucket.

Only the projections, one byte each, are shuffled to the buckets of every table. A full vector is sent only to the
buckets in which it passed the prefilter.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm import linking
from signalyard.llm.rows import alias_columns
from signalyard.llm.tasks import counts_to_offsets, list_array, prepare_workers
from signalyard.operators.joins import skew_join
from signalyard.workspace import Store, scratch_tables, spill

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
WINDOW_DEVIATIONS = 2.5

# Quantization steps per half window. Rounding projections down to these steps loses no collisions.
WINDOW_STEPS = 16

# Number of vector components in one block of a bucket: 16 MB in double precision.
BLOCK_COMPONENTS = 2**21

# More sign bits would require hundreds of hash tables. Buckets still oversized at this limit are compared in tiles.
MAX_SIGNS = 40

# Up to this many pairs, counting collisions by brute force is faster than sorting the projections.
UNSORTED_PAIRS = 4096


@lru_cache(maxsize=8)
def _random_directions(count: int, dimensions: int, *seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((count, dimensions))


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to L2-normalized rows, rescaling first to avoid overflow and underflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass(frozen=True)
class CollisionCountingConfig:
    """Configuration for the near-duplicate search.

    recall: the minimum probability of finding a pair exactly at the threshold. The false-negative budget is
        split evenly between collision counting and bucketing, regardless of label size.
    cell_size: the upper bound on the mean number of vectors per bucket. Larger buckets are compared in tiles.
    """

    threshold: float = 0.98
    recall: float = 0.99999
    projections: int = 32
    cell_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and min(self.projections, self.cell_size) > 0
        ):
            raise ValueError(
                "threshold and recall lie between 0 and 1, and sizes are positive"
            )

    @property
    def half_window(self) -> float:
        return WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)

    @property
    def least_collisions(self) -> int:
        collision_prob = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        return linking.binomial_threshold(
            self.projections, collision_prob, (1 - self.recall) / 2
        )

    @property
    def sign_agreement(self) -> float:
        """The probability that a pair at the threshold has the same sign in a random projection."""
        return 1 - math.acos(self.threshold) / math.pi

    def signs_needed(self, count: Column, agreement: Column) -> Column:
        """Return the number of sign bits needed to bucket ``count`` vectors, given their per-bit ``agreement`` rate."""
        # When unrelated vectors agree almost as often as duplicates, extra bits would only add more hash tables.
        capped_agreement = F.least(agreement, F.lit(max(self.sign_agreement**2, 0.5)))
        return F.least(
            F.greatest(
                F.ceil(F.log(self.cell_size / count) / F.log(capped_agreement)),
                F.lit(0),
            ),
            F.lit(MAX_SIGNS),
        )

    def cuts_needed(self, n_bits: int) -> int:
        """Return the number of hash tables needed for a pair at the threshold to share at least one bucket."""
        miss_prob = 1 - self.sign_agreement**n_bits
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if n_bits else 1

    def cells(self, vectors: pa.Array, n_bits: pa.Array) -> pa.Array:
        """Return each vector's bucket ID in every hash table."""
        shapes = np.array([vectors.value_lengths(), n_bits]).T
        unique_shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
        n_tables = np.array(
            [self.cuts_needed(count) for _, count in unique_shapes.tolist()]
        )
        offsets = counts_to_offsets(n_tables[shape_ids])
        buckets = np.empty(offsets[-1], np.int64)
        for shape_id, (dimensions, count) in enumerate(unique_shapes.tolist()):
            rows = np.flatnonzero(shape_ids == shape_id)
            bits = (
                _normalize_rows(vectors.take(rows))
                @ _random_directions(
                    n_tables[shape_id] * count, dimensions, self.seed, 1
                ).T
                > 0
            )
            codes = bits.reshape(len(rows), n_tables[shape_id], count) @ (
                1 << np.arange(count)
            )
            buckets[offsets[rows, None] + np.arange(n_tables[shape_id])] = codes
        return list_array(n_tables[shape_ids], buckets)

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Project unit vectors and quantize to int8. Clipping only shrinks distances, so it loses no collisions."""
        projected = (
            rows @ _random_directions(self.projections, rows.shape[1], self.seed, 0).T
        )
        return (
            np.floor(projected / self.half_window * WINDOW_STEPS)
            .clip(-128, 127)
            .astype(np.int8)
        )

    def marks(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's sketch: its quantized projections as bytes. Vectors may differ in length."""
        lengths = vectors.value_lengths().to_numpy()
        sketches = np.empty((len(vectors), self.projections), np.int8)
        for length in np.unique(lengths):
            sketches[lengths == length] = self.project(
                _normalize_rows(vectors.filter(lengths == length))
            )
        return pa.array([row.tobytes() for row in sketches], pa.binary())

    def collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Count, for each pair of sketches, the projections in which the target falls inside the query's window."""
        if len(queries) * len(targets) <= UNSORTED_PAIRS:
            return (
                np.abs(queries[:, None].astype(np.int16) - targets) <= WINDOW_STEPS
            ).sum(axis=2)
        counts = np.zeros(
            (len(queries), len(targets)), np.min_scalar_type(self.projections)
        )
        ranks = np.empty(len(targets), np.min_scalar_type(len(targets)))
        for centres, values in zip(
            queries.T.astype(np.int16), targets.T.astype(np.int16)
        ):
            order = np.argsort(values)
            ranks[order] = np.arange(len(targets))
            start = np.searchsorted(
                values[order], centres - WINDOW_STEPS, side="left"
            ).astype(ranks.dtype)
            stop = np.searchsorted(
                values[order], centres + WINDOW_STEPS, side="right"
            ).astype(ranks.dtype)
            counts += ((ranks >= start[:, None]) & (ranks < stop[:, None])).view(
                np.uint8
            )
        return counts

    def screening(
        self, members: pa.StructArray
    ) -> Callable[[slice, slice], np.ndarray]:
        """Return a prefilter that links members whose sketches (``marks``) reach the minimum collision count."""
        sketches = np.frombuffer(
            b"".join(members.field("marks").to_pylist()), np.int8
        ).reshape(-1, self.projections)
        min_collisions = self.least_collisions
        return _link_on_first_collision(
            members,
            lambda rows, columns: self.collisions(sketches[rows], sketches[columns])
            >= min_collisions,
        )

    def verification(
        self, members: pa.StructArray
    ) -> Callable[[slice, slice], np.ndarray]:
        """Return a function that links members whose ``vector`` cosine similarity reaches the threshold."""
        vectors = members.field("vector")
        return _link_on_first_collision(
            members,
            lambda rows, columns: _normalize_rows(vectors[rows])
            @ _normalize_rows(vectors[columns]).T
            >= self.threshold,
        )


def _link_on_first_collision(
    members: pa.StructArray, is_similar: Callable[[slice, slice], np.ndarray]
) -> Callable[[slice, slice], np.ndarray]:
    """Return a function that links similar members, skipping pairs that shared a bucket in an ``earlier`` hash table."""
    earlier = members.field("earlier")

    def get_earlier_buckets(span: slice) -> np.ndarray:
        return (
            earlier[span]
            .flatten()
            .to_numpy()
            .reshape(span.stop - span.start, len(earlier[span.start]))
            .T
        )

    def compute_links(rows: slice, columns: slice) -> np.ndarray:
        matches = (
            np.triu(is_similar(rows, columns), 1)
            if rows == columns
            else is_similar(rows, columns)
        )
        left = np.flatnonzero(matches.any(axis=1))
        right = np.flatnonzero(matches.any(axis=0))
        if not left.size:
            return matches
        is_new = np.ones((len(left), len(right)), bool)
        for left_buckets, right_buckets in zip(
            get_earlier_buckets(rows), get_earlier_buckets(columns)
        ):
            is_new &= left_buckets[left, None] != right_buckets[right]
        matches[np.ix_(left, right)] &= is_new
        return matches

    return compute_links


def _is_valid_vector(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )


def _project_vectors(
    nodes: DataFrame, config: CollisionCountingConfig, store: Store
) -> DataFrame:
    @F.arrow_udf("binary")
    def compute_sketches(vectors: pa.Array) -> pa.Array:
        return config.marks(vectors)

    @F.arrow_udf("array<bigint>")
    def assign_buckets(vectors: pa.Array, n_bits: pa.Array) -> pa.Array:
        return config.cells(vectors, n_bits)

    sketched = store(nodes.withColumn("marks", compute_sketches("vector")))
    negative_rates = [
        f"avg(int(substring(marks, {i + 1}, 1) >= X'80'))"
        for i in range(config.projections)
    ]
    agreement = (
        1
        - F.expr(" + ".join(f"2 * {rate} * (1 - {rate})" for rate in negative_rates))
        / config.projections
    )
    space_stats = sketched.groupBy("space").agg(
        *alias_columns(
            count=F.count("*"), signs=config.signs_needed(F.count("*"), agreement)
        )
    )
    with_stats = skew_join(sketched, store(space_stats), ["space"], frequency="count")
    return with_stats.select(
        "space",
        "node",
        "copies",
        "marks",
        assign_buckets("vector", "signs").alias("cells"),
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    config: CollisionCountingConfig = CollisionCountingConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate vectors and return each row's ID, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label and length are linked if their double-precision cosine similarity reaches the
    threshold. Without a ``label_column``, labels are ignored. ``n_links`` counts the other directly linked rows,
    including exact duplicates. ``component_id`` is the minimum ID in the row's connected component, and ``kept``
    is true if it equals the row's own ID.

    A row has no links if its label is null or its vector is null, empty, all zeros, or contains a null or
    non-finite value. Rows with null or duplicate IDs are still treated as separate rows, and a component whose IDs
    are all null has a null ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    vector = F.col(vector_column)
    label = F.col(label_column) if label_column else F.lit(0)
    space = F.struct(*alias_columns(label=label, dimensions=F.size(vector)))
    digest = F.struct(
        *alias_columns(high=F.xxhash64(label, vector), low=F.xxhash64(vector, label))
    )
    is_valid = label.isNotNull() & _is_valid_vector(vector)
    items = vectors.select(
        *alias_columns(
            id=F.col(id_column),
            digest=F.when(is_valid, digest),
            space=space,
            vector=vector,
        )
    )
    with scratch_tables(spark) as store:
        nodes = store(
            linking.collapse_exact_duplicates(
                items, space=F.first("space"), vector=F.first("vector")
            )
        )
        bucketed = store(_project_vectors(nodes, config, store)).select(
            "*", F.posexplode("cells").alias("cut", "cell")
        )
        members = bucketed.withColumn(
            "earlier", F.slice("cells", 1, F.col("cut"))
        ).drop("cells")
        bucket_keys = ["space", "cut", "cell"]
        memory_fraction = F.least(
            F.col("space.dimensions") / BLOCK_COMPONENTS, F.lit(1.0)
        )
        blocked = linking.with_block_counts(
            members,
            bucket_keys,
            F.greatest(F.lit(1 / config.cell_size), memory_fraction),
        )
        tiles = linking.tiles(blocked, bucket_keys, "marks", "earlier")
        candidates = linking.prefilter_groups(
            tiles, config.screening, nodes.select("node", "vector"), store
        )
        matches = linking.compare_groups(candidates, config.verification)
        clustered = linking.with_clusters(
            items.select("id", "digest"), nodes, matches, store
        )
        result_cols = alias_columns(
            component_id=F.col("class_id"),
            kept=F.col("id").eqNullSafe(F.col("class_id")),
        )
        return spill(
            clustered.select(F.col("id").alias(id_column), "n_links", *result_cols)
        )
