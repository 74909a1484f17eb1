"""A persisted inverted-file (IVF) index for approximate cosine similarity search (Sivic and Zisserman, 2003).

Centroids are fitted on a bounded sample, and each vector is assigned to the list of its nearest centroid. A query
probes only the lists of its nearest centroids. The required probe count depends on the data, so it is calibrated:
an exact search for a sample of the indexed vectors gives the ground truth for the recall at each probe count.

Identical vectors are deduplicated into one entry, so they are never compared with each other. Lists are packed into
shards of bounded size, a query is sent once to each shard that it probes, and hot shards are replicated across tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.numbers import hash_fraction
from signalyard.operators.blocks import BLOCK_ELEMENTS
from signalyard.operators.inverted_lists import (
    InvertedLists,
    closest_centroid,
    fit_centroids,
)
from signalyard.operators.joins import skew_join
from signalyard.operators.ranking import top_per_group
from signalyard.operators.vectors import (
    PAIR_DDL,
    rank_neighbours,
    nearest_neighbours,
    to_unit_matrix,
)
from signalyard.sources import lake
from signalyard.workspace import scratch_tables, spill

SAMPLE_SIZE = 100_000

# The list count scales with the square root of the entry count, capped so that each list has enough training vectors.
LISTS_PER_SQRT_ENTRIES = 8
SAMPLE_PER_LIST = 16

# Maximum number of exact queries used to measure recall.
TRIAL_QUERIES = 500

# Maximum tasks per core. Beyond this, each task processes several tiles sequentially.
TASKS_PER_CORE = 16


def _sample_entries(
    entries: DataFrame, num_entries: int, count: int, seed: int
) -> DataFrame:
    """Return a deterministic sample of about ``count`` entries, and never more, in pseudorandom order."""
    sample_key = hash_fraction(seed, "vector")
    return (
        entries.filter(sample_key < (count + 4 * math.sqrt(count)) / num_entries)
        .orderBy(sample_key)
        .limit(count)
    )


@dataclass(frozen=True)
class RecallCurve:
    """Recall and scan cost by probe count, measured on sample queries.

    needed: the number of probes required to find each true neighbour, in ascending order.
    compared: the mean fraction of all entries that a query scans with 1, 2, ... probes.
    """

    needed: np.ndarray
    compared: np.ndarray

    def probes_for(self, recall: float) -> int:
        """Return the fewest probes that reach ``recall`` plus two standard errors, or all lists if inconclusive."""
        if not 0 < recall <= 1:
            raise ValueError("a recall is above 0 and at most 1")
        min_hits = math.ceil(
            recall * len(self.needed)
            + 2 * math.sqrt(recall * (1 - recall) * len(self.needed))
        )
        return (
            int(self.needed[min_hits - 1])
            if min_hits < len(self.needed)
            else len(self.compared)
        )

    def share_compared(self, probes: int) -> float:
        return float(self.compared[probes - 1]) if probes else 0.0


class VectorIndex:
    """An index stored as the tables ``entries``, ``copies`` and ``lists``. Vector tables have ``id`` and ``vector``."""

    def __init__(self, spark: SparkSession, index_dir: str) -> None:
        self.spark = spark
        self.entries, self.copies = (
            spark.read.parquet(f"{index_dir}/{name}") for name in ("entries", "copies")
        )
        # There are fewer lists than sampled vectors, which bounds the data collected here and later broadcast.
        lists_table = (
            spark.read.parquet(f"{index_dir}/lists").toArrow().sort_by("list_no")
        )
        centroids = (
            to_unit_matrix(lists_table["centroid"])
            if lists_table.num_rows
            else np.empty((0, 1))
        )
        self.lists = InvertedLists(
            np.asarray(lists_table["list_no"]),
            centroids,
            np.asarray(lists_table["size"]),
        )

    @classmethod
    def build(
        cls, vectors: DataFrame, index_dir: str, sample_size: int = SAMPLE_SIZE
    ) -> VectorIndex:
        """Index all ``vectors``, fitting centroids on at most ``sample_size``. Each id must map to one vector."""
        spark = vectors.sparkSession
        digest = F.struct(
            *(
                F.xxhash64(F.lit(seed), "vector").alias(f"part_{seed}")
                for seed in range(2)
            )
        )
        hashed = vectors.filter(F.isnotnull("id")).select(
            "id", "vector", digest.alias("digest")
        )
        with scratch_tables(spark) as materialize:
            deduped = materialize(top_per_group(hashed, ["digest"], ["id"], 1))
            id_map = skew_join(
                hashed.drop("vector"),
                deduped.select("digest", F.col("id").alias("entry")),
                ["digest"],
            )
            lake.overwrite(
                id_map.filter("id != entry").select("id", "entry").distinct(),
                f"{index_dir}/copies",
            )

            centroids = np.empty((0, 1))
            if num_entries := deduped.count():
                sample = _sample_entries(
                    deduped.select("vector"), num_entries, sample_size, seed=2
                ).toArrow()["vector"]
                num_lists = math.ceil(
                    min(
                        LISTS_PER_SQRT_ENTRIES * math.sqrt(num_entries),
                        len(sample) / SAMPLE_PER_LIST,
                    )
                )
                centroids = fit_centroids(
                    to_unit_matrix(sample).astype(np.float32), num_lists
                )
            centroids_bc = spark.sparkContext.broadcast(centroids)

            @F.arrow_udf("int")
            def assign_list(vectors: pa.Array) -> pa.Array:
                return pa.array(
                    closest_centroid(to_unit_matrix(vectors), centroids_bc.value),
                    pa.int32(),
                )

            # Sorting the files lets a search that probes few shards skip most Parquet pages.
            assigned = deduped.select(
                assign_list("vector").alias("list_no"), "id", "vector"
            ).sortWithinPartitions("list_no")
            sizes = (
                lake.overwrite(assigned, f"{index_dir}/entries")
                .groupBy("list_no")
                .agg(F.count("*").alias("size"))
            )
        lists = sizes.toArrow()
        list_centroids = pa.array(
            centroids[np.asarray(lists["list_no"])].tolist(), pa.list_(pa.float64())
        )
        lake.overwrite(
            spark.createDataFrame(
                lists.append_column("centroid", list_centroids)
            ).coalesce(1),
            f"{index_dir}/lists",
        )
        return cls(spark, index_dir)

    def recall_curve(self, count: int) -> RecallCurve:
        """Measure recall against the exact ``count`` neighbours of 10% of the entries, capped at ``TRIAL_QUERIES``."""
        num_entries = int(self.lists.sizes.sum())
        if not num_entries:
            return RecallCurve(np.empty(0), np.empty(0))
        queries = (
            _sample_entries(
                self.entries,
                num_entries,
                min(TRIAL_QUERIES, math.ceil(num_entries / 10)),
                seed=3,
            )
            .toArrow()
            .sort_by("id")
        )
        ground_truth = nearest_neighbours(
            self.spark.createDataFrame(queries), self.entries, count + 1
        ).filter("id != neighbour_id")
        assignments = self.entries.select(F.col("id").alias("neighbour_id"), "list_no")
        matches = (
            assignments.join(F.broadcast(ground_truth), "neighbour_id")
            .select("id", "list_no")
            .toArrow()
        )
        probe_order = self.lists.probe_order(queries["vector"])
        query_idx = np.searchsorted(queries["id"], matches["id"])
        list_idx = np.searchsorted(self.lists.numbers, matches["list_no"])
        required_probes = np.sort(np.argsort(probe_order)[query_idx, list_idx] + 1)
        return RecallCurve(
            required_probes,
            self.lists.sizes[probe_order].mean(axis=0).cumsum() / num_entries,
        )

    def _scan(
        self, queries: DataFrame, count: int, probes: int, block_elements: int
    ) -> DataFrame:
        """Return each query's top ``count`` entries from each shard that it probes."""
        lists_bc = self.spark.sparkContext.broadcast(vars(self.lists))
        dimensions = self.lists.centroids.shape[1]
        shard_rows = max(1, block_elements // dimensions)

        @F.arrow_udf("shards array<long>, reach double")
        def route(vectors: pa.Array) -> pa.Array:
            return InvertedLists(**lists_bc.value).routes(vectors, probes, shard_rows)

        def scan_tile(queries: pa.Table, entries: pa.Table) -> pa.Table:
            return InvertedLists(**lists_bc.value).scan(queries, entries, count)

        routed = spill(queries.select("id", "vector", route("vector").alias("route")))
        shard_queries = routed.select(
            "id", "vector", "route.reach", F.explode("route.shards").alias("shard")
        )
        (first_shard, shard_counts), cores = (
            self.lists.shards(shard_rows),
            self.spark.sparkContext.defaultParallelism,
        )
        salt_counts = spill(
            shard_queries.groupBy("shard").agg(
                F.ceil(F.count("*") / shard_rows).alias("shares")
            )
        )
        num_tiles, min_shard, max_shard = (
            salt_counts.agg(F.sum("shares"), F.min("shard"), F.max("shard"))
            .fillna(0)
            .first()
        )
        num_tasks = min(2 * num_tiles + 1, TASKS_PER_CORE * cores)

        layout = self.spark.createDataFrame(
            pa.table(
                {
                    "list_no": self.lists.numbers,
                    "first": first_shard,
                    "pieces": shard_counts,
                }
            )
        )
        shard = F.col("first") + F.pmod(F.xxhash64("id"), "pieces")
        lists_in_range = self.lists.numbers[
            (first_shard + shard_counts > min_shard) & (first_shard <= max_shard)
        ].tolist()
        candidates = self.entries.filter(
            F.col("list_no").between(lists_in_range[0], lists_in_range[-1])
        )
        shard_entries = candidates.join(F.broadcast(layout), "list_no").select(
            *self.entries.columns, shard.alias("shard")
        )
        query_salt = F.pmod(F.hash("id"), "shares")
        all_salts = F.expr("explode(sequence(0L, shares - 1))")

        def group_by_tile(df: DataFrame, salt: Column) -> GroupedData:
            salted = (
                skew_join(df, salt_counts, ["shard"])
                .withColumn("share", salt)
                .drop("shares")
            )
            # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
            return salted.repartition(num_tasks, "shard", "share").groupBy(
                "shard", "share"
            )

        return (
            group_by_tile(shard_queries, query_salt)
            .cogroup(group_by_tile(shard_entries, all_salts))
            .applyInArrow(scan_tile, PAIR_DDL)
        )

    def probed(self, probes: int, count: int) -> int:
        """Return the effective probe count: at least ``count``, since no list is empty, capped at the list count."""
        return min(max(probes, count), len(self.lists.sizes))

    def search(
        self,
        queries: DataFrame,
        count: int,
        probes: int,
        block_elements: int = BLOCK_ELEMENTS,
    ) -> DataFrame:
        """Return the ``count`` most similar vectors from each query's nearest ``probes`` lists.

        Results are ranked as in :func:`nearest_neighbours`. Fewer are returned only if the index has too few vectors.
        """
        probes = self.probed(probes, count)
        if not probes:
            return rank_neighbours(self.spark.createDataFrame([], PAIR_DDL), count)
        top_entries = rank_neighbours(
            self._scan(queries, count, probes, block_elements), count
        )
        # Ties are broken by lowest id, so only the first ``count`` duplicates of an entry can be neighbours.
        top_duplicates = top_per_group(self.copies, ["entry"], ["id"], count)
        duplicate_ids = top_duplicates.groupBy(
            F.col("entry").alias("neighbour_id")
        ).agg(F.collect_list("id").alias("further"))
        expanded_id = F.explode(
            F.array_prepend(F.coalesce("further", F.array()), F.col("neighbour_id"))
        )
        pairs = skew_join(top_entries, duplicate_ids, ["neighbour_id"], "left")
        return rank_neighbours(
            pairs.select("id", expanded_id.alias("neighbour_id"), "cosine"), count
        )

    def neighbours(
        self, count: int, probes: int, block_elements: int = BLOCK_ELEMENTS
    ) -> DataFrame:
        """Run :meth:`search` for every indexed vector, excluding self-matches. Duplicates share a single query."""
        matches = self.search(
            self.entries, count + 1, probes, block_elements
        ).withColumnRenamed("id", "entry")
        id_map = self.entries.select("id", F.col("id").alias("entry")).unionByName(
            self.copies
        )
        pairs = skew_join(id_map, matches, ["entry"]).filter("id != neighbour_id")
        return rank_neighbours(pairs.select("id", "neighbour_id", "cosine"), count)
