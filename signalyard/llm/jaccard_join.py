"""Jaccard similarity self-join on word shingles using the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

1. Embed each set as MinHash tokens and collapse exact duplicates.
2. In each run, partition the sets into buckets by a sampled token, and recursively split oversized buckets on further
   tokens. Compare small buckets by brute force on their sketches. Leave a dense bucket intact if its sets are too
   similar for splitting to shrink it. Repeat runs until the target recall is guaranteed for the depth reached.
3. Apply prefix filtering to large candidate groups, since sketches cannot distinguish pages that share a template
   from near duplicates. Only sets that share some of their rarest shingles remain, as every similar pair must.
4. Partition each connected component of candidates into blocks and verify exactly on the full texts. Each text is
   compared once with its own block and once with each of its candidates' blocks, however many runs proposed them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm import linking, shingles
from signalyard.llm.rows import (
    TEXT_KEY_COLUMNS,
    alias_columns,
    packed,
    prefiltered_join,
    build_text_key,
    unpack_columns,
)
from signalyard.llm.tasks import list_array, prepare_workers, chunked_text_udf
from signalyard.operators.joins import bitmap_prefilter, skew_join
from signalyard.workspace import Store, scratch_tables, spill

# Expected child buckets shared per split by a pair at the threshold. Above 1, pairs are likely to survive deep paths.
SURVIVING_CHILDREN = 1.2

# Path length that the initial runs are sized for. More runs are added only if buckets had to be split deeper.
EXPECTED_DEPTH = 6

# Candidate groups with more blocks than this are prefix-filtered on their rarest shingles before verification.
CROWDED_BLOCKS = 4


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the Chosen Path similarity join.

    recall: minimum probability of finding a pair exactly at the threshold. Recall rises quickly above the threshold.
    bucket_size: maximum number of sets in a bucket that is compared by brute force instead of being split.
    block_sets, block_shingles: block size limits, about half of what one task holds during exact verification.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    bucket_size: int = 2048
    block_sets: int = 512
    block_shingles: int = 250_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.2 <= self.threshold <= 1
            and 0 < self.recall < 1
            and min(self.shingle_words, self.bucket_size) > 0
        ):
            raise ValueError(
                "the threshold lies from 0.2 to 1, the recall between 0 and 1, and sizes are positive"
            )

    @property
    def fanout(self) -> float:
        """The mean number of tokens on which an oversized bucket is split."""
        return SURVIVING_CHILDREN / self.threshold

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching tokens between two sketches. Uses 10% of the false negative budget."""
        return linking.binomial_threshold(
            shingles.SKETCH_TOKENS, self.threshold, 0.1 * (1 - self.recall)
        )

    def runs_needed(self, depth: int) -> int:
        """Return the runs needed for a pair at the threshold to share a ``depth``-token path at the target recall."""
        agreement = np.linspace(0, 1, shingles.SKETCH_TOKENS + 1)
        min_children, extra_child_prob = divmod(self.fanout, 1)
        miss_prob = 1 - agreement
        for _ in range(depth - 1):
            all_children_miss_prob = miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * miss_prob
            )
            miss_prob = 1 - agreement + agreement * all_children_miss_prob
        pmf = linking.binomial_pmf(shingles.SKETCH_TOKENS, self.threshold)
        return next(
            num_runs
            for num_runs in count(1)
            if pmf @ miss_prob**num_runs <= 0.9 * (1 - self.recall)
        )


def _extend_paths(members: DataFrame, fanout: float) -> DataFrame:
    """Branch each ``path`` on about ``fanout`` tokens. Positions derive from the path, so all its sets use the same."""
    uniform_draw = F.pmod(F.xxhash64("path"), F.lit(2**20)) / 2**20
    branched_df = members.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), F.floor(uniform_draw + fanout)))
    )
    position = F.pmod(F.xxhash64("path", "branch"), F.lit(shingles.SKETCH_TOKENS)).cast(
        "int"
    )
    token = F.substring(
        "tokens", position * shingles.TOKEN_BYTES + 1, shingles.TOKEN_BYTES
    )
    return branched_df.select(
        "node", "bits", F.xxhash64("path", "branch", token).alias("path")
    )


def _estimate_mean_similarity() -> Column:
    """Build an aggregate that estimates mean pairwise similarity. Signed token bits cancel out unless shared."""
    return (
        F.expr(
            " + ".join(f"pow(2 * avg(getbit(bits, {bit})) - 1, 2)" for bit in range(64))
        )
        / 64
    )


def _split_buckets_recursively(
    sets_df: DataFrame, runs: range, config: ChosenPathConfig, store: Store
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return, per depth, the ``(node, path)`` rows of small buckets and the links that connect each dense bucket."""
    seeds = F.array(*(F.xxhash64(F.lit(config.seed), F.lit(run)) for run in runs))
    members = store(_extend_paths(sets_df.withColumn("path", F.explode(seeds)), 1))
    small_buckets, dense_links = [], []
    while True:
        oversized_df = store(
            members.groupBy("path").count().filter(F.col("count") > config.bucket_size)
        )
        if oversized_df.isEmpty():
            return [*small_buckets, members], dense_links
        small_buckets.append(
            skew_join(members, oversized_df, ["path"], "left_anti", frequency="count")
        )
        oversized_members_df = skew_join(
            members, oversized_df, ["path"], "left_semi", frequency="count"
        )
        bucket_aggs = alias_columns(
            other=F.min("node"),
            is_dense=_estimate_mean_similarity() * config.fanout >= 1,
        )
        flagged_df = skew_join(
            members,
            store(oversized_members_df.groupBy("path").agg(*bucket_aggs)),
            ["path"],
        )
        dense_links.append(
            flagged_df.filter("is_dense").select(
                "node", "other", F.col("path").alias("hub")
            )
        )
        to_split_df = prefiltered_join(
            sets_df.select("node", "tokens"), flagged_df.filter("NOT is_dense"), "node"
        )
        members = store(_extend_paths(to_split_df, config.fanout))


def _brute_force_buckets(
    members: DataFrame, sets_df: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return hubs linking sets with matching sketches in each small bucket. Identical buckets are deduplicated."""
    buckets_df = (
        members.repartition("path")
        .groupBy("path")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    )
    distinct_df = buckets_df.filter(F.size("nodes") > 1).select("nodes").distinct()
    exploded_df = distinct_df.select(
        F.xxhash64("nodes").alias("bucket"), "nodes"
    ).withColumn("node", F.explode("nodes"))
    sketches_df = exploded_df.drop("nodes").join(
        sets_df.select("node", "planes"), "node"
    )
    sorted_members = F.sort_array(
        F.collect_list(F.struct(F.lit(0).alias("side"), "node", "planes"))
    )
    groups_df = (
        sketches_df.repartition("bucket")
        .groupBy("bucket")
        .agg(sorted_members.alias("members"))
    )
    compare_fn = partial(
        shingles.agreeing_sketches, least_agreement=config.least_agreement
    )
    return linking.find_hubs(groups_df, compare_fn)


def _generate_candidate_links(
    sets_df: DataFrame, config: ChosenPathConfig, store: Store
) -> DataFrame:
    """Return ``(node, other, hub)`` links that connect the candidates. Every candidate pair shares a hub."""
    links = []
    completed_runs = 0
    depth = EXPECTED_DEPTH
    while completed_runs < (required_runs := config.runs_needed(depth)):
        small_buckets, dense_links = _split_buckets_recursively(
            sets_df, range(completed_runs, required_runs), config, store
        )
        links += [
            _brute_force_buckets(
                reduce(DataFrame.unionByName, small_buckets), sets_df, config
            ),
            *dense_links,
        ]
        completed_runs = required_runs
        depth = max(depth, len(small_buckets))
    return store(reduce(DataFrame.unionByName, links))


def _prefix_filter_hubs(
    texts_df: DataFrame, config: ChosenPathConfig, store: Store
) -> DataFrame:
    """Return ``(node, hub)`` rows such that every potentially similar pair of texts shares a hub (Xiao et al., 2008).

    With shingles sorted by ascending frequency, a pair that reaches threshold ``t`` shares a shingle within the first
    ``1 - t`` of both sets, and within the first ``(1 - t) / (1 + t)`` of the smaller set.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = shingles.compute_shingle_sets(texts, config.shingle_words)
        return list_array(
            np.array([*map(len, shingle_sets)]),
            np.concatenate(shingle_sets).view(np.int64),
        )

    shingles_df = store(
        texts_df.select(
            "node",
            chunked_text_udf(hash_shingles, "array<bigint>")("text").alias("shingles"),
        )
    )
    exploded_df = shingles_df.select(
        "node", *alias_columns(size=F.size("shingles"), shingle=F.explode("shingles"))
    )
    shared_shingles_df = exploded_df.groupBy("shingle").count().filter("count > 1")
    suffix_length = (
        F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
        )
        + 1
    )
    prefixes_df = store(
        skew_join(exploded_df, shared_shingles_df, ["shingle"], frequency="count")
        .select("node", "shingle", (suffix_length / F.col("size")).alias("rest"))
        .filter(F.col("rest") >= config.threshold)
    )
    hub_aggs = alias_columns(
        hub=F.bit_xor(F.xxhash64("node")), most=F.max("rest"), count=F.count("*")
    )
    hubs_df = prefixes_df.groupBy("shingle").agg(*hub_aggs)
    eligible_hubs_df = hubs_df.filter(
        (F.col("most") >= 2 * config.threshold / (1 + config.threshold))
        & (F.col("count") > 1)
    )
    return skew_join(
        prefixes_df, eligible_hubs_df, ["shingle"], frequency="count"
    ).select("node", "hub")


def _prune_large_groups(
    spokes: DataFrame,
    members: DataFrame,
    texts_df: DataFrame,
    config: ChosenPathConfig,
    store: Store,
) -> DataFrame:
    """Replace candidate hubs with prefix filter hubs for members of groups with more than ``CROWDED_BLOCKS`` blocks."""
    large_groups_df = members.filter(F.col("blocks") > CROWDED_BLOCKS).select(
        "node", *TEXT_KEY_COLUMNS
    )
    if large_groups_df.isEmpty():
        return spokes
    group_texts_df = prefiltered_join(
        texts_df, large_groups_df, *TEXT_KEY_COLUMNS
    ).dropDuplicates(list(TEXT_KEY_COLUMNS))
    return (
        spokes.select("node", "hub")
        .join(large_groups_df, "node", "left_anti")
        .union(_prefix_filter_hubs(group_texts_df, config, store))
    )


def _assign_clusters(
    docs_df: DataFrame,
    config: ChosenPathConfig,
    id_column: str,
    text_column: str,
    store: Store,
) -> DataFrame:
    spark = docs_df.sparkSession
    prepare_workers(spark)
    key_cols = build_text_key(id_column, text_column)
    texts_df = docs_df.select(
        *alias_columns(
            **key_cols, id=F.col(id_column), text=F.make_valid_utf8(text_column)
        )
    )
    sketch_udf = chunked_text_udf(
        partial(shingles.sketches, width=config.shingle_words, seed=config.seed),
        shingles.SKETCH_SCHEMA,
    )
    sketches_df = store(
        texts_df.withColumn("sketch", sketch_udf("text")).select(
            *key_cols, "id", "sketch.*"
        )
    )
    representative = F.min(F.struct(*key_cols, "size", "tokens", "planes", "bits"))
    sets_df = store(
        linking.collapse_exact_duplicates(sketches_df, first=representative)
        .select("*", "first.*")
        .drop("first")
    )

    with scratch_tables(spark) as temp_store:
        spokes = _generate_candidate_links(sets_df, config, temp_store)
        components_df = linking.connected_components(spokes, temp_store)
        members = temp_store(
            sets_df.select("node", "copies", "size", *key_cols).join(
                components_df, "node"
            )
        )
        block_fraction = F.greatest(
            F.lit(1 / config.block_sets),
            F.least(F.col("size") / config.block_shingles, F.lit(1.0)),
        )
        block_counts_df = temp_store(
            linking.with_block_counts(members, ["root"], block_fraction)
        )
        spokes = _prune_large_groups(
            spokes, block_counts_df, texts_df, config, temp_store
        )
        candidates_df = store(
            linking.with_candidate_blocks(block_counts_df, spokes, temp_store)
        )

    candidate_texts_df = prefiltered_join(
        texts_df, candidates_df, *key_cols
    ).dropDuplicates(list(key_cols))
    compare_fn = partial(
        shingles.similar_texts, width=config.shingle_words, threshold=config.threshold
    )
    matches_df = linking.compare_groups(
        linking.tiles(candidate_texts_df, ["root"], "text", facings="facings"),
        compare_fn,
    )
    clustered_df = linking.with_clusters(
        sketches_df.select(*key_cols, "id", "digest"), sets_df, matches_df, store
    )
    return clustered_df.withColumn("kept", F.col("id").eqNullSafe(F.col("class_id")))


def find_near_duplicate_clusters(
    docs_df: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, returning each row's integer id, ``class_id``, ``n_links`` and ``kept``.

    Two rows are linked if the Jaccard similarity of their sets of lower-case word shingles is at least the
    threshold. ``n_links`` counts the other directly linked rows, including exact duplicates. ``class_id`` is
    the minimum id in the row's connected component, and ``kept`` is true if that is the row's own id.

    A text with fewer words than a shingle forms a single shingle. Null texts and texts without words have no links.
    Rows with null or duplicate ids are treated as separate rows; a cluster whose ids are all null has a null
    ``class_id``. Other columns are ignored, long texts are compared in full, and empty input yields an empty result.

    Cost is linear for a chain of revisions and for pages that share only a template. It is quadratic for
    distinct texts that are all similar even in their rarest shingles, but that work is distributed across
    tasks of bounded size.
    """
    with scratch_tables(docs_df.sparkSession) as store:
        clustered_df = _assign_clusters(docs_df, config, id_column, text_column, store)
        return spill(
            clustered_df.select(
                F.col("id").alias(id_column), "class_id", "n_links", "kept"
            )
        )


def drop_near_duplicates(
    docs_df: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each cluster from :func:`find_near_duplicate_clusters`, with all its columns.

    If rows are repeated or tie on id, only one is kept. Rows with no duplicate candidates are not shuffled.
    """
    with scratch_tables(docs_df.sparkSession) as store:
        clustered_df = store(
            _assign_clusters(docs_df, config, id_column, text_column, store).select(
                *TEXT_KEY_COLUMNS, "root", "kept"
            )
        )
        needs_dedup = ((F.count("*") > 1) | (F.count("root") > 0)).alias("has_rival")
        candidate_keys_df = spill(
            clustered_df.groupBy(*TEXT_KEY_COLUMNS)
            .agg(needs_dedup)
            .filter("has_rival")
            .select(*TEXT_KEY_COLUMNS)
        )
        key = F.struct(*TEXT_KEY_COLUMNS)
        by_cluster = (
            clustered_df.filter("kept")
            .join(candidate_keys_df, list(TEXT_KEY_COLUMNS))
            .groupBy("root", F.when(F.isnull("root"), key))
        )
        retained_keys_df = spill(
            by_cluster.agg(F.min(key).alias("key")).select("key.*")
        )
    keyed_df = packed(docs_df, **build_text_key(id_column, text_column))
    dropped_keys_df = candidate_keys_df.join(
        retained_keys_df, list(TEXT_KEY_COLUMNS), "left_anti"
    )
    deduped_df = (
        bitmap_prefilter(keyed_df, candidate_keys_df, *TEXT_KEY_COLUMNS)
        .join(dropped_keys_df, list(TEXT_KEY_COLUMNS), "left_anti")
        .dropDuplicates([*TEXT_KEY_COLUMNS])
    )
    return unpack_columns(
        bitmap_prefilter(
            keyed_df, candidate_keys_df, *TEXT_KEY_COLUMNS, how="left_anti"
        ).unionByName(deduped_df)
    )
