"""Shared helpers for near-duplicate detection: pairwise comparison in bounded groups, and clustering of links.

Exact duplicates are first collapsed into one ``node`` with a count of ``copies``. Matching pairs never leave the
task that finds them. For each node, the task emits only a link count and one other node in the same cluster, so
the output size stays linear even for a large group of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.hashing import mix64
from signalyard.llm.rows import alias_columns, prefiltered_join
from signalyard.llm.tasks import counts_to_offsets, list_array
from signalyard.operators.joins import skew_join
from signalyard.workspace import Store

PAIRS_AT_ONCE = 2**16
BATCHES_PER_CONTRACTION = 50

# Takes the members of a batch of groups and returns a function that computes the match matrix for two slices of them.
Comparator = Callable[[pa.StructArray], Callable[[slice, slice], np.ndarray]]


def binomial_pmf(trials: int, probability: float) -> np.ndarray:
    """Return the probabilities of 0, 1, ... ``trials`` successes."""
    return np.array(
        [
            math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
            for k in range(trials + 1)
        ]
    )


def binomial_threshold(trials: int, probability: float, miss_rate: float) -> int:
    """Return the largest success count that is reached with a probability of at least ``1 - miss_rate``."""
    return int(
        np.searchsorted(
            np.cumsum(binomial_pmf(trials, probability)), miss_rate, side="right"
        )
    )


def collapse_exact_duplicates(items: DataFrame, **kept: Column) -> DataFrame:
    """Return one ``node`` per non-null ``digest``, with its ``copies``, ``least_id`` and the ``kept`` aggregates.

    Node ids are nondeterministic, so the result must be materialized before use.
    """
    grouped = items.filter(F.isnotnull("digest")).groupBy("digest")
    deduped_df = grouped.agg(
        *alias_columns(copies=F.count("*"), least_id=F.min("id"), **kept)
    )
    return deduped_df.withColumn("node", F.monotonically_increasing_id())


def with_block_counts(
    members: DataFrame, group: Sequence[str], share: Column
) -> DataFrame:
    """Drop singleton groups and add the number of ``blocks`` per group. Each member fills ``share`` of a block."""
    sizes = members.groupBy(*group).agg(
        *alias_columns(members=F.count("*"), blocks=F.ceil(F.sum(share)).cast("int"))
    )
    return skew_join(
        members, sizes.filter("members > 1"), group, frequency="members"
    ).drop("members")


def _node_block_id() -> Column:
    return F.pmod(F.xxhash64("node"), "blocks").cast("int")


def with_candidate_blocks(
    members: DataFrame, spokes: DataFrame, store: Store
) -> DataFrame:
    """Add ``facings``: the block ids of all nodes that share a hub with the member (see :func:`find_hubs`)."""
    node_blocks = members.select("node", _node_block_id().alias("own"))
    node_hubs = store(
        spokes.select("node", "hub")
        .repartition("node")
        .distinct()
        .join(node_blocks, "node")
    )
    hub_blocks = store(
        node_hubs.groupBy("hub").agg(
            *alias_columns(spokes=F.count("*"), facings=F.collect_set("own"))
        )
    )
    candidates = skew_join(
        node_hubs, hub_blocks, ["hub"], frequency="spokes"
    ).withColumn("facing", F.explode("facings"))
    return members.join(
        candidates.groupBy("node").agg(F.collect_set("facing").alias("facings")), "node"
    )


def tiles(
    members: DataFrame, group: Sequence[str], *payload: str, facings: str | None = None
) -> DataFrame:
    """Build one bounded ``members`` list per pair of blocks in a group. Each pair is compared in exactly one tile.

    If ``facings`` names a column of candidate blocks, a member is only replicated to the tiles for those blocks,
    so each pair is compared at most once.
    """
    candidate_blocks = (
        F.col(facings) if facings else F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    replicated_df = members.withColumn("own", _node_block_id()).withColumn(
        "facing", F.explode(candidate_blocks)
    )
    member = F.struct(
        F.signum(F.col("own") - F.col("facing")).cast("int").alias("side"),
        "node",
        "copies",
        *payload,
    )
    by_tile = replicated_df.groupBy(
        *group, F.least("own", "facing"), F.greatest("own", "facing")
    )
    return by_tile.agg(F.sort_array(F.collect_list(member)).alias("members")).select(
        "members"
    )


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find, mapping each index to the smallest index in its component."""
    while (unmerged := np.flatnonzero(roots[left] != roots[right])).size:
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _iter_linked_pairs(
    groups: pa.ListArray, comparison: Comparator
) -> Iterator[np.ndarray]:
    """Yield each group's linked pairs in bounded chunks, as two rows of indexes into the flattened members."""
    members = groups.flatten()
    compare = comparison(members)
    sides = members.field("side").to_numpy()
    pending, pending_count = [], 0
    for start, stop in pairwise(
        counts_to_offsets(groups.value_lengths().to_numpy()).tolist()
    ):
        rows = columns = slice(start, stop)
        if sides[start]:
            middle = start + np.count_nonzero(sides[rows] < 0)
            if middle in (start, stop):
                continue
            rows = slice(start, middle)
            columns = slice(middle, stop)
        matrix = compare(rows, columns)
        chunk_rows = max(1, PAIRS_AT_ONCE // matrix.shape[1])
        for chunk_start in range(0, len(matrix), chunk_rows):
            left, right = np.nonzero(matrix[chunk_start : chunk_start + chunk_rows])
            pairs = np.array(
                [left + rows.start + chunk_start, right + columns.start], np.int32
            )
            pending.append(pairs[:, pairs[0] < pairs[1]])
            pending_count += len(left)
            if pending_count > PAIRS_AT_ONCE:
                yield np.hstack(pending)
                pending, pending_count = [], 0
    if pending:
        yield np.hstack(pending)


def compare_groups(groups: DataFrame, comparison: Comparator) -> DataFrame:
    """Return ``(node, links, other)``: the number of copies a node matched in a batch, and a node in its cluster.

    ``members`` must have side, node and copies fields. Members on side 0 are compared with each other. Members on
    side -1 are compared with those on side 1, which must come after them.
    """

    def summarise_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            nodes, index = np.unique(
                members.field("node").to_numpy(), return_inverse=True
            )
            copies = members.field("copies").to_numpy()
            roots = np.arange(len(nodes))
            links = np.zeros(len(nodes), np.int64)
            for left, right in _iter_linked_pairs(batch["members"], comparison):
                np.add.at(links, index[left], copies[right])
                np.add.at(links, index[right], copies[left])
                roots = _union_find(roots, index[left], index[right])
            yield pa.record_batch(
                {"node": nodes, "links": links, "other": nodes[roots]}
            ).filter(pa.array(links > 0))

    return groups.mapInArrow(summarise_links, "node bigint, links bigint, other bigint")


def prefilter_groups(
    groups: DataFrame, prefilter: Comparator, payloads: DataFrame, store: Store
) -> DataFrame:
    """Keep only the group members that ``prefilter`` links, and join each to the ``payloads`` of its node."""

    def filter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            has_match = np.zeros(len(members), bool)
            for pairs in _iter_linked_pairs(batch["members"], prefilter):
                has_match[pairs] = True
            counts = np.diff(
                counts_to_offsets(has_match)[
                    counts_to_offsets(batch["members"].value_lengths().to_numpy())
                ]
            )
            yield pa.record_batch(
                [list_array(counts[counts > 0], members.filter(has_match))],
                batch.schema,
            )

    filtered_df = store(
        groups.mapInArrow(filter_members, groups.schema).withColumn(
            "group", F.monotonically_increasing_id()
        )
    )
    joined_df = prefiltered_join(
        payloads, filtered_df.select("group", F.inline("members")), "node"
    )
    member = F.struct("side", *joined_df.drop("group", "side").columns)
    return (
        joined_df.groupBy("group")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .select("members")
    )


def find_hubs(groups: DataFrame, comparison: Comparator) -> DataFrame:
    """Return ``(node, other, hub)`` for each linked member.

    ``other`` is the first node of the member's connected component within the group, and ``hub`` is a hash of all
    its nodes. Linked members always share a ``hub``, so it identifies candidates without enumerating pairs.
    """

    def assign_hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["members"].flatten().field("node").to_numpy()
            roots = np.arange(len(nodes))
            for left, right in _iter_linked_pairs(batch["members"], comparison):
                roots = _union_find(roots, left, right)
            hashes = np.zeros(len(nodes), np.uint64)
            np.add.at(hashes, roots, mix64(nodes))
            result = pa.record_batch(
                {
                    "node": nodes,
                    "other": nodes[roots],
                    "hub": hashes.view(np.int64)[roots],
                }
            )
            yield result.filter(pa.array(np.bincount(roots)[roots] > 1))

    return groups.mapInArrow(assign_hubs, "node bigint, other bigint, hub bigint")


def _contract_links(links: DataFrame) -> DataFrame:
    """Contract each task-local component to a star around its smallest node, preserving connectivity."""

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_CONTRACTION):
            endpoints = np.array(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            nodes, index = np.unique(endpoints, return_inverse=True)
            roots = nodes[_union_find(np.arange(len(nodes)), *index.reshape(2, -1))]
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
            )

    ordered_endpoints = alias_columns(
        node=F.greatest("node", "other"), other=F.least("node", "other")
    )
    rebalanced_df = (
        links.filter("node != other")
        .select(*ordered_endpoints)
        .hint("rebalance", "node")
    )
    return rebalanced_df.mapInArrow(contract_to_stars, "node bigint, other bigint")


def connected_components(links: DataFrame, store: Store) -> DataFrame:
    """Return ``(node, root)`` for every endpoint of the ``(node, other)`` links; root is the smallest reachable node.

    In each iteration, a node's smallest neighbour becomes its parent, the parent link is shortcut to the
    grandparent, and other links move to the parents of their endpoints (Liu and Tarjan, 2019). Path lengths
    roughly halve per iteration.
    """
    while True:
        links = store(_contract_links(links))
        parents = store(links.groupBy("node").agg(F.min("other").alias("root")))
        joined_df = skew_join(
            skew_join(links, parents, ["node"]),
            parents.toDF("other", "onward"),
            ["other"],
            "left",
        )
        is_parent_link = F.col("other") == F.col("root")
        if joined_df.filter(~is_parent_link | F.isnotnull("onward")).isEmpty():
            return parents.union(
                parents.select(F.col("root").alias("node"), "root").distinct()
            )
        new_node = F.when(is_parent_link, F.col("node")).otherwise(F.col("root"))
        links = joined_df.select(
            *alias_columns(node=new_node, other=F.coalesce("onward", "other"))
        )


def with_clusters(
    items: DataFrame, nodes: DataFrame, findings: DataFrame, store: Store
) -> DataFrame:
    """Add ``n_links`` and the cluster id ``class_id`` to the items, using the output of :func:`compare_groups`.

    ``root`` distinguishes clusters even if ids are null or duplicated. It is null for items without links.
    """
    findings = store(findings)
    node_stats = (
        findings.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(findings, store), "node")
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    nodes_with_roots = nodes.join(node_stats, "node", "left").withColumns(
        {"n_links": n_links, "root": F.coalesce("root", "node")}
    )
    linked_nodes = store(
        nodes_with_roots.filter("n_links > 0").select(
            "digest", "least_id", "n_links", "root"
        )
    )
    cluster_ids = linked_nodes.groupBy("root").agg(F.min("least_id").alias("class_id"))
    clustered_df = skew_join(
        items,
        store(skew_join(linked_nodes.drop("least_id"), cluster_ids, ["root"])),
        ["digest"],
        "left",
    )
    return clustered_df.withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "class_id": F.coalesce("class_id", "id"),
        }
    )
