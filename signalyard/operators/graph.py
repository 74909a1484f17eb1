"""Traverse hierarchies and dependency graphs of any depth in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.joins import skew_join
from signalyard.operators.parsing import with_pushdown_barrier
from signalyard.workspace import materialize, spill

SMALL_TREE_NODES = 512
BACKWARD_STEPS = 8


def _materialize_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` with partitions rebalanced to its size, and count the rows matching ``condition``."""
    materialized = spill(df.hint("rebalance"))
    return materialized, materialized.filter(condition).count()


def _find_roots_in_row(nodes: DataFrame) -> DataFrame:
    """Resolve each tree within a single row, by pointer doubling over an array of its nodes."""
    trees = nodes.groupBy("tree").agg(
        F.collect_list(F.struct("node", "parent")).alias("links")
    )
    trees = with_pushdown_barrier(trees, names=F.col("links.node"))

    def init_pointer(edge: Column, node_index: Column) -> Column:
        parent_index = F.array_position("names", edge["parent"]).cast("int") - 1
        ancestor_index = F.when(parent_index >= 0, parent_index)
        return F.struct(
            F.coalesce(ancestor_index, node_index).alias("up"),
            ancestor_index.isNotNull().cast("int").alias("depth"),
        )

    def double_pointers(pointers: Column, _: Column) -> Column:
        def advance(pointer: Column) -> Column:
            next_pointer = pointers[pointer["up"]]
            return F.struct(
                next_pointer["up"].alias("up"),
                (pointer["depth"] + next_pointer["depth"]).alias("depth"),
            )

        return F.transform(pointers, advance)

    iterations = F.sequence(F.lit(0), F.floor(F.log2(F.size("links"))))
    resolved = with_pushdown_barrier(
        trees,
        hops=F.aggregate(
            iterations, F.transform("links", init_pointer), double_pointers
        ),
    )

    def build_result(node: Column, pointer: Column) -> Column:
        reached_root = F.col("hops")[pointer["up"]]["depth"] == 0
        root = F.when(reached_root, F.col("links")[pointer["up"]])
        return F.struct(
            node.alias("node"),
            root["node"].alias("root"),
            F.when(reached_root, pointer["depth"]).alias("depth"),
            (~reached_root | root["parent"].isNotNull()).alias("broken"),
        )

    return resolved.select("tree", F.inline(F.zip_with("names", "hops", build_result)))


def _find_roots_by_joins(nodes: DataFrame) -> DataFrame:
    """Resolve trees of any size by pointer doubling. Each iteration advances and materializes only unresolved nodes."""
    parent_lookup = nodes.select(
        "tree", F.col("node").alias("parent"), F.lit(True).alias("has_parent")
    )
    is_root = F.isnull("has_parent")
    pointers = skew_join(nodes, parent_lookup, ["tree", "parent"], "left").select(
        "tree",
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("up"),
        (~is_root).cast("bigint").alias("depth"),
        F.when(is_root, F.isnotnull("parent")).alias("broken"),
    )
    is_unresolved = F.isnull("broken")
    pointers, unresolved_count = _materialize_and_count(pointers, is_unresolved)
    resolved, previous_count = pointers.limit(0), None
    # If an iteration resolves nothing, all remaining nodes lead into a cycle.
    while unresolved_count not in (0, previous_count):
        ancestors = resolved.unionByName(pointers).select(
            "tree",
            F.struct("up", "depth", "broken").alias("onward"),
            F.col("node").alias("up"),
        )
        advanced = skew_join(
            pointers.filter(is_unresolved), ancestors, ["tree", "up"]
        ).select(
            "tree",
            "node",
            "onward.up",
            (F.col("depth") + F.col("onward.depth")).alias("depth"),
            "onward.broken",
        )
        resolved = resolved.unionByName(pointers.filter(~is_unresolved))
        previous_count = unresolved_count
        pointers, unresolved_count = _materialize_and_count(advanced, is_unresolved)
    return resolved.unionByName(pointers).select(
        "tree",
        "node",
        F.when(~is_unresolved, F.col("up")).alias("root"),
        F.when(~is_unresolved, F.col("depth").cast("int")).alias("depth"),
        F.coalesce("broken", F.lit(True)).alias("broken"),
    )


def find_roots(nodes: DataFrame, small_tree_nodes: int = SMALL_TREE_NODES) -> DataFrame:
    """Find each node's ``root`` and ``depth``, given one ``(tree, node, parent)`` row per node.

    A node whose parent is not in its tree is a root, and ``broken`` flags a dangling parent reference. Nodes
    on or below a cycle are broken and have no root. Trees of up to ``small_tree_nodes`` nodes, which is
    nearly all of them, take one shuffle; only larger ones need iterative joins.
    """
    nodes = materialize(nodes.select("tree", "node", "parent"))
    large_trees = materialize(
        nodes.groupBy("tree")
        .count()
        .filter(F.col("count") > small_tree_nodes)
        .select("tree")
    )
    if large_trees.isEmpty():
        return _find_roots_in_row(nodes)
    small_df, large_df = (
        skew_join(nodes, large_trees, ["tree"], how)
        for how in ("left_anti", "left_semi")
    )
    return _find_roots_in_row(small_df).unionByName(_find_roots_by_joins(large_df))


def find_upstream_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the ``(source, target)`` edges on a path to any of ``targets``, using reverse breadth-first search.

    If the search has not finished after ``BACKWARD_STEPS``, it is abandoned and only edges into dead ends are dropped.
    """
    targets = targets.toDF("target").distinct()
    visited, frontier_size = _materialize_and_count(
        targets.withColumn("steps", F.lit(0)), F.lit(True)
    )
    for step in range(1, BACKWARD_STEPS + 1):
        if frontier_size:
            incoming_edges = skew_join(
                edges,
                visited.filter(F.col("steps") == step - 1),
                ["target"],
                "left_semi",
            )
            by_node = visited.union(
                incoming_edges.select("source", F.lit(step))
            ).groupBy("target")
            visited, frontier_size = _materialize_and_count(
                by_node.agg(F.min("steps").alias("steps")), F.col("steps") == step
            )
    retained_nodes = (
        targets.union(edges.select("source")).distinct() if frontier_size else visited
    )
    return skew_join(edges, retained_nodes, ["target"], "left_semi").select(
        *edges.columns
    )


def shortest_paths(edges: DataFrame, precedence: Column | None = None) -> DataFrame:
    """Return ``(source, target, hops)`` for every pair connected by ``(source, target)`` edges, excluding self-pairs.

    If ``precedence`` is given, ``route`` lists its value for each edge of the shortest path. Ties between shortest
    paths go to the edge that sorts first by ``precedence`` where they diverge.

    A shortest path longer than ``max_hops`` starts with one of exactly ``max_hops`` hops, so joining only
    those to the known paths doubles ``max_hops`` in each iteration.
    """

    def keep_shortest(paths: DataFrame) -> DataFrame:
        pairs = paths.filter(F.col("source") != F.col("target")).groupBy(
            "source", "target"
        )
        if precedence is None:
            return pairs.agg(F.min("hops").alias("hops"))
        return pairs.agg(F.min(F.struct("hops", "route")).alias("best")).select(
            "source", "target", "best.*"
        )

    direct_paths = edges.withColumn("hops", F.lit(1))
    max_hops = 1
    if precedence is not None:
        direct_paths = direct_paths.withColumn("route", F.array(precedence))
    paths, frontier_size = _materialize_and_count(
        keep_shortest(direct_paths), F.col("hops") == max_hops
    )
    while frontier_size:
        prefixes = (
            paths.filter(F.col("hops") == max_hops)
            .drop("hops")
            .withColumnsRenamed({"target": "via", "route": "head"})
        )
        suffixes = paths.withColumnRenamed("source", "via").withColumn(
            "hops", F.col("hops") + max_hops
        )
        extended_paths = skew_join(prefixes, suffixes, ["via"])
        if precedence is not None:
            extended_paths = extended_paths.withColumn(
                "route", F.concat("head", "route")
            )
        max_hops *= 2
        merged = keep_shortest(paths.unionByName(extended_paths.select(*paths.columns)))
        paths, frontier_size = _materialize_and_count(merged, F.col("hops") == max_hops)
    return paths
