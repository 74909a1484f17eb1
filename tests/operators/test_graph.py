import random

import pytest

from signalyard.operators.graph import find_roots, find_upstream_edges, shortest_paths
from signalyard.workspace import spill
from tests.support import assert_rows_equal, make_df


def make_forest():
    rng = random.Random(3)
    return {
        "chain": {str(n): str(n - 1) if n else None for n in range(33)},
        "orphans": {"a": "gone", "b": "a", "c": None},
        "loops": {"self": "self", "x": "y", "y": "x", "tail": "x", "root": None},
        "random": {
            str(n): rng.choice([None, "gone", *map(str, range(80))]) for n in range(80)
        },
    }


def walk_to_root(parents, node):
    for depth in range(len(parents)):
        if parents[node] not in parents:
            return node, depth, parents[node] is not None
        node = parents[node]
    return None, None, True


@pytest.mark.parametrize("small_tree", [512, 4], ids=["within_rows", "by_joins"])
def test_find_roots_matches_parent_traversal(spark, small_tree):
    edges = [
        (tree, node, parent)
        for tree, parents in make_forest().items()
        for node, parent in parents.items()
    ]
    result_df = find_roots(
        make_df(spark, "tree string, node string, parent string", edges), small_tree
    )
    assert_rows_equal(
        result_df,
        [
            (tree, node, *walk_to_root(make_forest()[tree], node))
            for tree, node, _ in edges
        ],
    )


def test_deep_chain_converges_in_few_iterations_without_partition_growth(
    spark, monkeypatch
):
    file_counts = []

    def spill_and_count_files(df):
        spilled_df = spill(df)
        file_counts.append(len(spilled_df.inputFiles()))
        return spilled_df

    monkeypatch.setattr("signalyard.operators.graph.spill", spill_and_count_files)
    chain_df = make_df(
        spark,
        "tree string, node int, parent int",
        [("t", n, n - 1 if n else None) for n in range(5000)],
    )
    assert_rows_equal(
        find_roots(chain_df), [("t", n, 0, n, False) for n in range(5000)]
    )
    assert len(file_counts) <= 14 and set(file_counts) == {1}


def hops_by_bfs(edges):
    for source in {source for source, _ in edges}:
        hops, visited, frontier = 0, {source}, {source}
        while (
            frontier := {target for start, target in edges if start in frontier}
            - visited
        ):
            hops, visited = hops + 1, visited | frontier
            yield from ((source, target, hops) for target in frontier)


def test_shortest_paths_match_breadth_first_search(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(20)] + [(20, 15), (3, 3), (0, 1)]
    edges += [(rng.randrange(15, 45), rng.randrange(15, 45)) for _ in range(40)]
    result_df = shortest_paths(
        make_df(spark, "source int, target int", [*edges, (1, None)])
    )
    assert_rows_equal(result_df, list(hops_by_bfs(edges)))


@pytest.mark.parametrize(("steps", "also_kept"), [(8, []), (1, [(1, 7)])])
def test_find_upstream_edges_keeps_all_edges_on_paths_to_targets(
    spark, monkeypatch, steps, also_kept
):
    monkeypatch.setattr("signalyard.operators.graph.BACKWARD_STEPS", steps)
    upstream_edges = [(0, 1), (1, 2), (2, 1), (2, 3)]
    edges_df = make_df(
        spark, "source int, target int", [*upstream_edges, (3, 4), (1, 7), (7, 8)]
    )
    assert_rows_equal(
        find_upstream_edges(edges_df, make_df(spark, "node int", [(3,), (3,)])),
        upstream_edges + also_kept,
    )
