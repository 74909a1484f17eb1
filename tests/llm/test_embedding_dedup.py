import math

import numpy as np
import pytest

from signalyard.llm import linking
from signalyard.llm.embedding_dedup import (
    CollisionCountingConfig,
    _random_directions,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import components_by_brute_force
from tests.support import assert_rows_equal, make_df, rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_collision_filter_meets_recall_at_threshold_and_rejects_unrelated_pairs():
    rng = np.random.default_rng(1)
    config = CollisionCountingConfig(recall=0.9)
    first = unit(rng.normal(size=(1000, 64)))
    orthogonal = rng.normal(size=(1000, 64))
    orthogonal = unit(
        orthogonal - first * (orthogonal * first).sum(axis=1, keepdims=True)
    )
    second = 0.98 * first + math.sqrt(1 - 0.98**2) * orthogonal
    is_candidate = (
        config.collisions(config.project(first), config.project(second))
        >= config.least_collisions
    )
    assert (
        0.95 <= is_candidate.diagonal().mean() < 1
        and is_candidate.sum() == is_candidate.trace()
    )


@pytest.mark.parametrize("threshold", [0.5, 0.98, 0.9999])
def test_quantizing_projections_to_bytes_preserves_collisions(threshold):
    matrix = unit(np.random.default_rng(3).normal(size=(300, 3)))
    config = CollisionCountingConfig(threshold)
    projections = matrix @ _random_directions(config.projections, 3, config.seed, 0).T
    exact_collisions = (
        np.abs(projections[:, None] - projections) <= config.half_window
    ).sum(axis=2)
    assert (
        config.collisions(config.project(matrix), config.project(matrix))
        >= exact_collisions
    ).all()


@pytest.mark.parametrize(
    "cell_size", [1024, 32], ids=["whole_labels", "cells_and_tiles"]
)
def test_components_and_link_counts_match_brute_force(spark, cell_size):
    rng = np.random.default_rng(2)
    centroids = np.repeat(rng.normal(size=(101, 32)), [150] + [3] * 100, axis=0)
    matrix = (centroids + rng.normal(0, 0.14, centroids.shape))[
        rng.integers(450, size=500)
    ]
    labels = rng.choice([0, 0, 0, 1], 500).tolist()
    cosines = unit(matrix) @ unit(matrix).T
    expected = components_by_brute_force(
        range(500), lambda a, b: labels[a] == labels[b] and cosines[a, b] >= 0.98
    )
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, zip(range(500), matrix.tolist(), labels)
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, CollisionCountingConfig(cell_size=cell_size)
    )
    assert_rows_equal(
        result_df,
        [
            (vec_id, n_links, component_id, vec_id == component_id)
            for vec_id, component_id, n_links in expected
        ],
    )


def test_invalid_vectors_are_not_linked_even_to_exact_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    duplicates = [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [1e300, 1e298], 1),
        (None, [1e-300, 0.0], 1),
    ]
    expected = [(n, 0, n, True) for n, *_ in singletons] + [
        (n, 3, 30, n == 30) for n, *_ in duplicates
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(
            make_df(
                spark, f"{VECTORS_SCHEMA}, node int, kept int", singletons + duplicates
            )
        ),
        expected,
    )


def test_empty_input_returns_no_components(spark):
    assert (
        rows(
            find_near_duplicate_vectors(
                make_df(spark, VECTORS_SCHEMA, []), label_column=None
            )
        )
        == []
    )


def test_cosine_threshold_is_inclusive(spark):
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(1, [1, 0, 0, 0], 0), (2, [1, 1, 1, 1], 0), (3, [1, -1, -1, -1.001], 0)],
    )
    assert_rows_equal(
        find_near_duplicate_vectors(vectors_df, CollisionCountingConfig(0.5)).select(
            "n_links"
        ),
        [(1,), (1,), (0,)],
    )


def test_correlated_vectors_are_partitioned_further_without_losing_links(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    original_tiles = linking.tiles
    pair_counts = []
    matrix = 2 + rng.normal(size=(10_000, 64))
    matrix[:500] = matrix[500:1000] + rng.normal(0, 0.4, (500, 64))
    unit_vectors = unit(matrix)
    link_counts = np.concatenate(
        [
            (chunk @ unit_vectors.T >= 0.98).sum(axis=1) - 1
            for chunk in np.split(unit_vectors, 10)
        ]
    )

    def tiles_spy(members_df, cell_columns, *payload):
        pair_counts.append(
            members_df.groupBy(*cell_columns)
            .count()
            .selectExpr("sum(count * (count - 1))")
            .first()[0]
        )
        return original_tiles(members_df, cell_columns, *payload)

    monkeypatch.setattr(linking, "tiles", tiles_spy)
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())],
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, CollisionCountingConfig(cell_size=64)
    )
    assert_rows_equal(
        result_df.select("vec_id", "n_links"), list(enumerate(link_counts.tolist()))
    )
    assert link_counts.sum() > 500 and pair_counts[0] < 0.5 * len(matrix) ** 2
