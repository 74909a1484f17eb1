import numpy as np
import pyarrow as pa
import pytest

from signalyard.operators.inverted_lists import InvertedLists
from signalyard.operators.vector_index import RecallCurve, VectorIndex
from tests.operators.test_search import unit, make_vectors_df
from tests.support import assert_rows_equal, make_df, rows


def true_neighbours(matrix, query_ids, count):
    similarities = unit(matrix)[query_ids] @ unit(matrix).T
    similarities[range(len(query_ids)), query_ids] = -2
    top_k_ids = np.argsort(-similarities.round(9), kind="stable")[:, :count].tolist()
    return [
        (query_id, neighbour_id, float(scores[neighbour_id]), rank)
        for query_id, scores, neighbour_ids in zip(query_ids, similarities, top_k_ids)
        for rank, neighbour_id in enumerate(neighbour_ids, 1)
    ]


@pytest.mark.parametrize(
    ("size", "topics", "shared", "most_compared"),
    [(3000, 0, 0, 0.7), (20_000, 0, 0, 0.5), (20_000, 200, 3, 0.03)],
    ids=["few_scattered", "many_scattered", "topics_with_a_shared_direction"],
)
def test_meets_recall_target_without_comparing_all_pairs(
    spark, out, size, topics, shared, most_compared
):
    rng = np.random.default_rng(size)
    matrix = shared + rng.normal(size=(size, 64))
    if topics:
        matrix += 2 * rng.normal(size=(topics, 64))[rng.integers(topics, size=size)]
    index = VectorIndex.build(make_vectors_df(spark, matrix), out)
    curve = index.recall_curve(5)
    actual = rows(index.neighbours(5, curve.probes_for(0.95)), "id", "neighbour_id")
    expected = {row[:2] for row in true_neighbours(matrix, range(0, size, 10), 5)}
    assert len(actual) == len(set(actual)) == 5 * size
    assert len(expected.intersection(actual)) >= 0.94 * len(expected)
    assert curve.share_compared(index.probed(curve.probes_for(0.95), 6)) < most_compared


@pytest.mark.usefixtures("as_if_large")
def test_probing_all_lists_is_exact_with_duplicates_skew_and_small_shards(spark, out):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 8))
    matrix[::3], matrix[1::3] = (
        matrix[0],
        matrix[1] * 2.0 ** np.arange(-150, 150)[:, None],
    )
    index = VectorIndex.build(make_vectors_df(spark, matrix), out, sample_size=100)
    assert (
        index.entries.count(),
        index.copies.count(),
        index.lists.sizes.max() >= 300,
    ) == (601, 299, True)
    assert_rows_equal(
        index.neighbours(4, probes=1000, block_elements=800),
        true_neighbours(matrix, range(900), 4),
    )


def test_persisted_index_serves_new_queries_regardless_of_input_partitioning(
    spark, out
):
    vectors_df = make_vectors_df(
        spark, np.random.default_rng(2).normal(size=(1000, 16))
    )
    VectorIndex.build(vectors_df, f"{out}/one")
    other_index = VectorIndex.build(vectors_df.repartition(5), f"{out}/other")
    queries_df = make_vectors_df(spark, np.random.default_rng(3).normal(size=(20, 16)))
    actual = rows(VectorIndex(spark, f"{out}/one").search(queries_df, 3, probes=1))
    assert len(actual) == 60 and sorted(actual) == sorted(
        rows(other_index.search(queries_df, 3, probes=1, block_elements=2000))
    )
    assert rows(other_index.search(queries_df.limit(0), 3, probes=1)) == []


@pytest.mark.parametrize(
    ("records", "expected"),
    [
        ([], []),
        ([(1, [1.0]), (1, [1.0]), (None, [2.0])], []),
        ([(1, [1.0]), (2, [-1.0])], [(1, 2), (2, 1)]),
    ],
)
def test_handles_empty_and_tiny_tables(spark, out, records, expected):
    index = VectorIndex.build(
        make_df(spark, "id long, vector array<double>", records), out
    )
    assert_rows_equal(
        index.neighbours(5, index.recall_curve(5).probes_for(0.9)).select(
            "id", "neighbour_id"
        ),
        expected,
    )


def test_routes_deduplicate_shards_and_cover_all_shards_of_oversized_list():
    inverted_lists = InvertedLists(
        np.array([2, 3, 5, 7], np.int32), np.eye(4), np.array([4, 4, 25, 4])
    )
    routes = inverted_lists.routes(
        pa.array([[4.0, 0.0, 3.0, 0.0], [0.0, 3.0, 0.0, 4.0]]), probes=2, shard_rows=10
    )
    assert routes.to_pylist() == [
        {"shards": shards, "reach": pytest.approx(0.6)}
        for shards in ([0, 1, 2], [0, 3])
    ]


def test_smaller_recall_sample_requires_more_probes():
    small, large = (
        RecallCurve(np.repeat(np.arange(1, 101), repeats), np.ones(200))
        for repeats in (1, 100)
    )
    assert [small.probes_for(0.9), large.probes_for(0.9), small.probes_for(0.99)] == [
        96,
        91,
        200,
    ]
