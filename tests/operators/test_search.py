import math
import random
from collections import Counter
from functools import partial

import numpy as np
import pytest

from signalyard.operators.blocks import TopKSearch, search_in_blocks
from signalyard.operators.ranking import top_per_group
from signalyard.operators.retrieval import ranking_order, score_candidates
from signalyard.operators.vectors import (
    PAIR_DDL,
    _top_k_in_block,
    exact_neighbours,
    nearest_neighbours,
    filter_valid_vectors,
)
from signalyard.session import overridden
from tests.support import assert_rows_equal, make_df, rows


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)

    def random_tokens(length):
        return rng.choices(
            [f"w{n}" for n in range(200)], [1 / (n + 1) for n in range(200)], k=length
        )

    documents = [random_tokens(int(rng.paretovariate(1) * 5) % 400) for _ in range(300)]
    documents += [max(documents, key=len)] * 6 + [[], ["rare"]]
    return documents, [random_tokens(12) for _ in range(10)] + [
        ["rare"],
        ["unseen"],
        [],
    ]


def top_k_by_brute_force(documents, queries, count):
    doc_freqs = Counter(term for document in documents for term in set(document))
    for item_id, query in enumerate(queries):
        scored = []
        for key, document in enumerate(documents):
            if shared_terms := set(query) & set(document):
                weights = (
                    document.count(term)
                    * math.log((len(documents) + 1) / (doc_freqs[term] + 1))
                    for term in shared_terms
                )
                scored.append((item_id, key, sum(weights), len(shared_terms)))
        yield from sorted(scored, key=lambda match: (-round(match[2], 6), match[1]))[
            :count
        ]


@pytest.mark.parametrize("block_elements", [10**6, 60], ids=["broadcast", "tiled"])
def test_keyword_top_k_matches_brute_force(spark, corpus, block_elements):
    documents_df = make_df(
        spark, "key long, tokens array<string>", enumerate(corpus[0])
    )
    queries_df = make_df(
        spark, "item_id long, tokens array<string>", enumerate(corpus[1])
    )
    scores_df = score_candidates(documents_df, ["key"], queries_df, 4, block_elements)
    top_k_df = top_per_group(
        scores_df, ["item_id"], ranking_order("score", ["key"]), 4
    ).drop("place")
    assert_rows_equal(top_k_df, list(top_k_by_brute_force(*corpus, 4)))


def test_task_prunes_duplicate_documents_to_top_k_even_with_zero_scores(spark):
    duplicates_df = make_df(
        spark,
        "key long, tokens array<string>",
        [(key, ["same"]) for key in range(500, 0, -1)],
    )
    query_df = make_df(spark, "item_id long, tokens array<string>", [(7, ["same"])])
    assert_rows_equal(
        score_candidates(duplicates_df.coalesce(1), ["key"], query_df, 2),
        [(7, 1, 0.0, 1), (7, 2, 0.0, 1)],
    )


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_df(spark, matrix):
    return make_df(spark, "id long, vector array<double>", enumerate(matrix.tolist()))


def test_filters_out_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    df = make_df(
        spark, "n long, v array<float>", enumerate([[0.0, -1.0], *invalid_vectors])
    )
    assert rows(filter_valid_vectors(df, "n", "v", 2), "id") == [(0,)]


@pytest.mark.parametrize("block", [1000, 56], ids=["broadcast", "tiled"])
def test_nearest_neighbours_match_brute_force(spark, block):
    rng = np.random.default_rng(9)
    queries = rng.normal(size=(16, 8))
    candidates = np.repeat(rng.normal(size=(20, 8)), 2, axis=0)
    cosines = unit(queries) @ unit(candidates).T
    expected = [
        (query_id, int(neighbour_id), float(cosines[query_id, neighbour_id]), rank)
        for query_id in range(16)
        for rank, neighbour_id in enumerate(
            np.argsort(-cosines[query_id].round(9), kind="stable")[:3], 1
        )
    ]
    assert_rows_equal(
        nearest_neighbours(
            make_vectors_df(spark, queries),
            make_vectors_df(spark, candidates),
            3,
            block_elements=block,
        ),
        expected,
    )


def test_neighbour_similarity_is_near_optimal_and_independent_of_partitioning(spark):
    matrix = np.random.default_rng(10).normal(size=(1500, 64))
    matrix[1000:] = matrix[1000]
    cosines = unit(matrix) @ unit(matrix).T
    np.fill_diagonal(cosines, -1)
    actual = rows(exact_neighbours(make_vectors_df(spark, matrix), 5))
    assert Counter(query_id for query_id, *_ in actual) == dict.fromkeys(range(1500), 5)
    assert all(
        cosine == pytest.approx(cosines[query_id, neighbour_id])
        for query_id, neighbour_id, cosine, _ in actual
    )
    assert (
        np.mean([cosine for query_id, _, cosine, _ in actual if query_id < 1000])
        > 0.9 * np.sort(cosines[:1000])[:, -5:].mean()
    )
    assert sorted(
        rows(exact_neighbours(make_vectors_df(spark, matrix).repartition(3), 5))
    ) == sorted(actual)


@pytest.mark.parametrize("spread", [100, 0.1], ids=["scattered", "crowded"])
def test_exact_neighbours_have_full_recall_for_any_block_size(spark, spread):
    matrix = 1 + spread * np.random.default_rng(12).normal(size=(3000, 64))
    matrix[-20:] = matrix[-1]
    cosines = unit(matrix) @ unit(matrix).T
    np.fill_diagonal(cosines, -2)
    top_k_ids = np.argsort(-cosines.round(9), kind="stable")[:, :5].tolist()
    expected = {
        (query_id, rank, neighbour_id)
        for query_id, neighbour_ids in enumerate(top_k_ids)
        for rank, neighbour_id in enumerate(neighbour_ids, 1)
    }
    vectors_df = make_vectors_df(spark, matrix)
    for kwargs in ({}, {"block_elements": 25_000}):
        actual = rows(
            exact_neighbours(vectors_df, 5, **kwargs), "id", "place", "neighbour_id"
        )
        assert len(expected.intersection(actual)) == len(actual) == 3000 * 5


def test_duplicate_ids_are_ranked_once_and_do_not_displace_neighbours(spark):
    records = [(key, [math.cos(key / 50), math.sin(key / 50)]) for key in range(40)]
    vectors_df = make_df(
        spark,
        "id long, vector array<double>",
        [*records, *records[:2] * 9, (None, [1.0, 0.0])],
    )
    result_df = exact_neighbours(vectors_df, 12).filter("id = 0")
    assert_rows_equal(
        result_df.select("place", "neighbour_id"), [(key, key) for key in range(1, 13)]
    )


def test_returns_all_other_vectors_when_fewer_than_k(spark):
    assert exact_neighbours(make_vectors_df(spark, np.eye(3)), 5).count() == 6


@pytest.mark.parametrize("size", [2000, 16_000])
def test_neighbour_similarity_in_dense_clusters_stays_near_optimal_at_scale(
    spark, size
):
    rng = np.random.default_rng(size)
    matrix = unit(
        rng.normal(size=(3, 64))[rng.integers(3, size=size)]
        + rng.normal(size=(size, 64))
    )
    exact_mean_cosine = np.sort(matrix[:300] @ matrix.T)[:, -6:-1].mean()
    result_df = exact_neighbours(make_vectors_df(spark, matrix), 5).filter("id < 300")
    assert np.mean(rows(result_df, "cosine")) > 0.95 * exact_mean_cosine


def test_task_emits_top_k_once_across_multiple_blocks(spark):
    rng = np.random.default_rng(11)
    queries_df, corpus_df = (
        make_vectors_df(spark, rng.normal(size=(size, 4))) for size in (2, 500)
    )
    search = TopKSearch(
        partial(_top_k_in_block, count=3, decimals=9),
        PAIR_DDL,
        "vector",
        ["id", "cosine", "neighbour_id"],
        3,
        9,
    )
    with overridden(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 10):
        assert (
            search_in_blocks(
                queries_df, corpus_df.coalesce(1), search, block_elements=40
            ).count()
            == 2 * 3
        )
