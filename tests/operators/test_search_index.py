"""Tests for the search index, using synthetic documents."""

import math
import random

import pytest

from signalyard.operators import search_index
from signalyard.operators.search_index import SearchIndex, match_any_term
from tests.support import assert_rows_equal, make_df, rows

FIELDS = ["title", "tags", "body"]
DOCUMENTS_SCHEMA = "doc_id long, title string, tags string, body string"
QUERIES_SCHEMA = "query_id long, text string, fields array<string>"


def generate_random_text(rng, max_words):
    return " ".join(
        f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, max_words))
    )


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(0)
    texts = [
        [generate_random_text(rng, max_words) or None for max_words in (4, 2, 25)]
        for _ in range(200)
    ]
    return [(doc_id, *fields) for doc_id, fields in enumerate(texts + texts[:1] * 100)]


@pytest.fixture(scope="module")
def index(spark, documents, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index"))
    SearchIndex.build(
        make_df(spark, DOCUMENTS_SCHEMA, documents).repartition(3),
        {name: name for name in FIELDS},
        index_dir,
    )
    return SearchIndex(spark, index_dir)


def ranking_by_brute_force(documents, query_text, fields, match_fn, count):
    tokens_by_doc = {
        doc_id: dict(zip(FIELDS, ((text or "").split() for text in texts)))
        for doc_id, *texts in documents
    }
    terms = set(query_text.lower().split())
    doc_freqs = {
        (term, field): sum(
            term in doc_tokens[field] for doc_tokens in tokens_by_doc.values()
        )
        for term in terms
        for field in fields
    }
    idf = {
        key: math.log((len(tokens_by_doc) + 1) / (doc_freq + 1))
        for key, doc_freq in doc_freqs.items()
    }
    scores = {
        doc_id: sum(
            doc_tokens[field].count(term) * idf[term, field] for term, field in idf
        )
        for doc_id, doc_tokens in tokens_by_doc.items()
        if terms
        and match_fn(
            any(term in doc_tokens[field] for field in fields) for term in terms
        )
    }
    top_doc_ids = sorted(
        scores, key=lambda doc_id: (-round(scores[doc_id], 6), doc_id)
    )[:count]
    return [
        (rank, doc_id, scores[doc_id]) for rank, doc_id in enumerate(top_doc_ids, 1)
    ]


@pytest.mark.parametrize("is_large", [False, True])
@pytest.mark.parametrize("holds", [all, any])
def test_search_ranking_matches_brute_force(
    spark, documents, index, holds, is_large, request, monkeypatch
):
    if is_large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(search_index, "PUSHED_TERMS", 0)
    rng = random.Random(1)
    texts = [
        *(generate_random_text(rng, 5).upper() for _ in range(120)),
        "w1 w1",
        "w1 unheard",
        "w1",
    ]
    queries = [
        (query_id, text, rng.sample(FIELDS, rng.randint(1, 3)))
        for query_id, text in enumerate(texts)
    ]
    expected = [
        (query_id, *hit)
        for query_id, *query_args in queries
        for hit in ranking_by_brute_force(documents, *query_args, holds, 4)
    ]
    assert_rows_equal(
        index.search(make_df(spark, QUERIES_SCHEMA, queries), holds.__name__, 4),
        expected,
    )


def test_common_term_adds_no_candidates_when_rare_term_fills_top_k(spark):
    postings = [(0, doc_id, 0.1) for doc_id in range(1000)] + [
        (1, doc_id, 5.0) for doc_id in (7, 8, 2000)
    ]
    terms_df = make_df(spark, "query long, want long", [(0, 0), (0, 1)])
    result_df = match_any_term(
        terms_df,
        make_df(spark, "want long, doc_id long, weight double", postings),
        count=2,
    )
    assert_rows_equal(result_df, [(0, 7, 5.1), (0, 8, 5.1), (0, 2000, 5.0)])


def test_rejects_unknown_field(spark, index):
    with pytest.raises(
        ValueError, match="no field author; there are title, tags, body"
    ):
        index.search(make_df(spark, QUERIES_SCHEMA, [(0, "w1", ["title", "author"])]))


def test_empty_index_or_query_batch_returns_no_results(spark, index, out):
    empty_index = SearchIndex.build(
        make_df(spark, DOCUMENTS_SCHEMA, []), {"title": "title"}, out
    )
    assert (
        rows(
            empty_index.search(
                make_df(spark, QUERIES_SCHEMA, [(0, "w1", ["title"]), (1, None, None)])
            )
        )
        == []
    )
    assert rows(index.search(make_df(spark, QUERIES_SCHEMA, []), "any")) == []
