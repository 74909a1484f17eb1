"""Tests for the search jobs. All documents and chat turns are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from signalyard.plans import search
from signalyard.plans.search import sql
from tests.support import (
    DataFolder,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    rows,
    stored,
)


@pytest.fixture
def shelf(data):
    texts = [
        "Tents with poles from Oslo. " * 30,
        "A stove, with fuel",
        "A stove, with fuel",
        "one",
        "?!",
        None,
    ]
    data.add(
        "documents",
        [
            (n, text, "en" if n else None, "web", 900 - n)
            for n, text in enumerate(texts)
        ],
    )
    data.add(
        "benchmark",
        [(0, "which STOVE with fuel?"), (1, "poles"), (2, "unheard of"), (3, "")],
    )
    turns = [
        (1, 0, "user", "stove"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 2, "user", None),
    ]
    turns += [
        (2, 0, "system", "x"),
        (2, 1, "user", "fuel"),
        (2, 2, "assistant", "hidden"),
    ]
    turns += [
        (3, 0, "user", "poles"),
        (3, 1, "assistant", "c"),
        (3, 2, "user", "fuel"),
        (3, 4, "assistant", "late"),
    ]
    return data.add("conversations", turns)


@pytest.mark.parametrize(
    "name",
    [
        "keyword_search",
        "key_phrases",
        "grounded_prompt_assembly",
        "question_answer_lookup",
    ],
)
def test_jobs_match_sql_for_empty_duplicate_and_unmatched_texts(spark, shelf, name):
    assert_matches_sql(
        getattr(search, name)(spark, shelf), getattr(sql, name.upper()), shelf
    )


def test_faceted_search_applies_mode_filter_facets_and_sort_order(spark, shelf):
    request = {
        "search": "OSLO stove",
        "where": "n_chars > 0",
        "facets": ["lang"],
        "order_by": {"n_chars": "asc"},
    }
    assert rows(search.faceted_search(spark, shelf, mode="all", **request)) == []
    assert_rows_equal(
        search.faceted_search(spark, shelf, mode="any", **request),
        [("lang", None, 1, 0), ("lang", "en", 2, 2)],
    )


def test_vector_search_skips_zero_and_null_vectors(spark, data):
    data.add(
        "embeddings",
        [(1, [3.0, 4.0], 0), (2, [0.0, 0.0], 0), (3, [-1.0, 0.0], None), (4, None, 0)],
    )
    queries_df = make_df(
        spark,
        "query_id long, embedding array<double>",
        [(7, [2.0, 0.0]), (8, [0.0, 0.0])],
    )
    assert_rows_equal(
        search.vector_search(spark, data.path, queries=queries_df, dimensions=2),
        [(7, 1, 1, 0.6), (7, 2, 3, -1.0)],
    )


@pytest.fixture
def word_lists(data):
    lexicon = [
        ("en", "Great", 1),
        ("en", "broken", -1),
        ("de", "gut", 1),
        ("de", "gift", -2),
        ("fr", "bon", 1),
    ]
    lexicon += [
        ("de", "nicht gut ", -1),
        ("de", "gar nicht gut", -3),
        ("de", "aber", None),
    ]
    gazetteer = [
        ("New York", 1, "place", "New York", 1),
        ("nueva york", 1, "place", "New York", 1),
    ]
    gazetteer += [
        ("Paris", 2, "place", "Paris", 0.9),
        ("paris", 3, "person", "Paris", 0.1),
    ]
    glossary = [
        ("de", "gut", "good"),
        ("de", "Gift", "poison"),
        ("es", "en", "in"),
        ("fr", "bon", "good"),
    ]
    glossary += [
        ("de", "nicht gut", "bad"),
        ("de", "gut so", "fine"),
        ("de", "aber", None),
    ]
    data.add(
        "word_lists",
        [(term, "lexicon", lang, polarity) for lang, term, polarity in lexicon],
    )
    data.add(
        "word_lists",
        [(term, "gazetteer", None, None, *entity) for term, *entity in gazetteer],
    )
    data.add(
        "word_lists",
        [
            (term, "glossary", lang, *[None] * 5, translation)
            for lang, term, translation in glossary
        ],
    )


@pytest.mark.usefixtures("word_lists")
def test_enrichment_links_email_entities_and_extracts_summary_sentence(
    spark, data, out
):
    texts = [
        "Hello there. The kettle is a great kettle! Ask KIM@example.org",
        "Hello there. Broken, kim@example.org",
        None,
    ]
    data.add("documents", [(n, text, "en", "web", 0) for n, text in enumerate(texts)])
    enriched_df = search.document_enrichment_index(
        spark,
        data.path,
        out,
        keywords=1,
        summary_sentences=1,
        skills={"characters": F.length},
    ).orderBy("doc_id")
    assert rows(enriched_df, "sentiment", "keywords", "summary", "characters") == [
        ("positive", ["kettle"], "The kettle is a great kettle!", len(texts[0])),
        ("negative", ["broken"], "Broken, kim@example.org", len(texts[1])),
        ("neutral", [], None, None),
    ]
    ((entity_id, *entity),) = stored(spark, f"{out}/knowledge/entities")
    assert entity == ["email", "kim@example.org", 2]
    assert rows(enriched_df, "entity_ids") == [([entity_id],), ([entity_id],), ([],)]
    assert (0, "en", "kettle", 2) in stored(spark, f"{out}/search_index")


@pytest.mark.usefixtures("word_lists", "as_if_large")
def test_enrichment_uses_language_specific_word_lists(spark, data):
    texts = {
        "en": "A gift from New York",
        "de": "Gut, gut, aber Gift!",
        "es": "En Nueva-York",
        "fr": "Bon Paris",
    }
    data.add(
        "documents", [(n, text, lang) for n, (lang, text) in enumerate(texts.items())]
    )
    enriched_df = search.document_enrichment_index(spark, data.path).orderBy("doc_id")
    assert rows(
        enriched_df, "sentiment", "entity_ids", "translation", "translated_share"
    ) == [
        ("neutral", ["1"], None, None),
        ("mixed", [], "good good aber poison", 3 / 4),
        ("neutral", ["1"], "in nueva york", 1 / 3),
        ("positive", ["2"], "good paris", 1 / 2),
    ]


@pytest.mark.usefixtures("word_lists")
def test_leftmost_longest_phrase_match_overrides_single_words(spark, data):
    data.add(
        "documents",
        [(0, "Nicht gut so", "de"), (1, "Gut so, aber gar nicht gut", "de")],
    )
    enriched_df = search.document_enrichment_index(spark, data.path).orderBy("doc_id")
    assert rows(enriched_df, "sentiment_score", "translation", "translated_share") == [
        (-1, "bad so", 2 / 3),
        (-0.5, "fine aber gar bad", 4 / 6),
    ]


def test_sample_word_lists_cover_all_four_languages(spark, sample_dir):
    grouped_by_lang = search.document_enrichment_index(spark, sample_dir).groupBy(
        "lang"
    )
    agg_exprs = (
        F.count_distinct("sentiment"),
        F.max(F.size("entity_ids")) > 0,
        F.avg("translated_share") > 0.5,
    )
    assert_rows_equal(
        grouped_by_lang.agg(*agg_exprs),
        [(lang, 4, True, lang != "en" or None) for lang in ("de", "en", "es", "fr")],
    )


def direction(*start):
    return [*start, *[0.0] * (64 - len(start))]


def test_hybrid_search_sums_reciprocal_ranks_and_leaves_missing_ranks_null(spark, data):
    data.add("documents", [(1, "tent tent"), (2, "tent"), (3, "stove"), (4, None)])
    data.add(
        "embeddings",
        [
            (9, direction(1, 0)),
            (2, direction(1, 1)),
            (3, direction(2, 0)),
            (1, direction()),
        ],
    )
    result_df = search.hybrid_search(spark, data.add("benchmark", [(9, "Tent?")]))
    assert_rows_equal(
        result_df,
        [
            (9, 1, 2, 2, 2, 2 / 62),
            (9, 2, 1, 1, None, 1 / 61),
            (9, 3, 3, None, 1, 1 / 61),
        ],
    )


def test_approx_neighbours_returns_all_pairs_when_few_vectors_are_valid(spark, data):
    data.add(
        "embeddings",
        [
            (1, direction(1, 0)),
            (2, direction(3, 4)),
            (3, direction(3, -4)),
            (4, [1.0]),
            (5, None),
        ],
    )
    assert_rows_equal(
        search.approx_vector_neighbours(spark, data.path),
        [
            (1, 1, 2, 0.6),
            (1, 2, 3, 0.6),
            (2, 1, 1, 0.6),
            (2, 2, 3, -0.28),
            (3, 1, 1, 0.6),
            (3, 2, 2, -0.28),
        ],
    )


def test_default_recall_finds_at_least_90_percent_of_exact_neighbours(
    spark, sample_dir
):
    exact_rows, approx_rows = (
        rows(search.approx_vector_neighbours(spark, sample_dir, **options))
        for options in ({"recall": 1}, {})
    )
    pair_sets = [
        {(vector_id, neighbour_id) for vector_id, _, neighbour_id, _ in result_rows}
        for result_rows in (exact_rows, approx_rows)
    ]
    assert len(approx_rows) == len(exact_rows) and len(
        set.intersection(*pair_sets)
    ) >= 0.9 * len(exact_rows)


def test_higher_recall_target_increases_comparisons_and_recall(spark, sample_dir):
    trials_df = search.vector_index_recall(
        spark, sample_dir, targets=[0.6, 0.95], query_every=5
    ).orderBy("target")
    (low_share, low_recall), (high_share, high_recall) = rows(
        trials_df, "share_compared", "recall"
    )
    assert (
        low_share < high_share < 1
        and 0.6 <= low_recall < high_recall
        and high_recall >= 0.9
    )


def test_fielded_search_reuses_index_without_source_documents(
    spark, data, out, tmp_path
):
    data.add(
        "documents", [(1, "Red tent\nfor two"), (2, "Tent\nred, red"), (3, "Stove")]
    )
    initial_df = search.fielded_search(
        spark, data.add("benchmark", [(9, "?. tent RED")]), out
    ).drop("score")
    assert_rows_equal(
        initial_df,
        [(9, 2, "title", 1, 1), (9, 2, "title,body", 1, 2), (9, 2, "title,body", 2, 1)],
    )
    queries_only_dir = DataFolder(tmp_path / "later").add(
        "benchmark", [(5, "two stove")]
    )
    request = {
        "index_dir": f"{out}/index",
        "search_fields": ["body"],
        "mode": "any",
        "count": 1,
    }
    assert_rows_equal(
        search.fielded_search(spark, queries_only_dir, **request),
        [(5, 1, "body", 1, 1, math.log(2))],
    )


def test_vector_search_reuses_index_without_source_embeddings(spark, data, out):
    data.add("embeddings", [(1, [3.0, 4.0]), (2, [3.0, 4.0]), (3, [-1.0, 0.0])])
    search.approx_vector_neighbours(spark, data.path, out, dimensions=2)
    queries_df = make_df(
        spark, "query_id long, embedding array<double>", [(7, [2.0, 0.0])]
    )
    result_df = search.vector_search(
        spark,
        "unused",
        queries=queries_df,
        count=2,
        dimensions=2,
        index_dir=f"{out}/index",
    )
    assert_rows_equal(result_df, [(7, 1, 1, 0.6), (7, 2, 2, 0.6)])
