"""Test that text jobs process each document's tokens within a single task. All texts and word lists are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from signalyard.operators import retrieval
from signalyard.plans import search
from signalyard.plans.search import sql
from signalyard.sources import lake
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    rows,
    shuffled_columns,
    count_shuffled_rows,
    count_tasks_per_stage,
)


@pytest.fixture
def texts(data):
    corpus = ["Nicht gut, Bad Ems", "Gut gut\ngut so", "gut", "so gut so gut", None]
    return data.add(
        "documents",
        [(n, text, None if n == 2 else "de") for n, text in enumerate(corpus)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_enrichment_avoids_per_token_shuffle_when_word_lists_cannot_be_broadcast(
    spark, data, texts, monkeypatch
):
    word_list_rows = [
        ("gut", "lexicon", "de", 1.0),
        ("nicht gut", "lexicon", "de", -1.0),
    ]
    word_list_rows += [("Bad Ems", "gazetteer", None, None, 7, "place", "Bad Ems", 1.0)]
    data.add(
        "word_lists",
        [
            *word_list_rows,
            {
                "term": "gut",
                "list_name": "glossary",
                "lang": "de",
                "translation": "good",
            },
        ],
    )
    shuffles, original_overwrite = [], lake.overwrite

    def spy_overwrite(df, path):
        shuffles.extend(shuffled_columns(df))
        return original_overwrite(df, path)

    monkeypatch.setattr(lake, "overwrite", spy_overwrite)
    enriched_df = search.document_enrichment_index(spark, texts).orderBy("doc_id")
    assert rows(enriched_df, "sentiment", "entity_ids", "translation") == [
        ("negative", ["7"], "nicht good bad ems"),
        ("positive", [], "good good good so"),
        ("neutral", [], None),
        ("positive", [], "so good so good"),
        ("neutral", [], None),
    ]
    assert shuffles and not any("tf" in columns for columns in shuffles)
    assert {"_batch", "lang", "phrase"} in shuffles


@pytest.mark.usefixtures("as_if_large")
def test_key_phrase_ranking_avoids_shuffling_document_term_pairs(spark, texts):
    phrases_df = search.key_phrases(spark, texts)
    shuffles = shuffled_columns(phrases_df)
    assert shuffles and not any({"doc_id", "term"} <= columns for columns in shuffles)
    assert_matches_sql(phrases_df, sql.KEY_PHRASES, texts)


def test_batched_phrase_counting_avoids_per_phrase_shuffle(spark, data):
    corpus = [
        " ".join(f"w{word}" for word in range(100 * n, 100 * n + 500))
        for n in range(20)
    ]
    path = data.add("documents", list(enumerate(corpus)))
    phrases_df = search.key_phrases(spark, path)
    assert len(corpus) <= count_shuffled_rows(phrases_df) < 100
    assert_matches_sql(phrases_df, sql.KEY_PHRASES, path)


@pytest.mark.parametrize("code", [F.hash, F.length])
def test_term_counts_handle_hash_collisions_and_special_characters(
    spark, monkeypatch, code
):
    monkeypatch.setattr(retrieval, "_code", code)
    terms = [
        "",
        "a\nb",
        r"a\nb",
        r"a\\nb",
        "\n",
        "\\",
        "é😀",
        *(f"t{n}" for n in range(10, 40)),
    ]
    documents_df = make_df(
        spark,
        "id long, terms array<string>",
        [(n, [None, *terms[n:] * 2]) for n in range(40)],
    )
    scored_df = retrieval.top_tfidf_terms(
        documents_df, ["id"], F.col("terms"), len(terms)
    )
    expected = [
        (n, term, 2 * math.log(41 / (last_doc_id + 2)))
        for last_doc_id, term in enumerate(terms)
        for n in range(last_doc_id + 1)
    ]
    assert_rows_equal(scored_df.select("id", "term", "score"), expected)


def test_index_and_search_task_counts_scale_with_corpus_size(
    spark, data, texts, as_if_megabytes
):
    data.add("benchmark", [(0, "gut so. Bad Ems nicht gut, unheard")])
    as_if_megabytes(80)
    task_counts = count_tasks_per_stage(
        spark,
        lambda: assert_matches_sql(
            search.fielded_search(spark, texts), sql.FIELDED_SEARCH, texts
        ),
    )
    assert 5 in task_counts and task_counts.count(20) >= 3
