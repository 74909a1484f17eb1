import random

import pytest

from signalyard.llm import jaccard_join, linking
from signalyard.llm.jaccard_join import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm.corpus import (
    components_by_brute_force,
    generate_words,
    generate_text,
    make_texts_df,
    split_words,
)
from tests.support import assert_rows_equal, make_df, rows


def shingles(text):
    words = split_words(text.lower())
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def clusters_by_brute_force(texts):
    shingle_sets = [shingles(text) for text in texts]
    return components_by_brute_force(
        shingle_sets, lambda left, right: 5 * len(left & right) >= 4 * len(left | right)
    )


@pytest.fixture(scope="module")
def corpus():
    """Near-duplicates around the threshold, a chain of edits, exact duplicates, and texts sharing only a passage."""
    rng = random.Random(6)

    def mutate(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    texts = [mutate(generate_words(150, "crowd"), rng.randint(1, 3)) for _ in range(70)]
    chain_words = generate_words(100, "chain")
    texts += [chain_words := mutate(chain_words, 2) for _ in range(25)]
    texts += [
        generate_words(40, "passage") + generate_words(60, seed) for seed in range(60)
    ]
    texts += rng.choices(texts, k=30)
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


def test_clusters_and_link_counts_match_brute_force(spark, corpus):
    assert_rows_equal(
        find_near_duplicate_clusters(make_texts_df(spark, corpus)).drop("kept"),
        clusters_by_brute_force(corpus),
    )


def test_deep_splits_extra_runs_and_small_tiles_preserve_all_links(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "EXPECTED_DEPTH", 1)
    clusters_df = find_near_duplicate_clusters(
        make_texts_df(spark, corpus), ChosenPathConfig(bucket_size=24, block_sets=16)
    )
    assert_rows_equal(clusters_df.drop("kept"), clusters_by_brute_force(corpus))


def test_long_chain_compares_texts_only_with_neighbouring_blocks(spark, monkeypatch):
    words = generate_words(16_100, "drift")
    original_compare = linking.compare_groups
    member_counts = []
    texts = [" ".join(words[start : start + 100]) for start in range(0, 16_000, 8)]

    def compare_spy(tiles, comparison):
        member_counts.append(tiles.selectExpr("sum(size(members))").first()[0])
        return original_compare(tiles, comparison)

    monkeypatch.setattr(linking, "compare_groups", compare_spy)
    clusters_df = find_near_duplicate_clusters(
        make_texts_df(spark, texts), ChosenPathConfig(block_sets=8)
    )
    assert_rows_equal(
        clusters_df.drop("kept"),
        [(doc_id, 0, 1 if doc_id in (0, 1999) else 2) for doc_id in range(2000)],
    )
    # There are 250 blocks, but each text shares shingles with only 22 others.
    assert 0 < sum(member_counts) <= 23 * len(texts)


def test_links_pairs_at_threshold_but_not_just_below(spark):
    texts = [
        " ".join(generate_words(54, seed)[:length])
        for seed in range(1000)
        for length in (54, 44 - seed % 2)
    ]
    actual = sorted(
        rows(
            find_near_duplicate_clusters(make_texts_df(spark, texts)),
            "doc_id",
            "n_links",
        )
    )
    assert [n_links for _, n_links in actual] == [1, 1, 0, 0] * 500


def test_runs_needed_increases_with_recall_and_depth():
    assert (
        ChosenPathConfig(recall=0.9).runs_needed(3)
        < ChosenPathConfig().runs_needed(3)
        < ChosenPathConfig().runs_needed(9)
    )


@pytest.fixture
def odd_docs(spark):
    long_text = generate_text(50_000, 7)
    records = [
        (1, None),
        (2, None),
        (3, " "),
        (4, "Two words"),
        (5, "two\nWORDS"),
        (6, "two"),
        (7, long_text),
        (7, long_text),
    ]
    records += [
        (7, f"{long_text} more"),
        (None, "two words"),
        (None, "alone"),
        (4, "same id"),
    ]
    return make_df(
        spark,
        "doc_id long, text string, class_id string, key_id string",
        [(*r, "a", "b") for r in records],
    )


def test_edge_case_rows_are_counted_individually(odd_docs):
    expected = [(doc_id, doc_id, 0, True) for doc_id in (1, 2, 3, 6, None, 4)] + [
        (7, 7, 2, True)
    ] * 3
    assert_rows_equal(
        find_near_duplicate_clusters(odd_docs),
        [*expected, (4, 4, 2, True), (5, 4, 2, False), (None, 4, 2, False)],
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert_rows_equal(
        deduplicated_df.drop("text"),
        [(doc_id, "a", "b") for doc_id in (1, 2, 3, 4, 4, 6, 7, None)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert rows(find_near_duplicate_clusters(make_texts_df(spark, []))) == []


def test_templated_pages_are_shuffled_only_to_blocks_with_near_duplicates(
    spark, monkeypatch
):
    template = generate_text(184, "template")
    original_compare = linking.compare_groups
    member_counts = []
    texts = [f"{template} {generate_text(30, seed)}" for seed in range(600)]
    texts += [f"{text} revised" for text in texts[:100]]

    def compare_spy(tiles, comparison):
        member_counts.append(tiles.selectExpr("sum(size(members))").first()[0])
        return original_compare(tiles, comparison)

    monkeypatch.setattr(linking, "compare_groups", compare_spy)
    clusters_df = find_near_duplicate_clusters(
        make_texts_df(spark, texts), ChosenPathConfig(bucket_size=100, block_sets=16)
    )
    assert_rows_equal(clusters_df.drop("kept"), clusters_by_brute_force(texts))
    # Each of the 200 texts with a near-duplicate is compared with its own block and the duplicate's block.
    assert 0 < sum(member_counts) <= 2 * 200
