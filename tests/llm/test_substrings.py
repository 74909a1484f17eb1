import random
from collections import Counter

import numpy as np
import pytest

from signalyard.llm.hashing import mix64
from signalyard.llm.recompression import NO_ANCHOR, select_window_anchors
from signalyard.llm.substrings import remove_repeated_passages
from tests.llm.corpus import generate_words, generate_text, make_texts_df, split_words
from tests.support import assert_rows_equal, make_df, physical_plan, rows


@pytest.mark.parametrize("alphabet", [2, 3, 5000])
@pytest.mark.parametrize("width", [1, 4, 35, 80])
def test_anchor_selection_is_independent_of_window_position(alphabet, width):
    rng = np.random.default_rng(alphabet)
    passage = np.repeat(
        rng.integers(alphabet, size=400),
        rng.choice([1, 2, 50], 400, p=[0.9, 0.09, 0.01]),
    )

    def get_passage_anchors(prefix_len, suffix_len):
        text = np.concatenate(
            [
                rng.integers(alphabet, size=prefix_len),
                passage,
                rng.integers(alphabet, size=suffix_len),
            ]
        )
        anchor_ids, indices = select_window_anchors(mix64(text), width)
        passage_indices = indices[prefix_len : prefix_len + len(passage) - width + 1]
        return [None if i == NO_ANCHOR else anchor_ids[i] for i in passage_indices], (
            np.diff(passage_indices) != 0
        ).tolist()

    assert all(
        get_passage_anchors(*rng.integers(90, size=2)) == get_passage_anchors(0, 0)
        for _ in range(10)
    )


@pytest.mark.parametrize("alphabet", [2, 3, 5000])
def test_window_selects_same_anchor_in_isolation_and_in_context(alphabet):
    rng = np.random.default_rng(alphabet)
    phrases = (rng.integers(alphabet, size=rng.integers(1, 9)) for _ in range(200))
    words = mix64(
        np.concatenate(
            [np.tile(phrase, rng.choice([1, 1, 1, 9])) for phrase in phrases]
        )
    )

    def get_anchors(words):
        anchor_ids, indices = select_window_anchors(words, 35)
        return [
            None if i == NO_ANCHOR else anchor_ids[i]
            for i in indices[: len(words) - 34]
        ]

    assert [
        get_anchors(words[start : start + 35])[0] for start in range(len(words) - 34)
    ] == get_anchors(words)


def test_anchors_are_sparse_and_cover_nearly_all_windows():
    _, indices = select_window_anchors(mix64(np.arange(20_000)), 35)
    assert (
        len(set(indices)) < 0.12 * len(indices) and np.mean(indices == NO_ANCHOR) < 0.01
    )


def deduplicate_by_brute_force(texts, width):
    documents = [split_words(text) for text in texts]
    windows = [
        [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]
        for words in documents
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for doc_id, (words, doc_windows) in enumerate(zip(documents, windows)):
        removed = {
            start + n
            for start, window in enumerate(doc_windows)
            if window_counts[window] > 1
            for n in range(width)
        }
        yield doc_id, [word for n, word in enumerate(words) if n not in removed], len(
            words
        ), sorted(removed)


@pytest.mark.parametrize("width", [3, 35])
def test_removed_words_match_brute_force(spark, width):
    rng = random.Random(width)
    shared_words = (
        generate_words(900, 0)
        + ["ha"] * 50
        + ["to", "fro"] * 30
        + rng.choices("xy", k=200)
    )

    def generate_overlapping_text(seed):
        words = []
        for part in range(rng.randint(0, 4)):
            start = rng.randrange(len(shared_words))
            length = rng.choice([width - 1, width, width + 1, 90])
            words += shared_words[start : start + length] + generate_words(
                rng.choice([0, 1, 40]), (seed, part)
            )
        return "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)

    texts = [generate_overlapping_text(seed) for seed in range(40)] + [
        generate_text(60_000, 1) + " " + generate_text(width, 1)
    ]
    deduplicated = rows(
        remove_repeated_passages(make_texts_df(spark, texts).repartition(3), width)
    )
    assert all(
        n_removed == sum(count for _, count in spans)
        for *_, n_removed, spans in deduplicated
    )
    actual = [
        (
            doc_id,
            split_words(text),
            n_words,
            [start + n for start, count in spans for n in range(count)],
        )
        for doc_id, text, n_words, _, spans in deduplicated
    ]
    assert sorted(actual) == list(deduplicate_by_brute_force(texts, width))


def test_edge_case_rows_preserve_whitespace_and_other_columns(spark):
    cases = [
        (1, " a\nb  1 2 3\tc\n", " a\nb  c\n", 3),
        (1, "1\n2 3 d 1 2 3 \n", "d", 6),
        (None, " 1 2 3 ", "", 3),
        (None, "e f g h", "e f g h", 0),
        (2, "i j k", "", 3),
        (2, "i j k", "", 3),
        (3, "1 2", "1 2", 0),
        (4, " \n", " \n", 0),
        (5, "", "", 0),
        (6, None, None, 0),
    ]
    schema = "doc_id long, text string, n_removed string, key_id int, unique int"
    result_df = remove_repeated_passages(
        make_df(spark, schema, [(*case[:2], "old", 7, 8) for case in cases]), 3
    )
    assert_rows_equal(
        result_df.drop("n_words", "removed_spans"),
        [(doc_id, text, n_removed, 7, 8) for doc_id, _, text, n_removed in cases],
    )
    assert (
        physical_plan(result_df.filter("n_removed > 0")).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_words(spark, texts):
    assert_rows_equal(
        remove_repeated_passages(make_texts_df(spark, texts)),
        [(*row, 0, 0, []) for row in enumerate(texts)],
    )
