import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from signalyard.llm import fingerprints
from signalyard.llm.fingerprints import (
    OrderMinHashConfig,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpus import generate_text, make_texts_df
from tests.support import make_df, physical_plan, rows


def estimate_similarity(left, right, **config_overrides):
    signatures = (
        OrderMinHashConfig(**{"entries": 2000, **config_overrides})
        .fingerprints(pa.array([left, right]))
        .to_pylist()
    )
    return np.mean(
        np.equal(
            *(
                np.frombuffer(bytes.fromhex(signature), np.uint32)
                for signature in signatures
            )
        )
    )


def reference_similarity(left, right, kmer_length, tuple_size, trials=2000):
    """Return the fraction of random permutations for which both texts select the same k-mers in the same order."""

    def enumerate_kmers(text):
        occurrences = Counter()
        for start in range(len(text) - kmer_length + 1):
            occurrences[text[start : start + kmer_length]] += 1
            yield text[start : start + kmer_length], occurrences[
                text[start : start + kmer_length]
            ]

    kmer_lists = [list(enumerate_kmers(left)), list(enumerate_kmers(right))]
    rng = random.Random(1)
    matches = 0
    for _ in range(trials):
        rank = {kmer: rng.random() for kmer in kmer_lists[0] + kmer_lists[1]}
        selected = [
            sorted(sorted(kmers, key=rank.get)[:tuple_size], key=kmers.index)
            for kmers in kmer_lists
        ]
        matches += selected[0] == selected[1]
    return matches / trials


FIRST = generate_text(12, 1)
SECOND = generate_text(12, 2)


@pytest.mark.parametrize("tuple_size", [1, 2, 3])
@pytest.mark.parametrize(
    "other", [SECOND + FIRST, FIRST + generate_text(12, 3), (FIRST + SECOND) * 2]
)
def test_similarity_matches_reference_collision_probability(other, tuple_size):
    expected = reference_similarity(FIRST + SECOND, other, 4, tuple_size)
    assert estimate_similarity(
        FIRST + SECOND, other, kmer_bytes=4, tuple_size=tuple_size
    ) == pytest.approx(expected, abs=0.05)


def test_paragraph_reordering_is_detected_by_tuples_but_not_single_kmers():
    paragraphs = [generate_text(80, seed) for seed in range(8)]
    text = "\n".join(paragraphs)
    reordered = "\n".join(reversed(paragraphs))
    assert (
        estimate_similarity(text, reordered, tuple_size=1) > 0.95
        and estimate_similarity(text, reordered) < 0.3
    )


def test_similarity_decreases_with_edit_distance():
    text = generate_text(400, 4)
    edited = [
        "".join(char if i % interval else "#" for i, char in enumerate(text))
        for interval in (400, 80, 20)
    ]
    similarities = [
        estimate_similarity(text, other)
        for other in [text, *edited, generate_text(400, 5)]
    ]
    assert (
        similarities == sorted(similarities, reverse=True)
        and similarities[0] == 1
        and similarities[-1] < 0.02
    )


def test_fingerprints_are_independent_of_batch_size(monkeypatch):
    text = pa.array([generate_text(200, 6)])
    expected = OrderMinHashConfig().fingerprints(text)
    monkeypatch.setattr(fingerprints, "RANKS_AT_ONCE", 1)
    assert OrderMinHashConfig().fingerprints(text) == expected


def test_fingerprints_edge_case_rows_without_a_shuffle(spark):
    long_text = generate_text(150_000, 7)
    pairs = [
        (None, ""),
        ("a", "b"),
        ("é𝄞", "é𝄞"),
        ("é𝄞", "é𝄞"),
        (long_text, long_text[:600_000] + generate_text(75_000, 8)),
    ]
    df = make_df(spark, "text string, other string, fingerprint int", pairs)
    result_df = with_fingerprint(with_fingerprint(df), "other", "second")
    *short_text_scores, (half_changed_score,) = rows(
        result_df, fingerprint_similarity("fingerprint", "second")
    )
    assert (
        short_text_scores == [(1.0,), (0.0,), (1.0,), (1.0,)]
        and half_changed_score < 0.8
    )
    assert result_df.columns == [
        "text",
        "other",
        "fingerprint",
        "second",
    ] and "Exchange" not in physical_plan(result_df)
    assert rows(with_fingerprint(make_texts_df(spark, []))) == []
