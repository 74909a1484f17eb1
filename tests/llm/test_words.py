import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as some

from signalyard.llm.hashing import mix64, rolling_hashes
from signalyard.llm.rows import stratified_sample
from signalyard.llm.tasks import chunks
from signalyard.llm.words import Words, normalize_whitespace, word_count
from tests.llm.corpus import split_words
from tests.support import assert_rows_equal, evaluate_expression, make_df, rows

TEXTS_STRATEGY = some.lists(
    some.none() | some.text("ab \t\n\x0b\x0c\r\x00\x1c\xa0é𝄞", max_size=60),
    min_size=1,
    max_size=6,
)


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None)
def test_words_match_regex_split_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    variants = ["a" * 40] + [
        "a" * position + "b" + "a" * (39 - position) for position in range(40)
    ]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 41


def test_rolling_hashes_are_equal_iff_windows_are_equal():
    symbols = np.random.default_rng(0).integers(2, size=3000)
    windows = [tuple(symbols[start : start + 11]) for start in range(2990)]
    hashes = rolling_hashes(mix64(symbols), 11)
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "fgh", "i"])
    assert [(chunk.start, chunk.stop) for chunk in chunks(texts, 5)] == [
        (0, 3),
        (3, 5),
        (5, 7),
    ]


def test_column_functions_use_consistent_word_boundaries(spark):
    texts = [None, "", " \n", "\ta  b\x0bc \r\n d\xa0e "]
    assert evaluate_expression(spark, word_count("x"), texts) == [0, 0, 0, 4]
    assert evaluate_expression(spark, normalize_whitespace("x"), texts) == [
        None,
        "",
        "",
        "a b c d\xa0e",
    ]


def test_stratified_sample_keeps_rare_class_and_is_independent_of_partitioning(spark):
    df = make_df(
        spark,
        "id long, label string",
        enumerate(["common"] * 5000 + ["rare"] * 7 + [None] * 9),
    )
    sample_df = stratified_sample(df, "label", 40, seed=1)
    assert_rows_equal(sample_df.groupBy("label").count(), [("common", 20), ("rare", 7)])
    assert_rows_equal(
        stratified_sample(df.repartition(3), "label", 40, seed=1), rows(sample_df)
    )
