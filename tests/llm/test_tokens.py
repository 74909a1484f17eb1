import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from signalyard.llm import tokenizing
from signalyard.llm.token_counts import count_tokens
from signalyard.llm.tokenizing import Tokenizer
from tests.llm.corpus import generate_text, make_texts_df
from tests.support import assert_rows_equal, make_df, rows

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  spaced,\tbadly .\r\n'll",
    "a<|endoftext|>b <s> </s> <|ENDOFTEXT|>",
    "ΟΔΟΣ İ e\u0301 \u0301x\xa0y\u2003z\x1c𝄞\x00",
    generate_text(2000, 1, "de"),
]


def reference_token_ids(filename, texts):
    path = str(Path(os.environ["TOKENIZER_DIR"], filename))
    if filename.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    return [
        encoding.ids
        for encoding in tokenizers.Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("remembered", [0, 10**6])
@pytest.mark.parametrize("file", [PIECES, WORDS, BYTES])
def test_token_ids_match_reference_with_and_without_word_cache(
    file, remembered, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", remembered)
    tokenizer = Tokenizer.from_file(file)
    for texts in (
        EDGE_CASE_TEXTS[:3],
        EDGE_CASE_TEXTS,
        [generate_text(500, 2, "de"), *reversed(EDGE_CASE_TEXTS)],
    ):
        expected = reference_token_ids(file, [text or "" for text in texts])
        assert (
            tokenizer.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected
        )


def test_per_word_encoding_matches_reference_on_random_strings():
    rng = random.Random(1)
    fragments = [*"aZs.,.,'!@[`{1 \n\x0b\x1fé\u0301Σ\xa0", "'ll", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert Tokenizer.from_file(WORDS).encode(
        pa.array(texts)
    ).to_pylist() == reference_token_ids(WORDS, texts)


def test_token_counts_match_reference_on_edge_case_rows(spark, as_if_large):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (3, "another"),
        (None, generate_text(40_000, 3)),
    ]
    texts = [text or "" for _, text in records]
    byte_lengths = [len(text.encode()) for text in texts]
    expected = zip(
        [doc_id for doc_id, _ in records],
        byte_lengths,
        map(len, reference_token_ids(PIECES, texts)),
    )
    docs = make_df(spark, "doc_id long, text string, digest int, n_tokens int", records)
    assert_rows_equal(
        count_tokens(docs, Tokenizer.from_file(PIECES)).drop("cached"), list(expected)
    )


def test_encodes_only_distinct_cache_misses_and_caches_per_tokenizer(spark, out):
    def run(filename, *texts):
        counts_df = count_tokens(
            make_texts_df(spark, texts),
            Tokenizer.from_file(filename),
            out,
            normalise=F.lower,
        )
        return [cached for *_, cached in sorted(rows(counts_df))], spark.read.parquet(
            out
        ).count()

    assert run(PIECES, "one", "One", "two") == ([False, False, False], 2)
    assert run(PIECES, "TWO", "three") == ([True, False], 3)
    assert run(PIECES, "three") == ([True], 3)
    assert run(WORDS, "three") == ([False], 4)


def test_empty_input_returns_no_counts(spark):
    assert (
        rows(count_tokens(make_texts_df(spark, []), Tokenizer.from_file(PIECES))) == []
    )
