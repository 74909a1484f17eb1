"""Tests that Python workers release memory after finishing their work."""

import time

import pyarrow as pa

from signalyard.llm import tokenizing
from signalyard.llm.tasks import prepare_workers, chunked_text_udf
from tests.support import evaluate_expression


def test_arrow_uses_system_allocator_in_workers(spark):
    prepare_workers(spark)
    allocator_udf = chunked_text_udf(
        lambda texts: pa.array([pa.default_memory_pool().backend_name] * len(texts)),
        "string",
    )
    assert evaluate_expression(spark, allocator_udf("x"), ["a"]) == ["system"]


def test_idle_worker_evicts_cached_tokenizer_and_reloads_it(monkeypatch):
    monkeypatch.setattr(tokenizing, "IDLE_S", 0.05, raising=False)
    tokenizer = tokenizing.Tokenizer.from_file("word_bpe_49k.json")
    texts = pa.array(["some words, some more"])
    token_ids = tokenizer.encode(texts)
    deadline = time.monotonic() + 5
    while tokenizing._get_encoder.cache_info().currsize and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not tokenizing._get_encoder.cache_info().currsize
    assert tokenizer.encode(texts).equals(token_ids)
