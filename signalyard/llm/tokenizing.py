"""Wrappers for using ``tokenizers`` and ``sentencepiece`` tokenizer files in Spark tasks."""

from __future__ import annotations

import hashlib
import os
import threading
import uuid
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from signalyard.llm.tasks import list_array
from signalyard.llm.words import to_byte_buffer

FOLDER_VARIABLE = "TOKENIZER_DIR"
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Size limit of each worker's word-to-ids cache. Once it is full, uncached words are re-encoded in every batch.
REMEMBERED_BYTES = 64 * 2**20
WORDS_PER_CALL = 128

# Idle timeout in seconds, after which a worker evicts its tokenizer and word cache to free memory for other jobs.
IDLE_S = 3.0

_ID_LISTS = pa.list_(pa.uint32())
_SPACING_PROBE = " It's  a\tprobe,\r\n of 12 spaces . \n\nÉtude\x0b'll\x0cend, e.g.,it's... the end. "

Encoder = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a tokenizer file, serialized with each task so executors do not need a copy of the file."""

    library: str
    content: bytes = field(repr=False, compare=False)
    identity: uuid.UUID = field(default_factory=uuid.uuid4, repr=False)

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """Read a ``.json`` or ``.model`` file. Relative paths are resolved against ``$TOKENIZER_DIR`` if it is set."""
        file = Path(os.environ.get(FOLDER_VARIABLE, ""), path)
        if file.suffix not in LIBRARIES:
            raise ValueError(
                f"a tokenizer file ends in {' or '.join(LIBRARIES)}, unlike {path}"
            )
        return cls(LIBRARIES[file.suffix], file.read_bytes())

    @property
    def version(self) -> str:
        """A digest of everything that determines the token ids: the file contents, library and library version."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids without adding special tokens, truncating or padding. Null is treated as empty."""
        with _idle_evictor:
            return _get_encoder(self)(texts.fill_null("").cast(pa.string()))


class _IdleEvictor:
    """Evicts the cached encoder after ``IDLE_S`` seconds outside a ``with`` block."""

    _timer: threading.Timer | None = None

    def __enter__(self) -> None:
        if self._timer:
            self._timer.cancel()

    def __exit__(self, *_: object) -> None:
        self._timer = timer = threading.Timer(IDLE_S, self._release)
        timer.daemon = True
        timer.start()

    @staticmethod
    def _release() -> None:
        _get_encoder.cache_clear()
        pa.default_memory_pool().release_unused()


_idle_evictor = _IdleEvictor()


@lru_cache(maxsize=1)
def _get_encoder(tokenizer: Tokenizer) -> Encoder:
    """Load the encoder, cached per worker so that it is reused across a job's tasks."""
    if tokenizer.library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
        return lambda texts: pa.array(
            [processor.encode(text) for text in texts.to_pylist()], _ID_LISTS
        )
    model = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    model.no_truncation()
    model.no_padding()

    def encode_full_texts(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [
                model.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ],
            _ID_LISTS,
        )

    probes = pa.array(
        [
            _SPACING_PROBE,
            *(token.content for token in model.get_added_tokens_decoder().values()),
        ]
    )
    word_encoder = _WordCachingEncoder(model)
    return (
        word_encoder
        if word_encoder(probes).equals(encode_full_texts(probes))
        else encode_full_texts
    )


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split on whitespace, and between a letter and a following period or comma.

    Leaving that punctuation attached would triple the number of distinct words.
    """
    data, offsets = to_byte_buffer(texts, b" ")
    punctuation_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_chars = data[punctuation_idx - 1] | 0x20
    split_idx = punctuation_idx[(prev_chars >= ord("a")) & (prev_chars <= ord("z"))]
    offsets = (offsets + np.searchsorted(split_idx, offsets)).astype(np.int32)
    spaced_buffer = pa.py_buffer(np.insert(data, split_idx, ord(" ")))
    return pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), spaced_buffer)
    )


class _WordCachingEncoder:
    """Encodes each distinct word once. Only used when a probe shows that the tokenizer encodes words independently."""

    def __init__(self, model: tokenizers.Tokenizer) -> None:
        self._model = model
        self._known = pa.schema({"word": pa.string(), "ids": _ID_LISTS}).empty_table()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = _split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        # Probe the cached words against the batch, so the hash table is built on the smaller side.
        match_idx = pc.index_in(self._known["word"], value_set=distinct_words)
        hit_idx = match_idx.drop_null().to_numpy()
        miss_idx = np.flatnonzero(
            np.bincount(hit_idx, minlength=len(distinct_words)) == 0
        )
        new_words = distinct_words.take(miss_idx)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(match_idx.is_valid()).chunks, new_ids]
        )
        if miss_idx.size and self._known.nbytes < REMEMBERED_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": new_ids})]
            )
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        counts = np.zeros(len(words), np.int64)
        ids = array("I")
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words.slice(start, WORDS_PER_CALL).to_pylist()
            encoded = self._model.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts[start : start + len(batch)] = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            ids.extend(encoded.ids)
        return list_array(counts, np.array(ids, np.uint32))
