"""Tokenize batches of texts into flat word arrays. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.llm.hashing import GOLDEN_GAMMA, mix64
from signalyard.llm.tasks import counts_to_offsets, enumerate_groups

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Appended to each text so that words never span texts and an eight-byte read from any text byte stays in bounds.
PADDING = b" " * 8

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text_column: str) -> Column:
    """Count the words in ``text_column``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_column, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def normalize_whitespace(text_column: str) -> Column:
    """Collapse each run of ASCII whitespace in ``text_column`` to a single space and trim the result."""
    return F.trim(
        F.regexp_replace(text_column, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


def to_byte_buffer(
    texts: pa.Array, padding: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, each followed by ``padding``, and their offsets."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), padding, b""
    )
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def pack_bytes_to_uint64(
    data: np.ndarray, starts: np.ndarray | slice, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack up to eight bytes at each offset in ``starts`` into a uint64. ``data`` must be padded."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


@dataclass(frozen=True)
class Words:
    """Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has the words ``bounds[t]`` up to ``bounds[t + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = to_byte_buffer(texts, PADDING)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            pack_bytes_to_uint64(self.data, self.starts, lengths)
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        long_word_index, chunk_index = enumerate_groups(extra_chunk_counts)
        word_index = long_words[long_word_index]
        byte_offset = 8 * (chunk_index + 1)
        chunks = pack_bytes_to_uint64(
            self.data,
            self.starts[word_index] + byte_offset,
            lengths[word_index] - byte_offset,
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks ^ mix64(byte_offset)),
            counts_to_offsets(extra_chunk_counts)[:-1],
        )
        return hashes
