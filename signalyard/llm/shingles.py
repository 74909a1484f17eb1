"""Word shingle sets, their MinHash sketches, and approximate and exact Jaccard comparisons."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalyard.llm.hashing import permutation_multipliers, rolling_hashes
from signalyard.llm.tasks import chunks, struct_array
from signalyard.llm.words import Words

# Number of MinHash tokens per signature. A few bits per token are enough for a fast comparison (b-bit MinHash).
SKETCH_TOKENS = 128
TOKEN_BYTES = 4
BITS_PER_TOKEN = 4

SKETCH_SCHEMA = "digest binary, size int, tokens binary, planes binary, bits bigint"

SHINGLE_BATCH_SIZE = 1024
ROW_BATCH_SIZE = 32
MAX_BATCH_CELLS = 2**20


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's lowercase shingles.

    A text with fewer than ``width`` words is treated as a single shingle.
    """
    words = Words.of(pc.utf8_lower(texts))
    word_hashes = words.hashes()
    shingles = rolling_hashes(word_hashes, width)
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < width:
            sets.append(rolling_hashes(word_hashes[start:stop], stop - start))
        else:
            sorted_shingles = np.sort(shingles[start : stop - width + 1])
            sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
    return sets


def sketches(texts: pa.Array, width: int, seed: int) -> pa.Array:
    """Compute a MinHash sketch for each text.

    A sketch holds the shingle set's ``digest`` (null if empty) and ``size``, the MinHash ``tokens`` and their bit
    ``planes``. ``bits`` is the prefix of the first plane: one bit from each of 64 tokens.
    """
    sets = compute_shingle_sets(texts, width)
    multipliers = permutation_multipliers(SKETCH_TOKENS, seed)[:, None]
    min_hashes = np.full((len(sets), SKETCH_TOKENS), np.iinfo(np.uint64).max)
    for row, shingles in zip(min_hashes, sets):
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            np.minimum(
                row,
                (multipliers * shingles[start : start + SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
                out=row,
            )
    tokens = min_hashes.astype("<u4")
    planes = np.hstack(
        [np.packbits(tokens & (1 << bit) > 0, axis=1) for bit in range(BITS_PER_TOKEN)]
    )
    digests = [
        hashlib.blake2b(shingles, digest_size=16).digest() if shingles.size else None
        for shingles in sets
    ]
    return struct_array(
        digest=pa.array(digests, pa.binary()),
        size=np.array([len(shingles) for shingles in sets], np.int32),
        tokens=pa.array([row.tobytes() for row in tokens]),
        planes=pa.array([row.tobytes() for row in planes]),
        bits=planes.view(np.int64)[:, 0],
    )


def agreeing_sketches(
    members: pa.StructArray, least_agreement: int
) -> Callable[[slice, slice], np.ndarray]:
    """Build a matcher for pairs of members whose ``planes`` agree on at least ``least_agreement`` tokens."""
    flat_planes = np.frombuffer(
        b"".join(members.field("planes").to_pylist()), np.uint64
    )
    planes = (
        flat_planes.reshape(len(members), BITS_PER_TOKEN, -1).transpose(1, 2, 0).copy()
    )

    def match_pairs(rows: slice, columns: slice) -> np.ndarray:
        left = planes[..., rows, None]
        right = planes[..., None, columns]
        matches = []
        for start in range(0, left.shape[2], ROW_BATCH_SIZE):
            mismatches = np.bitwise_or.reduce(
                left[:, :, start : start + ROW_BATCH_SIZE] ^ right
            )
            matches.append(
                np.bitwise_count(mismatches).sum(axis=0, dtype=np.uint8)
                <= SKETCH_TOKENS - least_agreement
            )
        return np.concatenate(matches)

    return match_pairs


def _intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray], is_self_join: bool
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices.

    Only shingles that occur in multiple sets are counted, so the result for a set paired with itself is not valid.
    """
    sets = left if is_self_join else left + right
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(left), len(right)))
    n_shared = np.count_nonzero(is_first[is_shared])
    batch_size = max(1, MAX_BATCH_CELLS // len(sets))
    for start in range(0, n_shared, batch_size):
        batch = slice(*np.searchsorted(columns, [start, start + batch_size]))
        incidence = np.zeros((len(sets), min(batch_size, n_shared - start)), np.float32)
        incidence[set_ids[batch], columns[batch] - start] = 1
        intersections += incidence[: len(left)] @ incidence[-len(right) :].T
    return intersections


def similar_texts(
    members: pa.StructArray, width: int, threshold: float
) -> Callable[[slice, slice], np.ndarray]:
    """Build a matcher for pairs of members whose full ``text`` has a Jaccard similarity of at least ``threshold``."""
    texts = members.field("text")
    sets = [
        shingles
        for chunk in chunks(texts)
        for shingles in compute_shingle_sets(texts[chunk], width)
    ]
    sizes = np.array([len(shingles) for shingles in sets])

    def match_pairs(rows: slice, columns: slice) -> np.ndarray:
        intersections = _intersection_sizes(sets[rows], sets[columns], rows == columns)
        return (
            intersections / (sizes[rows, None] + sizes[columns] - intersections)
            >= threshold
        )

    return match_pairs
