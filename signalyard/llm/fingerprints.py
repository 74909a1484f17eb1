"""Locality-sensitive document fingerprints for edit distance: Order MinHash (Marçais et al., 2019).

Standard MinHash treats a text as a set, so it cannot detect reordered or repeated paragraphs. Order MinHash tags
each k-mer with its occurrence number, so repeats are counted. For each of several random permutations, it selects
the smallest few k-mers and hashes them in the order they appear in the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, bind_once
from signalyard.llm.hashing import combine, permutation_multipliers, mix64
from signalyard.llm.tasks import prepare_workers, chunked_text_udf
from signalyard.llm.words import PADDING, pack_bytes_to_uint64, to_byte_buffer

ENTRY_BYTES = 4

# Number of ranks held in memory at once. For long texts, the permutations are processed in batches.
RANKS_AT_ONCE = 2**17


@dataclass(frozen=True)
class OrderMinHashConfig:
    """Order MinHash parameters. Fingerprints are comparable only if they use the same configuration.

    kmer_bytes: the k-mer length in UTF-8 bytes, from 1 to 8.
    tuple_size: the number of k-mers per entry. Larger values increase sensitivity to reordering and edits.
    entries: the number of random permutations. Similarity error is inversely proportional to its square root.
    """

    kmer_bytes: int = 8
    tuple_size: int = 2
    entries: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.kmer_bytes <= 8 or min(self.tuple_size, self.entries) < 1:
            raise ValueError(
                "k-mers have 1 to 8 bytes, and tuple_size and entries are positive"
            )

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts, PADDING)
        multipliers = permutation_multipliers(self.entries, self.seed).astype(np.uint32)
        signatures = []
        for start, stop in pairwise(offsets.tolist()):
            kmers = self._numbered_kmers(data[start:stop])
            signature = np.zeros(self.entries, np.uint64)
            for positions in self._smallest_in_text_order(kmers, multipliers):
                signature = combine(signature, kmers[positions])
            signatures.append((signature >> 32).astype(">u4").tobytes().hex())
        return pa.array(signatures, pa.string())

    def _numbered_kmers(self, padded: np.ndarray) -> np.ndarray:
        """Hash each k-mer together with its occurrence number. A text shorter than k is treated as a single k-mer."""
        length = len(padded) - len(PADDING)
        count = max(1, length - self.kmer_bytes + 1)
        kmers = mix64(
            pack_bytes_to_uint64(padded, slice(count), min(length, self.kmer_bytes))
        )
        # Pack the position into the low 32 bits of the key, so a single sort groups each k-mer's occurrences in order.
        index = np.arange(count, dtype=np.uint64)
        keys = np.sort(kmers >> 32 << 32 | index)
        sorted_hashes = keys >> 32
        run_starts = index.copy()
        run_starts[1:] *= sorted_hashes[1:] != sorted_hashes[:-1]
        occurrence = np.empty_like(index)
        occurrence[keys.view(np.int64) & 0xFFFFFFFF] = index - np.maximum.accumulate(
            run_starts
        )
        return combine(kmers, occurrence)

    def _smallest_in_text_order(
        self, kmers: np.ndarray, multipliers: np.ndarray
    ) -> np.ndarray:
        """Return the positions of the smallest k-mers in ascending order, with one column per permutation."""
        hashes32 = (kmers >> 32).astype(np.uint32)
        selected = np.empty(
            (min(self.tuple_size, len(kmers)), len(multipliers)), np.int64
        )
        batch_size = max(1, RANKS_AT_ONCE // len(kmers))
        for start in range(0, len(multipliers), batch_size):
            ranks = multipliers[start : start + batch_size, None] * hashes32
            for positions in selected[:, start : start + batch_size]:
                positions[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), positions] = 0xFFFFFFFF
        return np.sort(selected, axis=0)


def with_fingerprint(
    docs: DataFrame,
    text_column: str = "text",
    name: str = "fingerprint",
    config: OrderMinHashConfig = OrderMinHashConfig(),
) -> DataFrame:
    """Add a column ``name`` with the hex-encoded fingerprint of each text, without a shuffle.

    All rows are preserved, including duplicates, and identical texts have identical fingerprints. Null text is
    treated as empty. An existing ``name`` column is replaced. Long texts are not truncated, and empty input
    produces empty output.
    """
    prepare_workers(docs.sparkSession)
    return docs.withColumn(
        name, chunked_text_udf(config.fingerprints, "string")(text_column)
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching fingerprint entries: 1 for identical texts, near 0 for unrelated ones."""

    def compute_match_fraction(pair: Column) -> Column:
        def is_equal(pos: Column) -> Column:
            return F.substring(pair[0], pos, ENTRY_BYTES) == F.substring(
                pair[1], pos, ENTRY_BYTES
            )

        starts = F.sequence(F.lit(1), F.length(pair[0]), F.lit(ENTRY_BYTES))
        return F.size(F.filter(starts, is_equal)) / F.size(starts)

    return bind_once(F.array(F.unhex(left), F.unhex(right)), compute_match_fraction)
