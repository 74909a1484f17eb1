"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

Recompression yields about one anchor symbol per ten word windows. If an anchor occurs only once in the corpus,
its windows are guaranteed to be unique. Windows with a shared anchor, and the few with no anchor, are then
verified using 96-bit digests of all their words.

Both steps look for unique keys rather than duplicates. A unique key keeps its position through the aggregation,
so no join back is needed, and partial aggregation reduces even a passage found in a third of all documents to
one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.hashing import mix64, rolling_hashes
from signalyard.llm.recompression import NO_ANCHOR, select_window_anchors
from signalyard.llm.rows import (
    TEXT_KEY_COLUMNS,
    alias_columns,
    packed,
    build_text_key,
    unpack_columns,
)
from signalyard.llm.tasks import (
    chunks,
    list_array,
    prepare_workers,
    struct_array,
    chunked_text_udf,
)
from signalyard.llm.words import PADDING, Words
from signalyard.operators.parsing import with_pushdown_barrier
from signalyard.workspace import scratch_tables, spill

MAX_WINDOW = 2**16 - 1

_POSITION_SCHEMA = "key_id bigint, key_hash int, first int"
_REMOVAL_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, spans array<struct<first_word: int, n_words: int>>"


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any ``[start, stop)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _window_starts(
    words: Words, width: int, unique: pa.Array | None = None
) -> np.ndarray:
    """Return the start index of every window that fits within its text, excluding the runs in ``unique``."""
    n_words = len(words.starts)
    is_start = np.arange(n_words) + width <= np.repeat(words.bounds[1:], words.counts)
    if unique is not None:
        run_starts, run_lengths = (
            field.to_numpy() for field in unique.flatten().flatten()
        )
        run_starts = run_starts + np.repeat(
            words.bounds[:-1], pc.list_value_length(unique).fill_null(0)
        )
        is_start &= ~_coverage_mask(run_starts, run_starts + run_lengths, n_words)
    return np.flatnonzero(is_start)


def _position_columns(
    docs: pa.RecordBatch, words: Words, starts: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    doc_idx = np.searchsorted(words.bounds, starts, side="right") - 1
    return {
        **{name: docs[name].take(doc_idx) for name in TEXT_KEY_COLUMNS},
        "first": (starts - words.bounds[doc_idx]).astype(np.int32),
    }


def _extract_anchors(docs: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return one row per anchor, with the run of consecutive windows that selected it."""
    words = Words.of(docs["text"])
    symbols, anchor_idx = select_window_anchors(words.hashes(), width)
    starts = _window_starts(words, width)
    starts = starts[anchor_idx[starts] != NO_ANCHOR]
    run_offsets = np.flatnonzero(np.diff(anchor_idx[starts], prepend=NO_ANCHOR))
    run_lengths = np.diff(run_offsets, append=len(starts)).astype(np.int32)
    run_symbols = symbols[anchor_idx[starts[run_offsets]]].view(np.int64)
    return pa.record_batch(
        {
            "symbol": run_symbols,
            **_position_columns(docs, words, starts[run_offsets]),
            "windows": run_lengths,
        }
    )


def _extract_candidate_windows(docs: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return one row per window that the anchor pass did not prove unique."""
    words = Words.of(docs["text"])
    starts = _window_starts(words, width, docs["unique"])
    hashes = words.hashes()
    digest = rolling_hashes(hashes, width)[starts].view(np.int64)
    checksum = (rolling_hashes(mix64(hashes), width)[starts] >> 32).astype(np.int32)
    return pa.record_batch(
        {"digest": digest, "check": checksum, **_position_columns(docs, words, starts)}
    )


def _remove_repeated_spans(texts: pa.Array, unique: pa.Array, width: int) -> pa.Array:
    words = Words.of(texts)
    repeat_starts = _window_starts(words, width, unique)
    doc_idx = np.searchsorted(words.bounds, repeat_starts, side="right") - 1
    is_new_span = (np.diff(repeat_starts, prepend=0) > width) | (
        np.diff(doc_idx, prepend=-1) > 0
    )
    starts, stops, doc_idx = (
        repeat_starts[is_new_span],
        repeat_starts[np.roll(is_new_span, -1)] + width,
        doc_idx[is_new_span],
    )

    # Remove each span with its trailing whitespace, or with its leading whitespace if it ends the text.
    text_ends = words.text_offsets[1:] - len(PADDING)
    at_end = stops == words.bounds[doc_idx + 1]
    at_start = starts == words.bounds[doc_idx]
    prev_ends = np.where(at_start, words.text_offsets[doc_idx], words.ends[starts - 1])
    byte_starts = np.where(at_end, prev_ends, words.starts[starts])
    byte_stops = np.where(
        at_end, text_ends[doc_idx], words.starts.take(stops, mode="clip")
    )
    boundaries = np.sort(
        np.concatenate([words.text_offsets, text_ends, byte_starts, byte_stops])
    )
    output_bytes = words.data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(doc_idx, weights, len(texts)).astype(np.int64)

    byte_lists = list_array(
        text_ends - words.text_offsets[:-1] - sum_per_text(byte_stops - byte_starts),
        output_bytes,
    )
    spans = struct_array(
        first_word=(starts - words.bounds[doc_idx]).astype(np.int32),
        n_words=(stops - starts).astype(np.int32),
    )
    return struct_array(
        text=pa.StringArray.from_buffers(
            len(texts), byte_lists.offsets.buffers()[1], pa.py_buffer(output_bytes)
        ),
        n_words=words.counts,
        n_removed=sum_per_text(stops - starts),
        spans=list_array(sum_per_text(None), spans),
    )


def _scan(
    texts: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            transform(batch[chunk])
            for batch in batches
            for chunk in chunks(batch["text"])
        )

    return texts.mapInArrow(map_chunks, schema)


def _filter_single_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    position_aggs = [F.min(name).alias(name) for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("times"), *position_aggs)
        .filter("times = 1")
        .drop("times", *keys)
    )


def _collect_unique_windows_per_text(positions_df: DataFrame) -> DataFrame:
    """Collect each text's runs of unique windows into a list, whose size is bounded by the text length."""
    by_text = positions_df.repartition(*TEXT_KEY_COLUMNS).groupBy(*TEXT_KEY_COLUMNS)
    return by_text.agg(F.collect_list(F.struct("first", "windows")).alias("unique"))


def _find_unique_windows(texts: DataFrame, width: int) -> DataFrame:
    with scratch_tables(texts.sparkSession) as materialize:
        anchors_df = _scan(
            texts,
            partial(_extract_anchors, width=width),
            f"symbol bigint, {_POSITION_SCHEMA}, windows int",
        )
        unique_by_anchor_df = materialize(
            _collect_unique_windows_per_text(
                _filter_single_occurrences(anchors_df, "symbol")
            )
        )
        candidates_df = _scan(
            texts.join(unique_by_anchor_df, list(TEXT_KEY_COLUMNS), "left"),
            partial(_extract_candidate_windows, width=width),
            f"digest bigint, check int, {_POSITION_SCHEMA}",
        )
        unique_by_digest_df = _collect_unique_windows_per_text(
            _filter_single_occurrences(candidates_df, "digest", "check").withColumn(
                "windows", F.lit(1)
            )
        )
        by_text = unique_by_anchor_df.unionByName(unique_by_digest_df).groupBy(
            *TEXT_KEY_COLUMNS
        )
        return spill(by_text.agg(F.flatten(F.collect_list("unique")).alias("unique")))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words must match exactly, but the whitespace between them is ignored. Repeats within a single text count, and
    all occurrences are removed, including the first. The remaining text keeps its original whitespace. Adds
    ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, a list of ``(first_word, n_words)`` with
    zero-based word indices.

    No rows are dropped. Null texts stay null and have zero words, and texts shorter than the window are unchanged.
    The integer id is only used for partitioning, so it may be null or duplicated; duplicate rows count as repeats.
    Existing columns with the same names as the three outputs are replaced. Long texts are searched in full, and
    empty input produces empty output.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"a window has 1 to {MAX_WINDOW} words")
    prepare_workers(docs.sparkSession)
    join_key = build_text_key(id_column, text_column)
    unique_df = _find_unique_windows(
        docs.select(*alias_columns(**join_key, text=F.col(text_column))), window
    )
    text = F.col("row")[text_column]
    removal_result = chunked_text_udf(
        partial(_remove_repeated_spans, width=window), _REMOVAL_RESULT_SCHEMA
    )(text, "unique")
    return unpack_columns(
        with_pushdown_barrier(
            packed(docs, **join_key).join(unique_df, list(TEXT_KEY_COLUMNS), "left"),
            cut=removal_result,
        ),
        **{text_column: F.when(text.isNotNull(), F.col("cut.text"))},
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
        removed_spans=F.col("cut.spans"),
    )
