"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample. Inference classifies every byte of every text without a shuffle, and
a document's probabilities are the mean over its bytes. Long texts are split into segments that are processed in
parallel. The segments overlap so that both directions have some context before they classify a byte.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import first_matching_label
from signalyard.llm.gru import BATCH_SIZE, PAD, ByteGru, train_gru
from signalyard.llm.rows import (
    alias_columns,
    packed,
    stratified_sample,
    prefiltered_anti_join,
    build_text_key,
    unpack_columns,
)
from signalyard.llm.tasks import (
    enumerate_groups,
    prepare_workers,
    struct_array,
    chunked_text_udf,
)
from signalyard.llm.words import to_byte_buffer
from signalyard.operators.parsing import with_pushdown_barrier
from signalyard.sources import lake
from signalyard.workspace import scratch_tables, spill

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# With much longer segments, the hidden state keeps predicting a language well after the text has switched.
SEGMENT_BYTES = 384
CONTEXT_BYTES = 64
INFERENCE_BATCH_SIZE = 768

# Each training step backpropagates through a new batch of windows of this length.
TRAINING_WINDOW_BYTES = 64

# After training, this many passages per language are used to calibrate the typical score at each of these lengths.
CALIBRATION_SAMPLES = 32
CALIBRATION_BYTES = (1, 4, 16, 64, 512)


def _to_padded_columns(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a padded matrix with one column per byte range."""
    positions = starts + np.arange((stops - starts).max())[:, None]
    return np.where(positions < stops, data.take(positions, mode="clip"), np.int16(PAD))


def predict_mean_probabilities(network: ByteGru, texts: pa.Array) -> np.ndarray:
    """Return a ``(text, language)`` matrix of probabilities averaged over all byte positions."""
    data, offsets = to_byte_buffer(texts)
    text_idx, segment_idx = enumerate_groups(-(-np.diff(offsets) // SEGMENT_BYTES))
    starts = offsets[text_idx] + segment_idx * SEGMENT_BYTES
    read_from = np.maximum(starts - CONTEXT_BYTES, offsets[text_idx])
    read_to = np.minimum(starts + SEGMENT_BYTES + CONTEXT_BYTES, offsets[text_idx + 1])
    sums = np.zeros((len(texts), len(network.bias)))
    by_length = np.argsort(read_to - read_from)
    for batch in np.array_split(
        by_length, math.ceil(len(text_idx) / INFERENCE_BATCH_SIZE)
    ):
        byte_probs = network.probabilities(
            _to_padded_columns(data, read_from[batch], read_to[batch])
        )
        positions = (read_from - starts)[batch] + np.arange(len(byte_probs))[:, None]
        segment_mask = ((positions >= 0) & (positions < SEGMENT_BYTES)).astype(
            byte_probs.dtype
        )
        np.add.at(
            sums, text_idx[batch], np.einsum("tcs,ts->sc", byte_probs, segment_mask)
        )
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), np.finfo(float).tiny)


@dataclass(frozen=True)
class LanguageIdModel:
    """A small network and the language of each output class. ``languages`` may be empty.

    usual_scores: ``(language, length)`` matrix of median scores for passages of each length in ``CALIBRATION_BYTES``.
    """

    languages: tuple[str, ...] = ()
    network: ByteGru | None = None
    usual_scores: np.ndarray | None = None

    def predict(self, texts: pa.Array) -> pa.Array:
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        baseline = np.zeros(len(texts))
        valid_idx = np.flatnonzero(pc.match_substring_regex(texts, LETTER_PATTERN))
        if self.languages and valid_idx.size:
            probabilities = predict_mean_probabilities(
                self.network, texts.take(valid_idx)
            )
            best = probabilities.argmax(axis=1)
            lengths = np.asarray(pc.binary_length(texts))[valid_idx]
            language[valid_idx], score[valid_idx] = np.array(self.languages, object)[
                best
            ], probabilities.max(axis=1)
            baseline[valid_idx] = self.usual_scores[
                best, np.searchsorted(CALIBRATION_BYTES, lengths, "right") - 1
            ]
        return struct_array(
            language=pa.array(language, pa.string()), score=score, usual=baseline
        )


def _sample_windows(
    sample: DataFrame, sizes: dict[str, int], count: int, length: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample at least ``count`` windows per language at random offsets; return them shuffled, with class labels."""
    size = F.octet_length("text")
    language_bytes = F.create_map(
        *(F.lit(item) for pair in sizes.items() for item in pair)
    )
    draws = F.explode(
        F.sequence(F.lit(1), F.ceil(size / language_bytes[F.col("language")] * count))
    )
    draws_df = sample.withColumn("draw", draws).withColumn(
        "draw", F.xxhash64("id", size, "draw", F.lit(length))
    )
    start = F.pmod("draw", F.greatest(size - length + 1, F.lit(1))) + 1
    window = F.substring(F.col("text").cast("binary"), start, length).alias("window")
    table = draws_df.select("draw", "language", window).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return table["window"].combine_chunks(), np.asarray(
        pc.index_in(table["language"], pa.array(sizes.keys()))
    )


def train_language_id_model(
    docs: DataFrame,
    max_examples: int = 8000,
    units: int | None = None,
    steps: int | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageIdModel:
    """Train a model on the full texts of at most ``max_examples`` rows, sampled equally per language.

    The executors sample the windows for all ``steps`` uniformly from these texts. By default, ``steps`` and the
    hidden ``units`` per direction grow with the number of languages. Rows without a language or without any
    letters are ignored; if none remain, the model has no languages. The id is only used for sampling.
    Training is deterministic for the same rows and seed.
    """
    labelled_df = docs.select(
        *alias_columns(
            id=F.col(id_column),
            text=F.col(text_column),
            language=F.col(language_column),
        )
    )
    with scratch_tables(docs.sparkSession) as store:
        sample = store(
            stratified_sample(
                labelled_df.filter(F.col("text").rlike(LETTER_PATTERN)),
                "language",
                max_examples,
                seed,
            )
        )
        sizes = dict(
            sorted(
                sample.groupBy("language").agg(F.sum(F.octet_length("text"))).collect()
            )
        )
        if not sizes:
            return LanguageIdModel()
        units, steps = units or 8 * math.ceil(
            math.sqrt(len(sizes)) / 2
        ), steps or 120 + 20 * len(sizes)
        windows, labels = _sample_windows(
            sample,
            sizes,
            math.ceil(steps * BATCH_SIZE / len(sizes)),
            TRAINING_WINDOW_BYTES,
        )
        passages, passage_labels = _sample_windows(
            sample, sizes, CALIBRATION_SAMPLES, CALIBRATION_BYTES[-1]
        )
    data, offsets = to_byte_buffer(windows)
    network = train_gru(
        _to_padded_columns(data, offsets[:-1], offsets[1:]), labels, units, steps, seed
    )

    def median_score(language: int, length: int) -> float:
        language_passages = passages.filter(passage_labels == language)[
            :CALIBRATION_SAMPLES
        ]
        return np.median(
            predict_mean_probabilities(
                network, pc.binary_slice(language_passages, 0, length)
            )[:, language]
        )

    baseline_scores = [
        [median_score(language, length) for length in CALIBRATION_BYTES]
        for language in range(len(sizes))
    ]
    return LanguageIdModel(tuple(sizes), network, np.array(baseline_scores))


def _predict_language(
    docs: DataFrame, model: LanguageIdModel, text_column: str
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    predict = chunked_text_udf(
        model.predict, "language string, score double, usual double", 2**20
    )
    return with_pushdown_barrier(
        packed(docs, text=F.col(text_column)), guess=predict("text")
    )


def with_language(
    docs: DataFrame, model: LanguageIdModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and its probability ``score``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties resolve to the first language in code point order. All rows are preserved, including
    duplicates, and there is no shuffle. Existing columns with the output names are overwritten. All bytes of a
    long text are weighted equally, and empty input gives empty output.
    """
    return unpack_columns(
        _predict_language(docs, model, text_column),
        lang_pred=F.col("guess.language"),
        score=F.col("guess.score"),
    )


def with_rejection_reason(
    docs: DataFrame,
    model: LanguageIdModel,
    min_share: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add the :func:`with_language` columns and a ``rejection`` reason: ``undetermined``, ``mixed`` or null.

    A text is mixed if its score is below ``min_share`` times the median for clean texts of that language and
    length. A fixed threshold would also reject clean texts when there are many languages, or similar ones.
    """
    language, score, baseline = (
        F.col("guess")[name] for name in ("language", "score", "usual")
    )
    rejection = first_matching_label(
        {
            "undetermined": language == UNDETERMINED,
            "mixed": score < min_share * baseline,
        }
    )
    return unpack_columns(
        _predict_language(docs, model, text_column),
        lang_pred=language,
        score=score,
        rejection=rejection,
    )


def filter_identified(
    docs: DataFrame,
    model: LanguageIdModel,
    min_share: float = 0.5,
    rejected_dir: str | None = None,
) -> DataFrame:
    """Return the rows that :func:`with_rejection_reason` does not reject, unchanged.

    If ``rejected_dir`` is set, rejected rows are first written there with their reason. Only those rows are
    materialized, and inference still runs once per text.
    """
    scored_df = with_rejection_reason(
        packed(docs, text=F.col("text")), model, min_share
    )
    if not rejected_dir:
        return unpack_columns(scored_df.filter(F.isnull("rejection")))
    result_columns = {name: F.col(name) for name in ("lang_pred", "score", "rejection")}
    rejected_df = unpack_columns(
        scored_df.filter(F.isnotnull("rejection")), **result_columns
    )
    join_key = build_text_key("doc_id", "text")
    rejected_df.write.parquet(rejected_dir)
    rejected_keys = spill(
        lake.read_with_matching_schema(rejected_df, rejected_dir)
        .select(*alias_columns(**join_key))
        .distinct()
    )
    return unpack_columns(
        prefiltered_anti_join(packed(docs, **join_key), rejected_keys, *join_key)
    )
