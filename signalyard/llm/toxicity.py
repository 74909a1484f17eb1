"""Toxicity scoring as expected severity, using ordinal regression on sparse word features.

A text's features are its lowercase words and their stems, which generalize to inflections missing from the
labelled data. Spark counts them over a bounded sample of labelled texts to select the cues: features that are
significantly more frequent in toxic texts. The regression learns a weight per cue, and scoring needs no shuffle.

Clean texts also contain occasional cues, so summing over a whole text would mostly measure its length. Instead,
each word incurs a small length penalty and a text is scored by its highest-scoring passage (maximum subarray).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.hashing import mix64
from signalyard.llm.ordinal import OrdinalModel, CooMatrix, fit_ordinal
from signalyard.llm.rows import alias_columns, packed, stratified_sample, unpack_columns
from signalyard.llm.tasks import (
    list_array,
    prepare_workers,
    struct_array,
    chunked_text_udf,
)
from signalyard.llm.words import Words, pack_bytes_to_uint64
from signalyard.operators.parsing import with_pushdown_barrier
from signalyard.workspace import scratch_tables

PUNCTUATION_PATTERN = r"[^\p{L}\p{M}\p{N} \n]+"
STEM_BYTES = (4, 5, 6, 7, 8)
FEATURES_PER_WORD = 1 + len(STEM_BYTES)

# A selected feature must pass a G-test at the 0.1% level and be at least MIN_LIFT times as frequent in toxic texts.
MIN_G_STATISTIC = 10.83
MIN_LIFT = 3

# Both penalties are divided by a feature's G statistic, so the most significant features are regularized least.
L1_PENALTY = 0.3
L2_PENALTY = 20.0

# A word counts as abusive if its weight alone reaches this fraction of the toxicity threshold.
ABUSIVE_FRACTION = 1 / 6


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features of all words in order, and the offsets that delimit each text's features."""
    words = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), PUNCTUATION_PATTERN, " ")
    )
    prefixes = pack_bytes_to_uint64(words.data, words.starts, words.ends - words.starts)
    stems = [
        mix64(prefixes & (2 ** (8 * length) - 1)) + length for length in STEM_BYTES
    ]
    return (
        np.stack([words.hashes(), *stems], axis=1).view(np.int64).ravel(),
        words.bounds * FEATURES_PER_WORD,
    )


def _distinct_features(texts: pa.Array) -> pa.Array:
    features, offsets = _extract_features(texts)
    for start, stop in pairwise(offsets.tolist()):
        features[start:stop].sort()
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    is_first = (np.diff(features, prepend=0) != 0) | (
        np.diff(text_idx, prepend=-1) != 0
    )
    return list_array(
        np.bincount(text_idx[is_first], minlength=len(texts)), features[is_first]
    )


@dataclass(frozen=True)
class PassageFinder:
    """Finds the passage that maximizes the total weight of hashed ``cues``, minus a ``fading`` penalty per word step."""

    cues: np.ndarray
    weights: np.ndarray
    fading: float

    def _worst(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Find the cue matches in each text's highest-scoring passage.

        Returns each match's text index, word index, cue index and discount factor (the fraction of its weight left
        after the length penalty), followed by the word count of every text.
        """
        features, offsets = _extract_features(texts)
        matches = pc.index_in(
            pa.array(features), value_set=pa.array(self.cues, mask=self.weights == 0)
        )
        positions = np.flatnonzero(matches.is_valid())
        cue_idx = matches.drop_null().to_numpy()
        word_idx = positions // FEATURES_PER_WORD
        discounts = np.zeros(len(positions))
        for start, stop in pairwise(
            np.unique(np.searchsorted(positions, offsets)).tolist()
        ):
            gains = self.weights[cue_idx[start:stop]]
            prefix_sums = np.cumsum(gains) - self.fading * (
                word_idx[start:stop] - word_idx[start]
            )
            scores = prefix_sums - np.minimum.accumulate(prefix_sums - gains)
            best_stop = scores.argmax() + 1
            best_start = (prefix_sums - gains)[:best_stop].argmin()
            discounts[start + best_start : start + best_stop] = (
                scores.max() / gains[best_start:best_stop].sum()
            )
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        return (
            *(
                values[discounts > 0]
                for values in (text_idx, word_idx, cue_idx, discounts)
            ),
            np.diff(offsets) // FEATURES_PER_WORD,
        )

    def describe(
        self, texts: pa.Array, abusive_weight: float = np.inf
    ) -> pa.StructArray:
        """Summarize each text and its highest-scoring passage.

        Returns the number of ``words`` in the text, plus the passage's discounted cue ``counts`` and its number of
        ``abusive`` words.
        """
        text_idx, word_idx, cue_idx, discounts, word_counts = self._worst(texts)
        pair_keys, pair_idx = np.unique(text_idx << 32 | cue_idx, return_inverse=True)
        counts = struct_array(
            cue=pair_keys & 0xFFFFFFFF,
            count=np.bincount(pair_idx, discounts).astype(float),
        )
        _, first_match, word_idx = np.unique(
            word_idx, return_index=True, return_inverse=True
        )
        abusive_text_idx = text_idx[first_match][
            np.bincount(word_idx, self.weights[cue_idx]) >= abusive_weight
        ]
        return struct_array(
            words=word_counts,
            counts=list_array(
                np.bincount(pair_keys >> 32, minlength=len(texts)), counts
            ),
            abusive=np.bincount(abusive_text_idx, minlength=len(texts)),
        )

    def features(self, summaries: pa.StructArray) -> CooMatrix:
        counts = summaries.field("counts")
        coo_arrays = pc.list_parent_indices(counts), *counts.flatten().flatten()
        return CooMatrix(*map(np.asarray, coo_arrays), (len(summaries), len(self.cues)))


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression from the cues in a text's highest-scoring passage to ``grades``, which ascend from 0."""

    passages: PassageFinder
    grades: np.ndarray
    regression: OrdinalModel

    def predict(self, texts: pa.Array) -> pa.Array:
        exceedance_probs = self.regression.chances_above(
            self.passages.features(self.passages.describe(texts))
        )
        return struct_array(
            severity=exceedance_probs @ np.diff(self.grades),
            grade=self.grades[(exceedance_probs > 0.5).sum(axis=1)].astype(np.int32),
            p_toxic=exceedance_probs.max(axis=1, initial=0),
        )


def _g_statistic(
    toxic_freq: Column, clean_freq: Column, n_toxic: int, n_clean: int
) -> Column:
    """Compute the G statistic for the 2x2 contingency table of feature presence and toxicity."""

    def entropy(*counts: Column) -> Column:
        return -sum(
            F.when(count > 0, count * F.log(count / sum(counts))).otherwise(0.0)
            for count in counts
        )

    conditional_entropy = entropy(toxic_freq, clean_freq) + entropy(
        n_toxic - toxic_freq, n_clean - clean_freq
    )
    return 2 * (entropy(F.lit(n_toxic), F.lit(n_clean)) - conditional_entropy)


def _select_features(examples_df: DataFrame) -> pa.Table:
    is_toxic = F.col("grade") > 0
    n_toxic, n_clean = examples_df.agg(
        F.count_if(is_toxic), F.count_if(~is_toxic)
    ).first()
    feature = F.explode(
        chunked_text_udf(_distinct_features, "array<bigint>")("text")
    ).alias("feature")
    by_feature = examples_df.select("grade", feature).groupBy("feature")
    toxic_freq = F.count_if(is_toxic)
    clean_freq = F.count_if(~is_toxic)
    has_min_lift = toxic_freq * n_clean >= MIN_LIFT * clean_freq * n_toxic
    stats_df = by_feature.agg(
        *alias_columns(
            is_lifted=has_min_lift,
            evidence=_g_statistic(toxic_freq, clean_freq, n_toxic, n_clean),
        )
    )
    return (
        stats_df.filter(F.col("is_lifted") & (F.col("evidence") >= MIN_G_STATISTIC))
        .toArrow()
        .sort_by("feature")
    )


def _featurize_examples(
    examples_df: DataFrame, finder: PassageFinder, abusive_weight: float
) -> tuple[pa.StructArray, np.ndarray]:
    """Featurize the examples on the executors, then collect their summaries and grades in a deterministic order."""
    schema = "words long, counts array<struct<cue: long, count: double>>, abusive long"
    describe_udf = chunked_text_udf(
        lambda texts: finder.describe(texts, abusive_weight), schema
    )
    features_df = examples_df.select(
        "grade", *alias_columns(order=F.xxhash64("text"), found=describe_udf("text"))
    )
    table = features_df.toArrow().sort_by("order")
    return table["found"].combine_chunks(), table["grade"].to_numpy()


def _estimate_length_penalty(
    scores: np.ndarray, word_counts: np.ndarray, is_toxic: np.ndarray
) -> float:
    """Return the geometric mean of the average per-word scores of clean and toxic texts."""
    clean_rate, toxic_rate = (
        scores[mask].sum() / max(word_counts[mask].sum(), 1)
        for mask in (~is_toxic, is_toxic)
    )
    return float(np.sqrt(clean_rate * toxic_rate))


def _fit_model(examples_df: DataFrame, escalate_at: Sequence[int]) -> SeverityModel:
    """Fit on full texts to locate their highest-scoring passages, then refit on those passages."""
    selected = _select_features(examples_df)
    cues = selected["feature"].to_numpy()
    g_stats = selected["evidence"].to_numpy()
    full_text_finder = PassageFinder(cues, np.ones(len(cues)), 0)
    text_summaries, grades = _featurize_examples(examples_df, full_text_finder, np.inf)
    text_features = full_text_finder.features(text_summaries)
    penalties = (L1_PENALTY * np.sqrt(len(grades)) / g_stats, L2_PENALTY / g_stats)

    def fit(features: CooMatrix, grades: np.ndarray) -> SeverityModel:
        grade_levels = np.union1d(grades, [0])
        regression = fit_ordinal(
            features, np.searchsorted(grade_levels, grades), *penalties
        )
        length_penalty = _estimate_length_penalty(
            text_features.times(regression.weights),
            np.asarray(text_summaries.field("words")),
            grades > 0,
        )
        return SeverityModel(
            PassageFinder(cues, regression.weights, length_penalty),
            grade_levels,
            regression,
        )

    initial_model = fit(text_features, grades)
    passage_summaries, _ = _featurize_examples(
        examples_df,
        initial_model.passages,
        ABUSIVE_FRACTION * initial_model.regression.thresholds.min(initial=np.inf),
    )
    grade_increments = np.searchsorted(
        sorted(escalate_at), passage_summaries.field("abusive"), side="right"
    )
    return fit(
        full_text_finder.features(passage_summaries),
        np.where(grades > 0, grades + grade_increments, 0),
    )


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    escalate_at: Sequence[int] = (),
    max_examples: int = 12_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SeverityModel:
    """Train on at most ``max_examples`` labelled rows, with an equal quota per grade. Grade 0 means clean.

    Use ``escalate_at`` to refine binary labels: an initial fit identifies abusive words, and a toxic example moves
    up one grade for each threshold in ``escalate_at`` that its abusive word count reaches.

    Labels with a null id, a null or negative grade, or no text are ignored. If an id has several labels, the
    highest is used. Identical texts are deduplicated. Without toxic examples, the model predicts every text as clean.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    grades_df = labels.select(
        *alias_columns(id=F.col(id_column), grade=F.col(grade_column).cast("int"))
    ).filter("grade >= 0")
    max_grade = F.max("grade").alias("grade")
    texts_df = docs.select(
        *alias_columns(id=F.col(id_column), text=F.make_valid_utf8(text_column))
    ).dropna()
    with scratch_tables(spark) as materialize:
        valid_labels_df = materialize(
            grades_df.groupBy("id")
            .agg(max_grade)
            .join(texts_df.select("id"), "id", "left_semi")
        )
        sample_df = F.broadcast(
            stratified_sample(valid_labels_df, "grade", max_examples, seed)
        )
        examples_df = (
            texts_df.join(sample_df, "id")
            .groupBy("id")
            .agg(F.max("text").alias("text"), max_grade)
        )
        return _fit_model(
            materialize(examples_df.groupBy("text").agg(max_grade)), escalate_at
        )


def with_severity(
    docs: DataFrame, model: SeverityModel, text_column: str = "text"
) -> DataFrame:
    """Score each full text and add its expected ``severity``, median ``grade``, ``p_toxic`` and ``toxic`` flag.

    ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is true when it exceeds 0.5. A null text is
    scored as an empty string, which has no cues. All rows are preserved, including duplicates, and existing columns
    with the same names as the four outputs are replaced. An abusive passage is detected anywhere in a long text, and
    surrounding clean text neither lowers nor raises its score. Empty input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    predict_udf = chunked_text_udf(
        model.predict, "severity double, grade int, p_toxic double"
    )
    scored_df = with_pushdown_barrier(
        packed(docs, text=F.make_valid_utf8(text_column)), rating=predict_udf("text")
    )
    result_columns = {
        name: F.col("rating")[name] for name in ("severity", "grade", "p_toxic")
    }
    return unpack_columns(
        scored_df, **result_columns, toxic=result_columns["grade"] > 0
    )
