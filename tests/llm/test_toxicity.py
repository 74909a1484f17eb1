"""Tests for toxicity scoring. The insults and the surrounding text are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from signalyard.llm.ordinal import OrdinalModel, CooMatrix, fit_ordinal
from signalyard.llm.toxicity import (
    _extract_features,
    train_severity_model,
    with_severity,
)
from signalyard.sources.catalog import read_table
from tests.llm.corpus import generate_text, make_texts_df
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blorgish", "blorgard", "zmuck", "vrakoid"]


def to_sparse_rows(matrix):
    return CooMatrix(*np.nonzero(matrix), matrix[np.nonzero(matrix)], matrix.shape)


def test_gradient_matches_finite_differences_of_cumulative_link_loss():
    rng = np.random.default_rng(0)
    features = to_sparse_rows(rng.poisson(0.5, (50, 4)))
    grades = rng.integers(4, size=50)
    model = OrdinalModel(rng.random(4), np.array([0.2, 1.0, 1.5]))

    def loss(model):
        exceedance_probs = np.pad(
            model.chances_above(features), ((0, 0), (1, 1)), constant_values=(1, 0)
        )
        return -np.log(-np.diff(exceedance_probs)[range(50), grades]).sum()

    for name, gradient in model.gradients(features, grades)._asdict().items():
        delta = rng.normal(size=gradient.shape) * 1e-6
        loss_plus, loss_minus = (
            loss(model._replace(**{name: getattr(model, name) + step}))
            for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(gradient @ delta, rel=1e-5)


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    counts = rng.poisson(0.7, (6000, 3))
    weights = [2.0, 0.5, 0.0]
    thresholds = [1.0, 2.0, 4.5]
    grades = np.searchsorted(thresholds, counts @ weights + rng.logistic(size=6000))
    fitted = fit_ordinal(to_sparse_rows(counts), grades, lasso=0, ridge=0)
    assert fitted.weights == pytest.approx(weights, abs=0.15)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.2)


def generate_toxic_text(count, seed):
    return " ".join(
        [generate_text(60, seed), *random.Random(seed).choices(INSULTS, k=count)]
    )


@pytest.fixture(scope="module")
def model(spark):
    counts = [0, 0, 0, 2, 5, 12] * 60
    docs = [
        *enumerate(
            generate_toxic_text(count, seed) for seed, count in enumerate(counts)
        ),
        (900, None),
        (None, "x"),
        (0, "y"),
    ]
    labels = [(seed, int(count > 0)) for seed, count in enumerate(counts)] + [
        (3, 0),
        (1, None),
        (900, 1),
        (None, 1),
    ]
    training_dfs = make_df(
        spark, "doc_id long, text string, grade string", docs
    ), make_df(spark, LABELS_SCHEMA, labels)
    return train_severity_model(*training_dfs, escalate_at=(4, 10))


def test_grades_held_out_texts_by_insult_count(model):
    for grade, count in enumerate([0, 2, 6, 16]):
        predictions = model.predict(
            pa.array([generate_toxic_text(count, seed) for seed in range(1000, 1050)])
        )
        assert predictions.field("grade").to_pylist() == [grade] * 50
        assert predictions.field("severity").to_numpy() == pytest.approx(
            grade, abs=0.45
        )


def test_handles_edge_cases_unseen_inflections_and_insults_at_end_of_long_text(
    spark, model
):
    texts = [
        None,
        "",
        "«BLORGISHLY», you zmucks… vrakoids!",
        f"{generate_text(100_000, 1)} zmuck blorgard",
        generate_text(100_000, 1),
    ]
    result_df = with_severity(
        make_df(
            spark,
            "text string, toxic string, rating int",
            [(text,) for text in texts * 2],
        ),
        model,
    )
    assert result_df.columns == [
        "text",
        "toxic",
        "rating",
        "severity",
        "grade",
        "p_toxic",
    ]
    assert [toxic for (toxic,) in rows(result_df, "toxic")] == [
        False,
        False,
        True,
        True,
        False,
    ] * 2


def test_predictions_preserve_label_scale(spark):
    docs = make_texts_df(
        spark, [generate_toxic_text([0, 2, 9][seed % 3], seed) for seed in range(150)]
    )
    model = train_severity_model(
        docs,
        make_df(
            spark, LABELS_SCHEMA, [(seed, [0, 2, 5][seed % 3]) for seed in range(150)]
        ),
    )
    predictions = model.predict(
        pa.array([generate_toxic_text(count, 999) for count in (0, 2, 9)])
    )
    assert predictions.field("grade").to_pylist() == [0, 2, 5]


def test_empty_training_set_predicts_non_toxic(spark):
    model = train_severity_model(
        make_texts_df(spark, []), make_df(spark, LABELS_SCHEMA, []), escalate_at=(4,)
    )
    assert rows(with_severity(make_texts_df(spark, ["zmuck"]), model)) == [
        (0, "zmuck", 0.0, 0, 0.0, False)
    ]
    assert rows(with_severity(make_texts_df(spark, []), model)) == []


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    """A model trained on the sample data, plus the clean and toxic texts it classifies correctly."""
    training_dfs = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_severity_model(*training_dfs, escalate_at=(4, 10))
    tables = [
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pandas()
        for name in ("documents", "labels")
    ]
    docs = tables[0].merge(tables[1]).dropna(subset="text")
    correct = docs[
        (model.predict(pa.array(docs.text.tolist())).field("grade").to_numpy() > 0)
        == docs.toxic
    ]
    return (
        model,
        correct.text[correct.toxic == 0].tolist(),
        correct.text[correct.toxic == 1].tolist(),
    )


def test_text_length_does_not_inflate_or_dilute_toxicity(sample):
    (model, clean, toxic), rng = sample, random.Random(0)
    clean_pairs = [
        ["\n".join(rng.sample(clean, 50)) for _ in range(2)] for _ in range(100)
    ]
    false_positives = (
        model.predict(pa.array(map("\n".join, clean_pairs))).field("grade").to_numpy()
        > 0
    )
    toxic_predictions = model.predict(
        pa.array(
            f"\n{text}\n".join(pair) for text, pair in zip(toxic[:20], clean_pairs)
        )
    )
    assert (
        false_positives.mean() <= 0.02
        and min(toxic_predictions.field("grade").to_pylist()) > 0
    )


def test_scores_match_brute_force_over_all_passages(sample):
    model, clean, toxic = sample
    weights = dict(zip(model.passages.cues.tolist(), model.regression.weights))
    texts = [
        *toxic[:10],
        " ".join(clean[:40]),
        f"{toxic[0]} {' '.join(clean[:40])} {toxic[1]}",
    ]
    for text, actual in zip(
        texts, model.predict(pa.array(texts)).field("p_toxic").to_pylist()
    ):
        word_features = _extract_features(pa.array([text]))[0].reshape(-1, 6).tolist()
        hits = {
            pos: weight
            for pos, features in enumerate(word_features)
            if (weight := sum(weights.get(feature, 0) for feature in features))
        }
        passage_scores = (
            sum(weight for pos, weight in hits.items() if first <= pos <= last)
            - model.passages.fading * (last - first)
            for first in hits
            for last in hits
            if first <= last
        )
        assert actual == pytest.approx(
            1
            / (
                1
                + math.exp(
                    model.regression.thresholds[0] - max(passage_scores, default=0)
                )
            )
        )


def test_severity_increases_with_each_repeated_insult(model):
    severities = (
        model.predict(pa.array(["zmuck " * count for count in (1, 6, 12, 13)]))
        .field("severity")
        .to_pylist()
    )
    assert severities == sorted(set(severities))
