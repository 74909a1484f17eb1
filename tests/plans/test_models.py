"""Tests for the model jobs. Models are evaluated on held-out rows, and all texts are synthetic."""

import json
import math
import random

import numpy as np
import pytest

from signalyard.plans import models
from tests.support import assert_rows_equal, at, rows, stored


def roc_area(labelled_scores):
    positives, negatives = (
        np.array([score for label, score in labelled_scores if label == class_label])
        for class_label in (1, 0)
    )
    return float(np.mean(np.sign(positives[:, None] - negatives)) / 2 + 0.5)


def test_feature_functions_are_callable_from_sql(spark, data):
    models.feature_engineering_job(spark, data.add("feature_rows", [{"row_id": 1}]))
    result_df = spark.sql(
        """SELECT bmi(70, 1.75) AS a, bmi(70, 0) AS b, risk_category(22, 25000, 550) AS c,
                  risk_category(65, 29999, 600) AS d, risk_category(NULL, 1, 1) AS e, special_char_count('é 1_€😀') AS f,
                  price_volatility(array(1, exp(1), exp(4))) AS g, price_volatility(array(-1D)) AS h,
                  price_volatility(array(1D, NULL, 2D)) AS i, price_volatility(array(1D, 0D)) AS j"""
    )
    assert_rows_equal(
        result_df,
        [(70 / 1.75**2, None, "high", "medium", "unknown", 3, 1.0, 0.0, None, None)],
    )


def test_missing_incomes_are_imputed_with_observed_median(spark, data):
    incomes = [10.0, 20.0, 1000.0, None, math.nan, math.inf]
    data.add(
        "feature_rows",
        [{"row_id": n, "income": income} for n, income in enumerate(incomes)],
    )
    imputed_rows = rows(
        models.feature_engineering_job(spark, data.path),
        "income_imputed",
        "income_filled",
    )
    assert_rows_equal(
        imputed_rows,
        [(False, 10.0), (False, 20.0), (False, 1000.0), *[(True, 20.0)] * 3],
    )


def test_ensemble_predicts_held_out_rows_and_reports_auc(spark, sample_dir, out):
    predictions_df = models.risk_model_ensemble(spark, sample_dir, out)
    labelled_df = spark.read.parquet(f"{sample_dir}/feature_rows.parquet").filter(
        "label IN (0, 1)"
    )
    assert_rows_equal(
        predictions_df.select("row_id", "label"), rows(labelled_df, "row_id", "label")
    )
    assert 0.15 < predictions_df.filter("is_test").count() / labelled_df.count() < 0.25
    auc_by_model = dict(stored(spark, f"{out}/evaluation", "model", "roc_area"))
    for model in ("lr_prob", "rf_prob", "ensemble_prob"):
        assert (
            0.72
            <= auc_by_model[model]
            == pytest.approx(
                roc_area(rows(predictions_df.filter("is_test"), "label", model))
            )
        )
    for lr_prob, rf_prob, ensemble_prob, confidence in rows(
        predictions_df, "lr_prob", "rf_prob", "ensemble_prob", "confidence"
    ):
        assert ensemble_prob == pytest.approx(0.4 * lr_prob + 0.6 * rf_prob)
        assert confidence == (
            "high"
            if abs(ensemble_prob - 0.5) > 0.3
            else "medium" if abs(ensemble_prob - 0.5) > 0.15 else "low"
        )


def test_feature_importance_ranks_strongest_predictor_first(spark, sample_dir):
    ranked_features = rows(models.forest_feature_importance(spark, sample_dir))
    assert ranked_features[0][0] == "f1" and [
        rank for *_, rank in ranked_features
    ] == list(range(1, 9))
    assert sum(importance for _, importance, _ in ranked_features) == pytest.approx(1)


def test_logistic_baseline_meets_minimum_auc_on_held_out_rows(spark, sample_dir):
    assert (
        roc_area(
            rows(
                models.logistic_baseline(spark, sample_dir).filter("is_test"),
                "label",
                "probability",
            )
        )
        >= 0.7
    )


def test_ensemble_handles_missing_features_and_single_class(spark, data):
    data.add(
        "feature_rows",
        [{"row_id": n, "label": 0, "f1": math.nan} for n in range(10)]
        + [{"row_id": 10, "label": 2}],
    )
    assert (
        rows(models.risk_model_ensemble(spark, data.path), "prediction") == [(0,)] * 10
    )


def test_language_detection_meets_minimum_accuracy_on_held_out_documents(
    spark, sample_dir, out
):
    test_rows = rows(
        models.language_detection(spark, sample_dir, out).filter(
            "is_test AND has_letters"
        ),
        "lang",
        "detected",
    )
    accuracy = sum(lang == detected for lang, detected in test_rows) / len(test_rows)
    assert accuracy >= 0.85
    assert_rows_equal(
        stored(spark, f"{out}/test_accuracy"), [(len(test_rows), accuracy)]
    )


def test_language_is_unknown_for_text_without_letters(spark, data):
    texts = [None, "12 + 3", *["the cat"] * 5]
    result_df = models.language_detection(
        spark, data.add("documents", [(n, text, "en") for n, text in enumerate(texts)])
    )
    assert_rows_equal(
        result_df.select("detected", "confidence"),
        [("(Unknown)", 0.0)] * 2 + [("en", 1.0)] * 5,
    )


def test_text_classifier_learns_each_label_from_its_predictive_token(spark, data, out):
    rng = random.Random(11)
    documents = [(1000, None)]
    labels = []
    for n in range(400):
        quality = rng.randrange(2)
        toxic = rng.randrange(2)
        words = (
            rng.choices([f"w{k}" for k in range(50)], k=12)
            + ["###"] * (1 - quality)
            + ["rude"] * toxic
        )
        documents.append((n, " ".join(words)))
        labels.append((n, quality, toxic if n % 10 else 7))
    data.add("documents", documents)
    predictions_df = models.text_label_classifier(
        spark, data.add("labels", labels), out
    )
    assert predictions_df.count() == 2 * len(documents)
    assert predictions_df.filter("actual IS NULL").count() == 2 + 40
    assert_rows_equal(
        stored(spark, f"{out}/evaluation", "label_name", "f1_score"),
        [("quality", 1.0), ("toxic", 1.0)],
    )


def test_text_classifier_learns_rare_predictive_token_in_large_vocabulary(spark, data):
    def make_text(n):
        return " ".join(f"w{term}" for term in range(n % 10, 32_000, 10)) + (
            " cue" if n % 23 == 0 else ""
        )

    data.add("documents", [(n, make_text(n)) for n in range(230)])
    data.add("labels", [(n, None, int(n % 23 == 0)) for n in range(200)])
    flagged_df = models.text_label_classifier(
        spark, data.path, label_names=["toxic"]
    ).filter("prediction = 1")
    assert_rows_equal(flagged_df.select("doc_id"), [(n,) for n in range(0, 230, 23)])


def test_classifier_evaluation_uses_finite_scores_and_counts_ties_as_half(spark, data):
    scored = [
        (0.9, 1),
        (0.5, 1),
        (0.5, 0),
        (0.7, 0),
        (0.1, 0),
        (math.nan, 1),
        (0.9, 2),
        (0.9, None),
    ]
    data.add(
        "feature_rows",
        [
            {"row_id": n, "f1": score, "label": label}
            for n, (score, label) in enumerate(scored)
        ],
    )
    unscored = [(model, 0, 0, 0, 0, None, None, None, None) for model in ("f2", "f3")]
    assert_rows_equal(
        models.classifier_evaluation(spark, data.path),
        [("f1", 1, 1, 2, 1, 0.5, 0.5, 0.5, 4.5 / 6), *unscored],
    )


def test_log_returns_require_consecutive_valid_prices(spark, data):
    histories = [None, [2.0, 4.0, None, 4.0, 2.0, 0.0, 1.0]]
    data.add(
        "feature_rows",
        [{"row_id": n, "price_history": prices} for n, prices in enumerate(histories)],
    )
    assert_rows_equal(
        models.price_history_profile(spark, data.path),
        [
            (0, True, 0, [], [], None),
            (1, False, 5, [4.0, 4.0, 2.0], [math.log(2), -math.log(2)], 2),
        ],
    )


def test_part_volatility_orders_by_ship_date_and_requires_valid_prices(spark, data):
    sales = [(1, at(2), 3, 3), (1, at(0), 1, 1), (1, at(1), 4, 2), (2, at(0), 5, 0)]
    sales += [(3, at(0), 1, 1), (3, at(1), -1, -1), (4, None, 1, 1)]
    columns = ["l_partkey", "l_shipdate", "l_extendedprice", "l_quantity"]
    data.add("lineitem", [dict(zip(columns, sale)) for sale in sales])
    assert_rows_equal(
        models.part_price_volatility(spark, data.path),
        [(1, 3, math.log(2)), (2, 1, 0.0), (3, 2, None)],
    )


def add_answers(data, *pairs):
    """Write synthetic (ground truth, model answer) pairs as JSON lines."""
    return data.add_lines(
        "answers",
        [json.dumps({"truth": truth, "answer": answer}) for truth, answer in pairs],
    )


def test_overlap_scores_are_computed_per_answer_and_per_run(spark, data, out):
    add_answers(
        data,
        ("a b c", "A b b"),
        ("Final Answer: -7", "Final Answer: -7"),
        ("Final Answer: 1", 1),
        (None, "x"),
    )
    assert_rows_equal(
        models.answer_overlap_scores(spark, data.path, out).drop("file_path"),
        [
            (1, False, 2 / 3, 0.5, 0.5, None),
            (2, True, 1.0, 1.0, 1.0, True),
            (3, False, 0.0, 0.0, 0.0, False),
        ],
    )
    assert_rows_equal(
        stored(spark, f"{out}/runs"), [("file", 3, 1 / 3, 5 / 9, 0.5, 0.5, 0.5)]
    )


def test_bleu_clips_ngram_counts_and_applies_brevity_penalty(spark, data):
    result_df = models.answer_bleu(
        spark, add_answers(data, ("a b c d e f", "a b c d d"))
    )
    assert_rows_equal(
        result_df,
        [("file", 1, 5, 6, 4 / 5, 3 / 4, 2 / 3, 1 / 2, 0.2**0.25 * math.exp(-0.2))],
    )
