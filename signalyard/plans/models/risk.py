"""Train and evaluate risk models, from single-signal threshold rules to an ensemble."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import first_matching_label
from signalyard.functions.numbers import finite
from signalyard.operators.learning import (
    SEED,
    evaluate,
    held_out,
    predict_label,
    with_probability,
)
from signalyard.operators.sizing import spread
from signalyard.plans.models.features import (
    engineer_features,
    approx_medians,
    read_applicants,
)
from signalyard.sources import lake
from signalyard.workspace import materialize, resolve_output_dir

SIGNAL_COLUMNS = ["f1", "f2", "f3"]
FEATURE_COLUMNS = [
    *SIGNAL_COLUMNS,
    "bmi",
    "risk_category_idx",
    "special_char_count",
    "price_volatility",
    "income",
]

# Risk categories in ordinal encoding order; "unknown" ranks between "low" and "medium".
RISK_LEVELS = ["low", "unknown", "medium", "high"]

# Heuristic baselines: each predicts 1 when its signal exceeds the threshold.
SIGNAL_THRESHOLDS = {"f1": 0.5, "f2": 50, "f3": 2}


def _read_labelled_rows(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    labelled = read_applicants(spark, data_dir).filter(F.col("label").isin(0, 1))
    return labelled.withColumn("is_test", held_out("row_id", seed))


def _prepare_examples(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """Return labelled rows with a ``features`` vector. Imputation and scaling are fitted on the training set only."""
    engineered = materialize(
        engineer_features(spread(_read_labelled_rows(spark, data_dir, seed)))
        .withColumn(
            "risk_category_idx",
            F.array_position(F.lit(RISK_LEVELS), F.col("risk_category")) - 1,
        )
        .select(
            "row_id",
            "label",
            "is_test",
            *(
                finite(F.col(name).cast("double")).alias(name)
                for name in FEATURE_COLUMNS
            ),
        )
    )
    fill_values = approx_medians(engineered.filter("NOT is_test"), *FEATURE_COLUMNS)
    imputed = engineered.fillna(
        {name: fill_values.get(name, 0.0) for name in FEATURE_COLUMNS}
    )
    assembled = (
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw")
        .transform(imputed)
        .drop(*FEATURE_COLUMNS)
    )
    train_set = assembled.filter("NOT is_test")
    if train_set.isEmpty():
        return assembled.withColumnRenamed("raw", "features")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        train_set
    )
    return scaler.transform(assembled).drop("raw")


def _build_random_forest(seed: int) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=50, maxDepth=10, seed=seed)


def risk_model_ensemble(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    forest_weight: float = 0.6,
    error_weight: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Score each labelled applicant with a weighted ensemble of a logistic regression and a random forest.

    Scores are written to ``predictions`` and each model's test set metrics to ``evaluation``.
    """
    output_dir = resolve_output_dir(spark, "risk_model_ensemble", out_dir)
    examples = _prepare_examples(spark, data_dir, seed)
    train_set = examples.filter("NOT is_test")
    scored = with_probability(
        examples, "lr_prob", LogisticRegression(regParam=0.01, maxIter=100), train_set
    )
    scored = with_probability(scored, "rf_prob", _build_random_forest(seed), train_set)
    ensemble_prob = F.col("ensemble_prob")
    confidence = first_matching_label(
        {
            "high": ~ensemble_prob.between(0.2, 0.8),
            "medium": ~ensemble_prob.between(0.35, 0.65),
        },
        "low",
    )
    predictions = lake.overwrite(
        scored.drop("features")
        .withColumn(
            "ensemble_prob",
            (1 - forest_weight) * F.col("lr_prob") + forest_weight * F.col("rf_prob"),
        )
        .withColumns(
            {"prediction": predict_label("ensemble_prob"), "confidence": confidence}
        )
        .withColumn(
            "abs_error",
            F.abs(F.col("prediction") - F.col("label")) * float(error_weight),
        ),
        f"{output_dir}/predictions",
    )
    test_scores = predictions.filter("is_test").unpivot(
        "label", ["lr_prob", "rf_prob", "ensemble_prob"], "model", "score"
    )
    lake.overwrite(
        evaluate(
            test_scores.withColumn("prediction", predict_label("score")), ["model"]
        ),
        f"{output_dir}/evaluation",
    )
    return predictions


def forest_feature_importance(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Rank the engineered features by random forest importance (normalised impurity reduction)."""
    train_set = _prepare_examples(spark, data_dir, seed).filter("NOT is_test")
    importances = [0.0] * len(FEATURE_COLUMNS)
    if not train_set.isEmpty():
        importances = (
            _build_random_forest(seed)
            .fit(train_set)
            .featureImportances.toArray()
            .tolist()
        )
    ranked = sorted(
        zip(FEATURE_COLUMNS, importances), key=lambda entry: (-entry[1], entry[0])
    )
    rows = (
        F.struct(F.lit(name), F.lit(importance), F.lit(rank))
        for rank, (name, importance) in enumerate(ranked, 1)
    )
    output_cols = F.inline(F.array(*rows)).alias(
        "feature", "importance", "importance_rank"
    )
    return spark.range(1, numPartitions=1).select(output_cols)


def logistic_baseline(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Score labelled applicants with a logistic regression on the three signals, dropping rows with nulls."""
    complete_rows = (
        _read_labelled_rows(spark, data_dir, seed)
        .select("row_id", "label", "is_test", *SIGNAL_COLUMNS)
        .dropna()
    )
    examples = (
        VectorAssembler(inputCols=SIGNAL_COLUMNS, outputCol="features")
        .transform(complete_rows)
        .drop(*SIGNAL_COLUMNS)
    )
    scored = with_probability(
        examples,
        "probability",
        LogisticRegression(maxIter=20),
        examples.filter("NOT is_test"),
    )
    return scored.drop("features").withColumn(
        "prediction", predict_label("probability")
    )


def classifier_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Mapping[str, float] = SIGNAL_THRESHOLDS,
) -> DataFrame:
    """Compute exact evaluation metrics for each signal used as a threshold classifier."""
    rule_predictions = (
        F.struct(
            F.lit(name).alias("model"),
            F.col(name).alias("score"),
            predict_label(name, threshold).alias("prediction"),
        )
        for name, threshold in thresholds.items()
    )
    return evaluate(
        read_applicants(spark, data_dir).select(
            "label", F.inline(F.array(*rule_predictions))
        ),
        ["model"],
    )
