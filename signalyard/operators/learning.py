"""Train/test splitting, training and evaluation for binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.numbers import hash_fraction
from signalyard.operators.ordered import ordered_scan, running_sum

SEED = 42
TEST_FRACTION = 0.2

# Chi-square critical value for p = 0.001 with one degree of freedom.
CHI_SQUARE_THRESHOLD = 10.83


def held_out(key_col: str, seed: int = SEED) -> Column:
    """Return whether a row is in the 20% test split. Unlike ``randomSplit``, this is independent of partitioning."""
    return hash_fraction(seed, key_col) < TEST_FRACTION


def predict_label(score_col: str, threshold: float = 0.5) -> Column:
    """Return 1 if the score exceeds ``threshold``, otherwise 0."""
    return (F.col(score_col) > threshold).cast("int")


def select_significant_features(
    df: DataFrame, features_col: str, label_col: str
) -> list[int]:
    """Return the sparse vector indices whose presence is significantly associated with the label (chi-square test)."""
    total, positive_rate = df.agg(F.count("*"), F.avg(label_col)).first()
    if not total:
        return []
    active_features = df.select(
        label_col, F.explode(F.unwrap_udt(features_col)["indices"]).alias("position")
    )
    support = F.count("*")
    variance = support * (1 - support / total) * positive_rate * (1 - positive_rate)
    chi_scores = active_features.groupBy("position").agg(
        F.try_divide((F.sum(label_col) - support * positive_rate) ** 2, variance).alias(
            "chi"
        )
    )
    return sorted(
        index
        for index, _ in chi_scores.filter(
            F.col("chi") >= CHI_SQUARE_THRESHOLD
        ).collect()
    )


def with_probability(
    df: DataFrame,
    output_col: str,
    classifier: ProbabilisticClassifier,
    train_df: DataFrame,
) -> DataFrame:
    """Fit ``classifier`` on ``train_df`` and add the probability of label 1, or 0.5 if ``train_df`` is empty."""
    if train_df.isEmpty():
        return df.withColumn(output_col, F.lit(0.5))
    model = (
        classifier.fit(train_df)
        .setProbabilityCol(output_col)
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
    # Clear the training summary: it references the session, which cannot always be serialized to executors.
    model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model.transform(df).withColumn(
        output_col, F.coalesce(F.get(vector_to_array(F.col(output_col)), 1), F.lit(0.0))
    )


def evaluate(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and exact ROC AUC from ``label``, ``score`` and ``prediction``.

    Rows with a null score or a label other than 0 or 1 are ignored. AUC uses a cumulative count of negatives
    over the distinct scores instead of pairwise comparisons, in evenly sized slices regardless of score skew.
    """
    confusion_cells = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
    counts_by_score = scored_df.groupBy(*keys, "score").agg(
        *(
            F.count_if(
                F.isnotnull("score")
                & (F.col("label") == label)
                & (F.col("prediction") == prediction)
            ).alias(name)
            for name, (label, prediction) in confusion_cells.items()
        )
    )
    positives = (F.col("tp") + F.col("fn")).cast("double")
    negatives = (F.col("fp") + F.col("tn")).cast("double")
    tp, fp, fn = F.sum("tp"), F.sum("fp"), F.sum("fn")
    u_statistic = F.sum(positives * (F.col("negatives_so_far") - negatives / 2))
    return (
        ordered_scan(
            counts_by_score, keys, ["score"], negatives_so_far=running_sum(negatives)
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in confusion_cells),
            F.try_divide(tp, tp + fp).alias("precision_score"),
            F.try_divide(tp, tp + fn).alias("recall_score"),
            F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
            F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias(
                "roc_area"
            ),
        )
    )
