"""Classifiers trained on document text alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions import text
from signalyard.functions.columns import is_true
from signalyard.operators.learning import (
    SEED,
    evaluate,
    held_out,
    predict_label,
    select_significant_features,
    with_probability,
)
from signalyard.sources import lake
from signalyard.sources.catalog import read_table
from signalyard.sources.texts import read_corpus
from signalyard.workspace import cached, resolve_output_dir

UNKNOWN_LANGUAGE = "(Unknown)"

# Split words into chunks of up to three letters, so short words stay intact and unseen words still carry signal.
CHAR_NGRAM_PATTERN = r"\p{L}{1,3}"
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def _with_detected_language(documents: DataFrame) -> DataFrame:
    """Add ``detected`` and ``confidence`` from a naive Bayes model fitted on the training rows."""
    is_train = ~F.col("is_test") & F.isnotnull("lang")
    indexer = StringIndexer(inputCol="lang", outputCol="label").fit(
        documents.filter(is_train)
    )
    if not indexer.labels:
        return documents.withColumns(
            {"detected": F.lit(UNKNOWN_LANGUAGE), "confidence": F.lit(0.0)}
        )
    char_ngrams = text.find_all_matches(
        text.lower(F.coalesce("text", F.lit(""))), CHAR_NGRAM_PATTERN
    )
    featurized = HashingTF(
        inputCol="pieces", outputCol="features", numFeatures=2**15
    ).transform(documents.withColumn("pieces", char_ngrams))
    model = NaiveBayes().fit(indexer.transform(featurized.filter(is_train)))
    class_probs = F.col("beliefs")
    argmax = F.array_position(class_probs, F.array_max(class_probs)).cast("int")
    return (
        model.transform(featurized)
        .withColumn("beliefs", vector_to_array(F.col("probability")))
        .withColumns(
            {
                "detected": F.element_at(F.lit(indexer.labels), argmax),
                "confidence": F.array_max(class_probs),
            }
        )
    )


def language_detection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Train a model to detect each document's predominant language, and write ``languages`` and ``test_accuracy``."""
    output_dir = resolve_output_dir(spark, "language_detection", out_dir)
    has_letters = F.col("has_letters")
    documents = read_corpus(spark, data_dir).withColumns(
        {
            "has_letters": is_true(F.col("text").rlike(r"\p{L}")),
            "is_test": held_out("doc_id", seed),
        }
    )
    detected = _with_detected_language(documents).select(
        "doc_id",
        "lang",
        has_letters,
        "is_test",
        F.when(has_letters, F.col("detected"))
        .otherwise(UNKNOWN_LANGUAGE)
        .alias("detected"),
        F.when(has_letters, F.col("confidence")).otherwise(0.0).alias("confidence"),
    )
    languages = lake.overwrite(detected, f"{output_dir}/languages")
    accuracy = languages.filter(
        F.col("is_test") & has_letters & F.isnotnull("lang")
    ).agg(
        F.count("*").alias("documents"),
        F.avg((F.col("detected") == F.col("lang")).cast("int")).alias("accuracy"),
    )
    lake.overwrite(accuracy, f"{output_dir}/test_accuracy")
    return languages


def text_label_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    label_names: Sequence[str] = ("quality", "toxic"),
    hashed_features: int = 2**20,
    seed: int = SEED,
) -> DataFrame:
    """Train one classifier per label on the labeled documents, score all documents, and write ``predictions``.

    Each model is a sparse logistic regression on binary word and symbol features. Every term, however rare,
    is hashed to a feature, and the regression uses all features significantly associated with the label.
    Metrics on the labeled test documents are written to ``evaluation``.
    """
    output_dir = resolve_output_dir(spark, "text_label_classifier", out_dir)
    valid_labels = {
        name: F.when(F.col(name).isin(0, 1), F.col(name)) for name in label_names
    }
    terms = text.find_all_matches(
        text.lower(F.coalesce("text", F.lit(""))), TOKEN_PATTERN
    )
    scored = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=hashed_features, binary=True
    ).transform(
        read_corpus(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id", "left")
        .withColumns(
            {**valid_labels, "is_test": held_out("doc_id", seed), "terms": terms}
        )
    )
    labeled = scored.filter(
        ~F.col("is_test") & F.coalesce(*label_names).isNotNull()
    ).select("features", *label_names)
    with cached(labeled) as examples:
        for name in label_names:
            training, features_col = examples.filter(F.isnotnull(name)), f"{name}_cues"
            feature_indices = select_significant_features(
                training, "features", name
            ) or [0]
            slice_features = VectorSlicer(
                inputCol="features", outputCol=features_col, indices=feature_indices
            ).transform
            classifier = LogisticRegression(
                featuresCol=features_col,
                labelCol=name,
                regParam=0.02,
                elasticNetParam=0.8,
                maxIter=20,
            )
            scored = with_probability(
                slice_features(scored),
                f"{name}_belief",
                classifier,
                slice_features(training),
            )
    label_structs = (
        F.struct(
            F.lit(name).alias("label_name"),
            F.col(name).alias("actual"),
            "is_test",
            F.col(f"{name}_belief").alias("probability"),
        )
        for name in label_names
    )
    unpivoted = scored.select("doc_id", F.inline(F.array(*label_structs)))
    predictions = lake.overwrite(
        unpivoted.withColumn("prediction", predict_label("probability")),
        f"{output_dir}/predictions",
    )
    test_predictions = predictions.filter("is_test").withColumnsRenamed(
        {"actual": "label", "probability": "score"}
    )
    lake.overwrite(
        evaluate(test_predictions, ["label_name"]), f"{output_dir}/evaluation"
    )
    return predictions
