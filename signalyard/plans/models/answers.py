"""Score generated answers against ground truth. Each input file is one evaluation run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.numbers import ratio_or_zero
from signalyard.functions.text import (
    find_all_matches,
    ngrams,
    multiset_intersection_size,
    tokens,
)
from signalyard.operators.parsing import (
    with_pushdown_barrier,
    parse_json_objects,
    string,
)
from signalyard.sources import lake
from signalyard.sources.files import read_shipped_lines
from signalyard.workspace import resolve_output_dir

FINAL_ANSWER_PATTERN = r"Final Answer: (-?[0-9]+)"


def _compute_ngram_overlap(
    spark: SparkSession, data_dir: str, max_order: int
) -> DataFrame:
    """Return answer/ground-truth pairs with n-gram overlap counts in ``shared_<n>``, for n up to ``max_order``."""
    fields = {"truth": string("truth"), "answer": string("answer")}
    pairs = parse_json_objects(
        read_shipped_lines(spark, data_dir, "answers"), "line_text", fields
    ).dropna(subset="truth")
    tokenized = with_pushdown_barrier(
        pairs.fillna({"answer": ""}),
        answer_words=tokens("answer"),
        truth_words=tokens("truth"),
    )
    return tokenized.withColumns(
        {
            f"shared_{n}": multiset_intersection_size(
                ngrams("answer_words", n), ngrams("truth_words", n)
            )
            for n in range(1, max_order + 1)
        }
    )


def _ngram_count(text_col: str, n: int) -> Column:
    return F.greatest(F.size(f"{text_col}_words") - (n - 1), F.lit(0))


def _f1(n: int) -> Column:
    return ratio_or_zero(
        2 * F.col(f"shared_{n}"), _ngram_count("answer", n) + _ngram_count("truth", n)
    )


def answer_overlap_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each answer's exact match, word F1, ROUGE-2 and final-number match to ``scores``.

    Per-run accuracy and mean scores are written to ``runs``.
    """
    output_dir = resolve_output_dir(spark, "answer_overlap_scores", out_dir)
    predicted, expected = (
        F.try_element_at(find_all_matches(text_col, FINAL_ANSWER_PATTERN, 1), F.lit(-1))
        for text_col in ("answer", "truth")
    )
    metrics = {
        "exact_match": F.col("answer") == F.col("truth"),
        "word_f1": _f1(1),
        "rouge2_recall": ratio_or_zero("shared_2", _ngram_count("truth", 2)),
        "rouge2_f1": _f1(2),
        "number_match": F.when(expected.isNotNull(), expected.eqNullSafe(predicted)),
    }
    scored = (
        _compute_ngram_overlap(spark, data_dir, 2)
        .withColumns(metrics)
        .select("file_path", "line_no", *metrics)
    )
    scores = lake.overwrite(scored, f"{output_dir}/scores")
    aliases = {"exact_match": "accuracy", "number_match": "number_accuracy"}
    means = (
        F.avg(F.col(name).cast("double")).alias(aliases.get(name, name))
        for name in metrics
    )
    lake.overwrite(
        scores.groupBy("file_path").agg(F.count("*").alias("answers"), *means),
        f"{output_dir}/runs",
    )
    return scores


def answer_bleu(spark: SparkSession, data_dir: str, *, max_order: int = 4) -> DataFrame:
    """Compute unsmoothed corpus BLEU (Papineni et al., 2002) and n-gram precisions for each run."""
    ngram_orders = range(1, max_order + 1)
    run_stats = (
        _compute_ngram_overlap(spark, data_dir, max_order)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("pairs"),
            *(
                F.sum(_ngram_count(text_col, 1)).alias(f"{text_col}_tokens")
                for text_col in ("answer", "truth")
            ),
            *(
                ratio_or_zero(
                    F.sum(f"shared_{n}"), F.sum(_ngram_count("answer", n))
                ).alias(f"p{n}")
                for n in ngram_orders
            ),
        )
    )
    log_brevity_penalty = F.least(
        1 - F.try_divide("truth_tokens", "answer_tokens"), F.lit(0.0)
    )
    # ln(0) is null in Spark, so any zero precision gives a score of 0.
    return run_stats.withColumn(
        "bleu",
        F.coalesce(
            F.exp(
                sum(F.ln(f"p{n}") for n in ngram_orders) / max_order
                + log_brevity_penalty
            ),
            F.lit(0.0),
        ),
    )
