"""Keyword-based retrieval of documents, passages and answers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.text import find_all_matches, tokens
from signalyard.operators.joins import null_safe_skew_join
from signalyard.operators.ranking import top_per_group
from signalyard.operators.retrieval import ranking_order, score_candidates, top_matches
from signalyard.sources.catalog import read_table
from signalyard.sources.texts import read_corpus, read_questions
from signalyard.workspace import materialize, resolve_output_dir, spill

LONGEST_FIRST = {"n_chars": "desc"}
PROMPT_TEMPLATE = "Answer the question using the context.\nContext: %s\nQuestion: %s"


def keyword_search(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Rank the documents by TF-IDF for each query in the batch."""
    top_hits = top_matches(
        read_corpus(spark, data_dir), ["doc_id"], read_questions(spark, data_dir), count
    )
    return top_hits.select("item_id", "place", "doc_id", "score", "matched_terms")


def faceted_search(
    spark: SparkSession,
    data_dir: str,
    *,
    search: str = "with from",
    mode: Literal["all", "any"] = "all",
    where: str = "n_chars >= 500",
    facets: Sequence[str] = ("lang", "source"),
    order_by: Mapping[str, Literal["asc", "desc"]] = LONGEST_FIRST,
) -> DataFrame:
    """Return the hit count and the top hit by ``order_by`` for each facet value of a single search request."""
    terms = F.array_distinct(tokens(F.lit(search)))
    min_matches = {"all": F.size(terms), "any": F.lit(1)}[mode]
    facet_map = F.map_from_arrays(
        F.lit(list(facets)), F.array(*(F.col(name).cast("string") for name in facets))
    )
    is_hit = F.size(F.array_intersect(terms, "tokens")) >= min_matches
    hits = materialize(
        read_corpus(spark, data_dir)
        .filter(where)
        .select(
            *{"doc_id": None, **order_by},
            F.explode(F.when(is_hit, facet_map)).alias("facet", "facet_value"),
        )
    )
    facet_keys = ["facet", "facet_value"]
    sort_cols = [
        {"asc": F.asc_nulls_last, "desc": F.desc_nulls_last}[direction](name)
        for name, direction in order_by.items()
    ]
    top_hits = top_per_group(hits, facet_keys, [*sort_cols, "doc_id"], 1).select(
        *facet_keys, F.col("doc_id").alias("top_doc_id")
    )
    return null_safe_skew_join(
        hits.groupBy(*facet_keys).agg(F.count("*").alias("hits")), top_hits, facet_keys
    )


def split_into_passages(documents: DataFrame, chunk_size: int) -> DataFrame:
    """Split ``tokens`` into consecutive chunks of up to ``chunk_size``, as ``words`` with a 1-based ``passage_no``."""
    chunks = find_all_matches(
        F.array_join("tokens", " "), rf"[^ ]++(?: [^ ]++){{0,{chunk_size - 1}}}+"
    )
    passages = documents.select(
        "doc_id", F.posexplode(chunks).alias("passage_no", "words")
    )
    return passages.withColumn("passage_no", F.col("passage_no") + 1)


def grounded_prompt_assembly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    passage_tokens: int = 100,
    count: int = 3,
    template: str = PROMPT_TEMPLATE,
) -> DataFrame:
    """Build a prompt for each question with its top passages as context, and write ``prompts`` as JSON Lines."""
    path = f"{resolve_output_dir(spark, 'grounded_prompt_assembly', out_dir)}/prompts"
    passage_keys = ["doc_id", "passage_no"]
    questions = read_questions(spark, data_dir)
    passages = spill(split_into_passages(read_corpus(spark, data_dir), passage_tokens))
    ranked_passage = F.struct(
        "place", F.concat_ws(":", *passage_keys).alias("source"), "words"
    )
    contexts = (
        top_matches(
            passages.withColumn("tokens", F.split("words", " ")),
            passage_keys,
            questions,
            count,
        )
        .join(passages, passage_keys)
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_list(ranked_passage)).alias("chosen"))
    )
    prompts = questions.join(contexts, "item_id", "left").select(
        "item_id",
        F.coalesce("chosen.source", F.array()).alias("sources"),
        F.format_string(
            template, F.concat_ws("\n", "chosen.words"), F.coalesce("text", F.lit(""))
        ).alias("prompt"),
    )
    prompts.write.mode("overwrite").json(path)
    return spark.read.schema(prompts.schema).json(path)


def extract_qa_pairs(conversations: DataFrame, excluded_role: str) -> DataFrame:
    """Pair each user turn with the assistant turn after it, skipping conversations with an ``excluded_role`` turn."""
    turns = (
        conversations.dropna()
        .groupBy("conv_id", "turn", "role")
        .agg(F.min("text").alias("text"))
    )

    def get_turns(role: str) -> DataFrame:
        return turns.filter(F.col("role") == role).drop("role")

    replies = get_turns("assistant").select(
        "conv_id", (F.col("turn") - 1).alias("turn"), F.col("text").alias("answer")
    )
    pairs = get_turns("user").join(replies, ["conv_id", "turn"])
    return null_safe_skew_join(
        pairs,
        get_turns(excluded_role).select("conv_id").distinct(),
        ["conv_id"],
        "left_anti",
    )


def question_answer_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 2,
    min_confidence: float = 20,
    without_role: str = "system",
) -> DataFrame:
    """Answer each question with the replies to the most similar past questions.

    ``confidence`` is a match's score as a percentage of the question's highest score.
    """
    pair_keys = ["conv_id", "turn"]
    pairs = materialize(
        extract_qa_pairs(read_table(spark, data_dir, "conversations"), without_role)
    )
    known_questions = pairs.withColumn("tokens", tokens("text"))
    scores = materialize(
        score_candidates(
            known_questions, pair_keys, read_questions(spark, data_dir), count
        )
    )
    max_scores = scores.groupBy("item_id").agg(F.max("score").alias("best"))
    confident_matches = (
        null_safe_skew_join(scores, max_scores, ["item_id"])
        .withColumn("confidence", F.try_divide(100 * F.col("score"), "best"))
        .filter(F.col("confidence") >= min_confidence)
    )
    return (
        top_per_group(
            confident_matches,
            ["item_id"],
            ranking_order("confidence", pair_keys),
            count,
        )
        .join(pairs, pair_keys)
        .select("item_id", "place", *pair_keys, "confidence", "answer")
    )
