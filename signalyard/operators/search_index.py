"""A persisted, per-field inverted index with ranked search.

In each searched field, a term's weight is its frequency times that field's ``ln((N + 1) / (df + 1))``. Each
task writes the postings of its own documents sorted by term, so building the index does not shuffle postings.

A search reads only the postings of the query terms. Candidates are generated from a few of those terms: the
rarest in ``all`` mode, and the MaxScore essential terms in ``any`` mode (Turtle and Flood, 1995). The remaining
terms are looked up by term and document, a join key that common words cannot skew.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName
from signalyard.functions.numbers import sum_or_zero
from signalyard.functions.text import tokens
from signalyard.operators.batches import BATCH_COLUMN, BATCH_BYTES, Batches
from signalyard.operators.joins import bitmap_prefilter, skew_join
from signalyard.operators.ranking import top_per_group
from signalyard.operators.retrieval import (
    SCORE_DECIMALS,
    ranking_order,
    idf,
    term_counts,
)
from signalyard.operators.sizing import repartition_by_size, spread
from signalyard.sources import lake
from signalyard.workspace import spill

MatchMode = Literal["all", "any"]

# Maximum number of query terms pushed down to the Parquet reader, which can then skip non-matching pages.
PUSHED_TERMS = 200

# Target input size per indexing task, in stored document bytes. Each task sorts its own postings.
INDEX_TASK_BYTES = 16 * 2**20

# A document within this tolerance of the k-th best score may still tie with it after rounding.
_ROUNDING = 2 * 10.0**-SCORE_DECIMALS

_POSTING = "doc_id long, term string, tf int, field string"
_MATCH = ["query", "doc_id"]


def repartition_for_indexing(documents: DataFrame) -> DataFrame:
    """Repartition documents to use all cores and to let each task sort its postings in memory."""
    return repartition_by_size(spread(documents), ["doc_id"], INDEX_TASK_BYTES)


def _add_remaining_term_weights(
    matches: DataFrame, remaining_terms: DataFrame, weights: DataFrame
) -> DataFrame:
    """Add the weights of ``remaining_terms`` to each match's score, and count its missing terms in ``lacking``."""
    match_terms = skew_join(
        matches, remaining_terms.select("query", "want"), ["query"], "left"
    )
    batches = Batches(weights)
    return (
        batches.dealt(match_terms, "doc_id")
        .join(
            batches.dealt(weights, "doc_id"), ["doc_id", "want", BATCH_COLUMN], "left"
        )
        .groupBy(*_MATCH, BATCH_COLUMN)
        .agg(
            (F.max("score") + sum_or_zero("weight")).alias("score"),
            (F.count("want") - F.count("weight")).alias("lacking"),
        )
        .drop(BATCH_COLUMN)
    )


def match_all_terms(terms: DataFrame, weights: DataFrame) -> DataFrame:
    """Return documents containing every query term, filtering by the rarest term, the second rarest, then the rest."""
    rarity_rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.asc_nulls_first("holders"), "want")
    )
    terms = spill(terms.select("query", "want", rarity_rank.alias("rarity")))
    matches = skew_join(weights, terms.filter("rarity = 1"), ["want"]).select(
        *_MATCH, F.col("weight").alias("score")
    )
    for term_filter in ("rarity = 2", "rarity > 2"):
        matches = (
            _add_remaining_term_weights(matches, terms.filter(term_filter), weights)
            .filter("lacking = 0")
            .drop("lacking")
        )
    return matches


def match_any_term(terms: DataFrame, weights: DataFrame, count: int) -> DataFrame:
    """Return a superset of each query's top ``count`` documents among those containing any query term.

    The pruning threshold (``bar``) is a score that ``count`` documents reach on a single term. The lowest-weight
    terms whose upper bounds sum to less than the threshold are non-essential and generate no candidates.
    """
    top_weights_by_term = top_per_group(
        weights, ["want"], [F.desc("weight")], count
    ).groupBy("want")
    kth_weight = F.coalesce(
        F.max(F.when(F.col("place") == count, F.col("weight"))), F.lit(0.0)
    )
    term_bounds = top_weights_by_term.agg(
        F.max("weight").alias("ceiling"), kth_weight.alias("last_place")
    )
    query_window = Window.partitionBy("query")
    threshold = F.max("last_place").over(query_window) - _ROUNDING
    cumulative_bound = F.sum("ceiling").over(query_window.orderBy("ceiling", "want"))
    terms = skew_join(terms, term_bounds, ["want"]).withColumns(
        {"bar": threshold, "is_light": cumulative_bound < threshold}
    )
    terms = spill(
        terms.withColumn(
            "needed",
            F.col("bar") - F.sum(F.expr("if(is_light, ceiling, 0)")).over(query_window),
        )
    )
    candidates = (
        skew_join(
            weights,
            terms.filter("NOT is_light").select("want", "query", "needed"),
            ["want"],
        )
        .groupBy(*_MATCH, "needed")
        .agg(F.sum("weight").alias("score"))
        .filter("score >= needed")
    )
    return _add_remaining_term_weights(
        candidates, terms.filter("is_light"), weights
    ).drop("lacking")


class SearchIndex:
    """An inverted index stored in one folder as the tables ``postings`` (partitioned by field), ``terms`` and ``summary``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.documents, self.fields = spark.read.parquet(f"{folder}/summary").first()
        self.terms = spark.read.schema(
            "field string, term string, holders long"
        ).parquet(f"{folder}/terms")
        self.postings = spark.read.schema(_POSTING).parquet(f"{folder}/postings")

    @classmethod
    def build(
        cls, documents: DataFrame, fields: Mapping[str, ColumnOrName], folder: str
    ) -> SearchIndex:
        """Index the given text ``fields`` of ``documents``. Each document must have a unique ``doc_id``."""
        text_by_field = F.map_from_arrays(
            F.lit(list(fields)), F.array(*fields.values())
        )
        texts = documents.select(
            F.col("doc_id").cast("long"),
            F.explode(text_by_field).alias("field", "text"),
        )
        postings = term_counts(
            texts, ["doc_id", "field"], tokens("text")
        ).sortWithinPartitions("field", "term")
        lake.partitioned_writer(postings).partitionBy("field").mode(
            "overwrite"
        ).parquet(f"{folder}/postings")
        stored_postings = lake.read_with_matching_schema(postings, f"{folder}/postings")
        terms = stored_postings.groupBy("field", "term").agg(
            F.count("*").alias("holders")
        )
        lake.overwrite(terms.sortWithinPartitions("term"), f"{folder}/terms")
        summary = documents.agg(
            F.count("*").alias("documents"), F.lit(list(fields)).alias("fields")
        )
        lake.overwrite(summary, f"{folder}/summary")
        return cls(documents.sparkSession, folder)

    def _weights(self, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the document frequency (``holders``) and per-document ``weight`` for each term and field set (``want``)."""
        pushdown_terms = [
            term for (term,) in wanted.select("term").limit(PUSHED_TERMS + 1).collect()
        ]

        def filter_to_query_terms(df: DataFrame) -> DataFrame:
            return (
                df.filter(F.col("term").isin(pushdown_terms))
                if len(pushdown_terms) <= PUSHED_TERMS
                else bitmap_prefilter(df, wanted, "term")
            )

        field_terms = wanted.select("want", "term", F.explode("fields").alias("field"))
        searched_fields = field_terms.agg(F.collect_set("field")).first()[0]
        if unknown_fields := sorted(set(searched_fields) - set(self.fields)):
            raise ValueError(
                f"the index has no field {', '.join(unknown_fields)}; there are {', '.join(self.fields)}"
            )
        indexed_terms = spill(
            filter_to_query_terms(self.terms).join(field_terms, ["field", "term"])
        )
        postings = filter_to_query_terms(
            self.postings.filter(F.col("field").isin(searched_fields))
        )
        weights = (
            repartition_by_size(
                skew_join(postings, indexed_terms, ["field", "term"]),
                ["want", "doc_id"],
                BATCH_BYTES,
            )
            .groupBy("want", "doc_id")
            .agg(F.sum(F.col("tf") * idf(self.documents, "holders")).alias("weight"))
        )
        return indexed_terms.groupBy("want").agg(
            F.sum("holders").alias("holders")
        ), spill(weights)

    def search(
        self, queries: DataFrame, mode: MatchMode = "all", count: int = 10
    ) -> DataFrame:
        """Return the top ``count`` documents for each query, given its ``text`` and the ``fields`` to search.

        The result has the other query columns plus ``place``, ``doc_id`` and ``score``. Ties are broken by the lowest
        ``doc_id``. Queries with the same terms and fields are deduplicated and evaluated once.
        """
        if mode not in ("all", "any"):
            raise ValueError(f"a search needs all or any of its terms, not {mode!r}")
        passthrough_columns = queries.drop("text", "fields").columns
        query_keys = ["fields", "terms"]
        normalized_arrays = (
            F.sort_array(F.array_distinct(items))
            for items in ("fields", tokens("text"))
        )
        queries = queries.select(
            *passthrough_columns,
            *(items.alias(name) for items, name in zip(normalized_arrays, query_keys)),
        )
        distinct_queries = spill(
            queries.select(*query_keys)
            .distinct()
            .withColumn("query", F.monotonically_increasing_id())
        )
        query_terms = distinct_queries.select(
            "query", "fields", F.explode("terms").alias("term")
        )
        distinct_terms = spill(
            query_terms.select("fields", "term")
            .distinct()
            .withColumn("want", F.monotonically_increasing_id())
        )
        doc_freqs, weights = self._weights(distinct_terms)
        terms = skew_join(
            query_terms,
            distinct_terms.join(doc_freqs, "want", "left"),
            ["fields", "term"],
        )
        matches = (
            match_all_terms(terms, weights)
            if mode == "all"
            else match_any_term(terms, weights, count)
        )
        top_documents = top_per_group(
            matches, ["query"], ranking_order("score", ["doc_id"]), count
        ).join(distinct_queries, "query")
        return skew_join(queries, top_documents, query_keys).select(
            *passthrough_columns, "place", "doc_id", "score"
        )
