"""Exact top-k TF-IDF retrieval for a batch of queries, and extraction of each entry's top terms.

A term's weight is its frequency in an entry times ``ln((N + 1) / (df + 1))``. An entry's score for a query
is the sum of the weights of the distinct terms they share.

Common words make nearly every entry match every query, so joining on the term would shuffle about one row
per query-entry pair. Instead, each entry is tokenised once and never shuffled. Spark computes the document
frequencies of the query terms, and each task then emits only its top entries per query. For short queries,
or for many batches over the same corpus, ``search_index`` is more efficient.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, to_column
from signalyard.functions.text import count_items
from signalyard.operators.batches import BATCH_COLUMN, Batches
from signalyard.operators.blocks import BLOCK_ELEMENTS, TopKSearch, search_in_blocks
from signalyard.operators.joins import bitmap_prefilter, skew_join
from signalyard.operators.ranking import top_per_group
from signalyard.workspace import spill

# Pickle the task functions by value, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORE_DECIMALS = 6


def idf(entries: int, doc_freq: ColumnOrName) -> Column:
    """Return the inverse document frequency of a term found in ``doc_freq`` out of ``entries`` documents."""
    return F.ln((entries + 1) / (to_column(doc_freq) + 1))


def term_counts(
    entries: DataFrame, keys: Sequence[str], terms: ColumnOrName
) -> DataFrame:
    """Return one row per entry and distinct ``term`` with its term frequency ``tf``, without a shuffle."""
    return entries.select(*keys, F.inline(count_items(terms)).alias("term", "tf"))


def ranking_order(
    score: ColumnOrName, keys: Sequence[str], decimals: int = SCORE_DECIMALS
) -> list[ColumnOrName]:
    """Order by descending score, then by ``keys``. Scores are rounded so that summation order cannot break a tie."""
    return [F.round(score, decimals).desc(), *keys]


def _top_score_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the top ``count`` scores, plus any that may tie with them after rounding.

    Among identical scores only the first ``count`` are needed, since ties are broken by the lowest keys.
    """
    if len(scores) <= count:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -count)[-count]
    candidates = np.flatnonzero(
        scores >= kth_score - (kth_score + 2) * 10.0**-SCORE_DECIMALS
    )
    candidates = candidates[np.argsort(scores[candidates], kind="stable")]
    return candidates[
        np.arange(len(candidates))
        - np.searchsorted(scores[candidates], scores[candidates])
        < count
    ]


def _build_postings(
    entries: pa.Table, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build posting lists for ``vocabulary``, returned as entry row indices, term frequencies and per-term offsets."""
    term_ids = pc.index_in(pc.list_flatten(entries["terms"]), vocabulary)
    entry_rows = np.asarray(
        pc.list_parent_indices(entries["terms"]).filter(term_ids.is_valid())
    )
    pairs, tf = np.unique(
        np.asarray(term_ids.drop_null(), np.int64) * entries.num_rows + entry_rows,
        return_counts=True,
    )
    return (
        pairs % entries.num_rows,
        tf,
        np.searchsorted(pairs, np.arange(len(vocabulary) + 1) * entries.num_rows),
    )


def _search_block(
    queries: pa.Table, entries: pa.Table, keys: Sequence[str], count: int
) -> pa.Table:
    """Score a block of entries term-at-a-time using posting lists, and return the top candidates per query."""
    entries = entries.sort_by([(key, "ascending") for key in keys])
    terms = pc.list_flatten(queries["terms"]).combine_chunks().dictionary_encode()
    (posting_rows, tf, offsets), term_ids = _build_postings(
        entries, terms.dictionary
    ), np.asarray(terms.indices)
    posting_slices = map(
        slice, offsets[term_ids].tolist(), offsets[term_ids + 1].tolist()
    )
    weighted_slices = zip(posting_slices, np.asarray(pc.list_flatten(queries["idf"])))

    results = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0, np.int64),
        )
    ]
    for item_id, num_terms in zip(
        queries["item_id"].to_pylist(),
        pc.list_value_length(queries["terms"]).to_pylist(),
    ):
        query_slices = list(islice(weighted_slices, num_terms))
        matches = np.concatenate(
            [posting_rows[postings] for postings, _ in query_slices]
        )
        scores = np.bincount(
            matches,
            np.concatenate(
                [tf[postings] * weight for postings, weight in query_slices]
            ),
        )
        match_counts = np.bincount(matches)
        matched_rows = np.flatnonzero(match_counts)
        top_rows = matched_rows[_top_score_indices(scores[matched_rows], count)]
        results.append(
            (
                np.full(len(top_rows), item_id),
                top_rows,
                scores[top_rows],
                match_counts[top_rows],
            )
        )
    item_ids, rows, scores, match_counts = map(np.concatenate, zip(*results))
    key_columns = {key: entries[key].take(rows) for key in keys}
    return pa.table(
        {
            "item_id": item_ids,
            **key_columns,
            "score": scores,
            "matched_terms": match_counts.astype(np.int32),
        }
    )


def score_candidates(
    entries: DataFrame,
    keys: Sequence[str],
    queries: DataFrame,
    count: int,
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Return the exact ``score`` and ``matched_terms`` for a superset of each query's top ``count`` entries.

    Both ``entries`` and ``queries`` must have a ``tokens`` array column. Queries are identified by ``item_id``.
    """
    query_terms = queries.select(
        "item_id", F.explode(F.array_distinct("tokens")).alias("term")
    )
    corpus = spill(entries.select(*keys, F.col("tokens").alias("terms")))
    corpus_terms = bitmap_prefilter(
        corpus.select(F.explode(F.array_distinct("terms")).alias("term")),
        query_terms,
        "term",
    )
    weighted_term = F.struct("term", idf(corpus.count(), "count").alias("idf"))
    weighted_queries = (
        skew_join(query_terms, corpus_terms.groupBy("term").count(), ["term"])
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_list(weighted_term)).alias("own"))
        .select("item_id", F.col("own.term").alias("terms"), "own.idf")
    )
    schema = f"item_id long, {corpus.select(*keys).schema.toNullable().toDDL()}, score double, matched_terms int"
    score_block = partial(_search_block, keys=keys, count=count)
    search = TopKSearch(
        score_block, schema, "terms", ["item_id", "score", *keys], count, SCORE_DECIMALS
    )
    return search_in_blocks(weighted_queries, corpus, search, block_elements)


def top_matches(
    entries: DataFrame, keys: Sequence[str], queries: DataFrame, count: int
) -> DataFrame:
    """Return each query's top ``count`` entries with their rank in ``place``. Ties are broken by the lowest keys."""
    return top_per_group(
        score_candidates(entries, keys, queries, count),
        ["item_id"],
        ranking_order("score", keys),
        count,
    )


def _escape_term(term: ColumnOrName) -> Column:
    """Escape backslashes and newlines so that each term maps to a unique single-line string."""
    return F.replace(
        F.replace(term, F.lit("\\"), F.lit(r"\\")), F.lit("\n"), F.lit(r"\n")
    )


def _term_shard(line: ColumnOrName, batches: Batches) -> Column:
    """Return the ID of the shard that aggregates a term's counts across all batches."""
    return F.pmod(F.xxhash64(line), F.lit(batches.count)).cast("int")


def _code(line: ColumnOrName) -> Column:
    """Return a 32-bit hash of a term, which rarely collides within a shard."""
    return F.hash(line)


def _find_shared_terms(
    batched_entries: DataFrame, terms: Column, batches: Batches
) -> DataFrame:
    """Return each batch's terms with a global document frequency (``holders``) above 1, keyed by ``shard`` and ``code``.

    The escaped term (``line``) is only populated on a hash collision. Data is shuffled as one packed row per
    batch and shard, since one row per term would double the shuffle size.
    """
    entry_terms = batched_entries.select(
        BATCH_COLUMN, F.explode(F.array_distinct(terms)).alias("term")
    ).dropna(subset="term")
    batch_counts = (
        entry_terms.groupBy(BATCH_COLUMN, _escape_term("term").alias("line"))
        .count()
        .groupBy(_term_shard("line", batches).alias("shard"), BATCH_COLUMN)
        .agg(
            F.collect_list(
                F.struct("line", F.col("count").cast("int").alias("count"))
            ).alias("own")
        )
        .select(
            "shard",
            BATCH_COLUMN,
            F.array_join("own.line", "\n").alias("lines"),
            "own.count",
        )
        .repartitionById(batches.count, "shard")
        .select(
            "shard",
            BATCH_COLUMN,
            F.inline(F.arrays_zip(F.split("lines", "\n"), "count")).alias(
                "line", "count"
            ),
        )
    )
    hash_window = Window.partitionBy("code", "shard").orderBy("line")
    doc_freqs = batch_counts.withColumn("code", _code("line")).select(
        "*",
        F.sum("count")
        .over(hash_window.rangeBetween(Window.currentRow, Window.currentRow))
        .alias("holders"),
        F.sum("count")
        .over(
            hash_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("all"),
    )
    term_stats = F.struct(
        "code",
        F.when(F.col("holders") < F.col("all"), F.col("line")).alias("line"),
        "holders",
    )
    return (
        doc_freqs.filter("holders > 1")
        .groupBy(BATCH_COLUMN, "shard")
        .agg(F.collect_list(term_stats).alias("own"))
        .select(BATCH_COLUMN, "shard", "own.code", "own.line", "own.holders")
        .repartitionById(batches.count, BATCH_COLUMN)
        .select(
            BATCH_COLUMN, "shard", F.inline(F.arrays_zip("code", "line", "holders"))
        )
    )


def top_tfidf_terms(
    entries: DataFrame, keys: Sequence[str], terms: Column, count: int
) -> DataFrame:
    """Return the ``count`` terms with the highest TF-IDF ``score`` for each entry.

    Terms are extracted, scored and ranked within their entry's batch. Only per-batch frequencies are shuffled.
    """
    batches = Batches(entries)
    batched_entries = batches.shared(entries, *keys)
    shared_terms = _find_shared_terms(batched_entries, terms, batches).alias("shared")
    line = _escape_term("own.term")
    join_condition = (
        (F.col(f"shared.{BATCH_COLUMN}") == F.col(f"own.{BATCH_COLUMN}"))
        & (F.col("shared.shard") == _term_shard(line, batches))
        & (F.col("shared.code") == _code(line))
        & (F.isnull("shared.line") | (F.col("shared.line") == line))
    )
    counts = (
        term_counts(batched_entries, [*keys, BATCH_COLUMN], terms)
        .alias("own")
        .join(shared_terms.hint("shuffle_hash"), join_condition, "left")
    )
    score = F.col("tf") * idf(entries.count(), F.coalesce("shared.holders", F.lit(1)))
    scored = counts.select("own.*", score.alias("score")).drop("tf")
    return top_per_group(
        scored, [*keys, BATCH_COLUMN], ranking_order("score", ["term"]), count
    ).drop(BATCH_COLUMN)
