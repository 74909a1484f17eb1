"""Vector similarity search over embeddings, and hybrid keyword and vector search."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.ranking import top_per_group
from signalyard.operators.retrieval import SCORE_DECIMALS, ranking_order, top_matches
from signalyard.operators.vector_index import SAMPLE_SIZE, VectorIndex
from signalyard.operators.vectors import (
    rank_neighbours,
    exact_neighbours,
    nearest_neighbours,
    filter_valid_vectors,
)
from signalyard.sources.catalog import read_table
from signalyard.sources.texts import read_corpus, read_questions
from signalyard.workspace import resolve_output_dir, spill

DIMENSIONS = 64
TARGET_RECALL = 0.95

# Rank constant for reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009).
RRF_RANK_CONSTANT = 60


def _read_embeddings(spark: SparkSession, data_dir: str, dimensions: int) -> DataFrame:
    return filter_valid_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", dimensions
    )


def vector_search(
    spark: SparkSession,
    data_dir: str,
    *,
    queries: DataFrame,
    count: int = 10,
    dimensions: int = DIMENSIONS,
    index_dir: str | None = None,
    probes: int | None = None,
) -> DataFrame:
    """Run an exact nearest-neighbour search for ``queries``, which has ``query_id`` and ``embedding`` columns.

    With ``index_dir``, search the index built by :func:`approx_vector_neighbours` instead. If ``probes`` is omitted,
    it is first calibrated for ``TARGET_RECALL``; use :func:`vector_index_recall` to choose an explicit value.
    """
    query_vectors = filter_valid_vectors(queries, "query_id", "embedding", dimensions)
    if index_dir:
        index = VectorIndex(spark, index_dir)
        neighbours = index.search(
            query_vectors,
            count,
            probes or index.recall_curve(count).probes_for(TARGET_RECALL),
        )
    else:
        neighbours = nearest_neighbours(
            query_vectors, _read_embeddings(spark, data_dir, dimensions), count
        )
    return neighbours.select(
        F.col("id").alias("query_id"),
        "place",
        F.col("neighbour_id").alias("vec_id"),
        "cosine",
    )


def approx_vector_neighbours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    count: int = 5,
    recall: float = TARGET_RECALL,
    sample_size: int = SAMPLE_SIZE,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Find the approximate nearest neighbours of every stored vector, persisting the ``index`` for later searches.

    The index is trained on at most ``sample_size`` vectors but contains all of them. The number of probes is chosen
    to reach the target ``recall``. A recall of 1 skips the index and compares all pairs.
    """
    vectors = _read_embeddings(spark, data_dir, dimensions)
    if recall == 1:
        neighbours = exact_neighbours(vectors, count)
    else:
        index_dir = (
            f"{resolve_output_dir(spark, 'approx_vector_neighbours', out_dir)}/index"
        )
        index = VectorIndex.build(vectors, index_dir, sample_size)
        neighbours = index.neighbours(
            count, index.recall_curve(count).probes_for(recall)
        )
    return neighbours.select(
        F.col("id").alias("vec_id"), "place", "neighbour_id", "cosine"
    )


def vector_index_recall(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    targets: Sequence[float] = (0.8, TARGET_RECALL),
    count: int = 5,
    query_every: int = 50,
    sample_size: int = SAMPLE_SIZE,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Build an ``index`` of the stored vectors and report its search cost and measured recall for each recall target.

    The queries are the vectors whose id is divisible by ``query_every``, and an exact search of all vectors provides
    the ground truth. ``share_compared`` is the fraction of the index that a query is expected to scan.
    """
    vectors = _read_embeddings(spark, data_dir, dimensions)
    index = VectorIndex.build(
        vectors,
        f"{resolve_output_dir(spark, 'vector_index_recall', out_dir)}/index",
        sample_size,
    )
    queries = vectors.filter(F.col("id") % query_every == 0)
    curve = index.recall_curve(count)
    non_self_matches = nearest_neighbours(queries, vectors, count + 1).filter(
        "id != neighbour_id"
    )
    ground_truth = spill(
        rank_neighbours(non_self_matches, count).select("id", "neighbour_id")
    )

    def evaluate_target(target: float) -> DataFrame:
        probes = index.probed(curve.probes_for(target), count + 1)
        return ground_truth.join(
            index.search(queries, count + 1, probes), ["id", "neighbour_id"], "left"
        ).agg(
            F.lit(float(target)).alias("target"),
            F.lit(len(index.lists.sizes)).alias("lists"),
            F.lit(probes).alias("probes"),
            F.lit(curve.share_compared(probes)).alias("share_compared"),
            F.count("*").alias("true_neighbours"),
            F.try_divide(F.count("place"), F.count("*")).alias("recall"),
        )

    return reduce(DataFrame.unionByName, map(evaluate_target, targets))


def hybrid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    depth: int = 50,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Combine each query's top ``depth`` keyword and vector results using reciprocal rank fusion.

    Query and document embeddings are looked up by id in the ``embeddings`` table.
    """
    documents = read_corpus(spark, data_dir)
    questions = read_questions(spark, data_dir)

    def lookup_vectors(df: DataFrame, id_col: str) -> DataFrame:
        return _read_embeddings(spark, data_dir, dimensions).join(
            df.select(F.col(id_col).alias("id")), "id", "left_semi"
        )

    keyword_results = top_matches(documents, ["doc_id"], questions, depth).select(
        "item_id", "doc_id", F.col("place").alias("keyword_rank")
    )
    vector_results = (
        nearest_neighbours(
            lookup_vectors(questions, "item_id"),
            lookup_vectors(documents, "doc_id"),
            depth,
            SCORE_DECIMALS,
        )
        .select("id", "neighbour_id", "place")
        .toDF("item_id", "doc_id", "vector_rank")
    )
    rank_cols = ["keyword_rank", "vector_rank"]
    fused = keyword_results.join(
        vector_results, ["item_id", "doc_id"], "full"
    ).withColumn(
        "fused",
        sum(
            F.coalesce(1 / (RRF_RANK_CONSTANT + F.col(rank_col)), F.lit(0.0))
            for rank_col in rank_cols
        ),
    )
    top_results = top_per_group(
        fused, ["item_id"], ranking_order("fused", ["doc_id"], decimals=12), count
    )
    return top_results.select("item_id", "place", "doc_id", *rank_cols, "fused")
