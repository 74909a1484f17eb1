"""Hard negative mining for contrastive training: rows with another label that score just below an anchor's positives.

Vectors are quantised, so scores are integers and rankings are deterministic across machines. Anchors are scored
against all rows in two passes over column-oriented blocks: the first finds their positives, and the second searches
the score window derived from each positive. Each task emits only its top-k rows per window.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.bond import SCORE_LIMIT, ColumnarBlock
from signalyard.llm.rows import alias_columns
from signalyard.llm.tasks import enumerate_groups, prepare_workers
from signalyard.operators.blocks import BLOCK_ELEMENTS, TopKSearch, search_in_blocks
from signalyard.operators.ranking import latest_per_key, top_per_group
from signalyard.workspace import scratch_tables, spill

_MATCH_SCHEMA = "window long, id long, score long"

# Integer scores need no rounding, so the tolerance is set far below 1.
_EXACT_DECIMALS = 18


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of ``positives`` per anchor and of ``negatives`` per positive.

    A negative must score from ``lowest_pct`` to ``highest_pct`` percent of its positive's score: high enough to be
    hard, and low enough not to be a mislabelled positive. Each component ``x`` is quantised to ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 3
    lowest_pct: int = 50
    highest_pct: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.lowest_pct <= self.highest_pct <= 100
        ):
            raise ValueError(
                "counts and scale must be positive, and the percentages rise from 0 to at most 100"
            )


def _quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    """Drop invalid rows, deduplicate by id and quantise the vectors to integers."""
    # Upper bound on the squared norm, and hence on every score. Null or non-finite components also fail the check.
    norm_bound = F.aggregate(
        "vector",
        F.lit(0.0),
        lambda acc, x: acc + F.pow(F.abs(x.cast("double")) * scale + 1, 2),
    )
    is_valid = norm_bound < SCORE_LIMIT
    deduped_df = latest_per_key(
        df.dropna(subset=["id", "label"]).filter(is_valid), ["id"], df.columns
    )
    quantized = F.transform(
        "vector", lambda component: F.floor(component.cast("double") * scale)
    )
    return deduped_df.withColumn(
        "vector", F.when(F.size("vector") > 0, quantized).otherwise(F.array(F.lit(0)))
    )


def _to_padded_matrices(*blocks: pa.Table) -> list[np.ndarray]:
    """Convert each block's vectors to a matrix, zero-padded to the longest vector across all blocks."""
    block_lengths = [
        np.asarray(pc.list_value_length(block["vector"])) for block in blocks
    ]
    width = max(lengths.max(initial=1) for lengths in block_lengths)
    matrices = [np.zeros((len(lengths), width), np.int64) for lengths in block_lengths]
    for matrix, lengths, block in zip(matrices, block_lengths, blocks):
        matrix[enumerate_groups(lengths)] = pc.list_flatten(block["vector"])
    return matrices


def _scan_block(
    anchors: pa.Table, block: pa.Table, same_label: bool, count: int
) -> pa.Table:
    block = block.sort_by("id")
    anchor_vectors, vectors = _to_padded_matrices(anchors, block)
    columnar = ColumnarBlock(vectors, anchor_vectors)
    ids = np.asarray(block["id"])
    labels = pc.unique(block["label"])
    anchor_labels, row_labels = (
        np.asarray(pc.index_in(side["label"], labels).fill_null(-1))
        for side in (anchors, block)
    )

    matches = [(np.empty(0, np.int64),) * 3]
    queries = anchors.select(["id", "windows"]).to_pydict()
    for anchor, label, anchor_id, windows in zip(
        anchor_vectors, anchor_labels, queries["id"], queries["windows"]
    ):
        candidate_mask = (
            (row_labels == label) & (ids != anchor_id)
            if same_label
            else row_labels != label
        )
        top_k = columnar.best(
            anchor,
            candidate_mask,
            [(window["low"], window["high"]) for window in windows],
            count,
        )
        for window, (row_indices, scores) in zip(windows, top_k):
            matches.append(
                (np.full(len(row_indices), window["window"]), ids[row_indices], scores)
            )
    return pa.table(
        dict(zip(("window", "id", "score"), map(np.concatenate, zip(*matches))))
    )


def _top_k_per_window(
    anchors: DataFrame,
    corpus_df: DataFrame,
    same_label: bool,
    count: int,
    block_elements: int,
) -> DataFrame:
    """Return the top ``count`` rows and their ``rank`` for each numbered score range in the anchors' ``windows``."""
    scan = partial(_scan_block, same_label=same_label, count=count)
    search = TopKSearch(
        scan, _MATCH_SCHEMA, "vector", ["window", "score", "id"], count, _EXACT_DECIMALS
    )
    matches_df = search_in_blocks(anchors, corpus_df, search, block_elements)
    return top_per_group(matches_df, ["window"], [F.desc("score"), "id"], count, "rank")


def _floor_of_percent(score: Column, percent: int) -> Column:
    return F.floor(score.cast("decimal(19,0)") * percent / 100).cast("long")


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Mine exact ``(anchor_id, positive_id, negative_id)`` triplets, with both scores and a ``rank``.

    Rows are ranked by descending inner product, then ascending id. A positive that scores below 0 has no negatives.

    A row is skipped if its id, label or vector is null, if a component is null or non-finite, or if its inner product
    with itself would overflow 64 bits. Shorter vectors are zero-padded. Duplicate ids resolve to the row with the
    greatest label and vector. Other columns are ignored, and empty input yields an empty result.
    """
    prepare_workers(df.sparkSession)
    input_cols = alias_columns(
        id=F.col(id_column).cast("long"),
        label=F.col(label_column),
        vector=F.col(vector_column),
    )
    with scratch_tables(df.sparkSession) as store:
        valid_df = store(
            _quantize_vectors(
                df.select(*input_cols, is_anchor.alias("is_anchor")), config.scale
            )
        )
        anchors = valid_df.filter("is_anchor").drop("is_anchor")
        corpus_df = valid_df.drop("is_anchor")

        full_range = F.struct(
            *alias_columns(
                window=F.col("id"), low=F.lit(-SCORE_LIMIT), high=F.lit(SCORE_LIMIT)
            )
        )
        queries_df = anchors.withColumn("windows", F.array(full_range))
        top_k_df = _top_k_per_window(
            queries_df, corpus_df, True, config.positives, block_elements
        ).filter("score >= 0")
        pair_cols = alias_columns(
            anchor_id=F.col("window"),
            positive_id=F.col("id"),
            positive_score=F.col("score"),
        )
        positives_df = store(
            top_k_df.select(*pair_cols, F.monotonically_increasing_id().alias("window"))
        )

        low = -_floor_of_percent(-F.col("positive_score"), config.lowest_pct)
        high = _floor_of_percent(F.col("positive_score"), config.highest_pct)
        score_windows = F.collect_list(
            F.struct("window", *alias_columns(low=low, high=high))
        ).alias("windows")
        queries_df = anchors.join(
            positives_df.groupBy(F.col("anchor_id").alias("id")).agg(score_windows),
            "id",
        )
        negatives_df = _top_k_per_window(
            queries_df, corpus_df, False, config.negatives, block_elements
        )
        triplets_df = positives_df.join(negatives_df, "window").selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
        return spill(triplets_df)
