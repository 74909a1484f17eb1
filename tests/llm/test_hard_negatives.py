import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalyard.llm.bond import SCORE_LIMIT, ColumnarBlock
from signalyard.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.support import assert_rows_equal, make_df, rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def triples_by_brute_force(records, anchors):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in records
    }
    labels = {vec_id: label for vec_id, _, label in records}
    triples = []
    for anchor in anchors:
        scores = {
            other: sum(x * y for x, y in zip(quantized[anchor], vector))
            for other, vector in quantized.items()
        }
        ranked = sorted(
            scores.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        for positive in [other for other in ranked if labels[other] == labels[anchor]][
            :5
        ]:
            in_window = (
                other
                for other in ranked
                if 50 * scores[positive] <= 100 * scores[other] <= 95 * scores[positive]
            )
            for rank, negative in enumerate(
                [other for other in in_window if labels[other] != labels[anchor]][:3], 1
            ):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return triples


@pytest.mark.parametrize("largest", [2, 200, 10**7, 10**9])
def test_scan_returns_top_k_for_each_score_window(largest):
    rng = np.random.default_rng(largest)
    vectors = (
        rng.integers(-largest, largest + 1, (600, 21)) * 0.8 ** np.arange(21)
    ).astype(np.int64)
    block = ColumnarBlock(vectors, vectors)
    for anchor in [*vectors[:60], np.zeros(21, np.int64)]:
        scores, candidate_mask = vectors @ anchor, rng.random(600) < rng.choice(
            [0, 0.03, 0.9]
        )
        windows = [
            (-SCORE_LIMIT, SCORE_LIMIT),
            *(rng.choice(scores, 2).tolist() for _ in range(3)),
        ]
        for (low, high), (top_indices, top_scores) in zip(
            windows, block.best(anchor, candidate_mask, windows, 3)
        ):
            in_window = np.flatnonzero(
                candidate_mask & (scores >= low) & (scores <= high)
            )
            assert (
                top_indices.tolist()
                == sorted(in_window, key=lambda row: -scores[row])[:3]
            )
            assert top_scores.tolist() == scores[top_indices].tolist()


def test_scan_prunes_most_values_when_anchor_has_few_dominant_dimensions():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-100, 100, (5000, 64))
    anchor = rng.permutation([500] * 6 + [1] * 58)
    block = ColumnarBlock(vectors, anchor[None])
    ((top_indices, _),) = block.best(
        anchor, np.ones(5000, bool), [(-SCORE_LIMIT, SCORE_LIMIT)], 5
    )
    assert (
        top_indices.tolist() == np.argsort(-vectors @ anchor)[:5].tolist()
        and block.values_read < 0.15 * vectors.size
    )


@pytest.mark.parametrize("block_elements", [10**6, 200], ids=["broadcast", "tiles"])
def test_triples_match_brute_force_with_many_duplicate_vectors(spark, block_elements):
    vectors = np.random.default_rng(1).normal(0, 0.2, (300, 12))
    vectors[::3] = vectors[0]
    records = [
        (vec_id, vector.tolist(), vec_id % 7 // 2)
        for vec_id, vector in enumerate(vectors, -20)
    ]
    vectors_df = make_df(spark, VECTORS_SCHEMA, records).repartition(3)
    result_df = mine_hard_negatives(
        vectors_df, F.col("vec_id") % 10 == 0, block_elements=block_elements
    )
    assert_rows_equal(result_df, triples_by_brute_force(records, range(-20, 280, 10)))


def test_score_window_bounds_are_inclusive(spark):
    records = [
        (0, [1.0], "a"),
        (1, [100.0], "a"),
        *((score, [float(score)], "b") for score in (49, 50, 95, 96)),
    ]
    vectors_df = make_df(spark, "key int, values array<float>, topic string", records)
    result_df = mine_hard_negatives(
        vectors_df, F.col("key") == 0, MiningConfig(scale=1), "key", "values", "topic"
    )
    assert_rows_equal(result_df, [(0, 1, 1, 95, 100, 95), (0, 1, 2, 50, 100, 50)])


def test_scores_remain_exact_beyond_double_precision(spark):
    records = [
        (0, [1e7, 1 / 256], 0),
        (1, [1e7, 1 / 256], 0),
        *((2 + n, [5e6, n / 256], 1) for n in range(3)),
    ]
    actual = rows(
        mine_hard_negatives(
            make_df(spark, VECTORS_SCHEMA, records), F.col("vec_id") == 0
        )
    )
    assert sorted(actual) == triples_by_brute_force(records, [0]) and len(actual) == 2


def test_handles_invalid_rows_and_column_name_collisions(spark):
    valid_records = [
        (0, [1.0, 1.0], 0),
        (1, [1.0], 0),
        (2, [0.3, 0.3, 9.0], 1),
        (3, [], 1),
        (4, [0.0], 0),
        (5, [-1.0], 0),
    ]
    invalid_records = [
        (None, [0.7], 1),
        (6, None, 1),
        (7, [0.7], None),
        (8, [0.7, None], 1),
        (9, [0.7, 0, math.nan], 1),
    ]
    invalid_records += [
        (10, [0.7, 0, -math.inf], 1),
        (11, [0.7, 0, 1e30], 1),
        valid_records[2],
        (1, [0.5], 0),
    ]
    vectors_df = make_df(
        spark,
        f"{VECTORS_SCHEMA}, id string, score string, windows int",
        valid_records + invalid_records,
    )
    assert_rows_equal(
        mine_hard_negatives(vectors_df, F.lit(True)),
        triples_by_brute_force(valid_records, range(6)),
    )


@pytest.mark.parametrize(
    "records", [[], [(1, [1.0], 0), (2, [1.0], 0)], [(0, [1.0], 0)]]
)
def test_returns_no_triples_without_rows_anchors_or_positives(spark, records):
    assert (
        rows(
            mine_hard_negatives(
                make_df(spark, VECTORS_SCHEMA, records), F.col("vec_id") == 0
            )
        )
        == []
    )
