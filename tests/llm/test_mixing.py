import random

import pytest
from pyspark.sql import functions as F

from signalyard.llm.mixing import allocate_copies, build_cyclic_weights, explode_copies
from tests.support import assert_rows_equal, make_df, rows

WEIGHTS_SCHEMA = "source string, weight double"


def targets_by_bisection(sizes, weights, volume, max_epochs):
    low, high = 0, 1e12
    for _ in range(200):
        scale = (low + high) / 2
        targets = {
            source: min(max_epochs * size, scale * weights[source])
            for source, size in sizes.items()
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < volume * sum(sizes.values())
            else (low, scale)
        )
    return targets


def test_sources_reach_capped_targets_regardless_of_partitioning(spark, as_if_large):
    rng = random.Random(3)
    weights = {"hot": 1.0, "a": 9.0, "b": 4.0, "c": 2.0, "d": 1.0, None: 0.1}
    sources = rng.choices(list(weights), [50, 2, 12, 14, 12, 10], k=3000)
    records = [
        (doc_id, source, rng.randrange(200)) for doc_id, source in enumerate(sources)
    ]
    docs = make_df(spark, "doc_id long, source string, words long", records)

    def collect_allocations(docs):
        return rows(
            allocate_copies(
                docs,
                make_df(spark, WEIGHTS_SCHEMA, weights.items()),
                1.5,
                2,
                size=F.col("words"),
            )
        )

    allocations = collect_allocations(docs)
    sizes = {
        name: sum(words for _, source, words in records if source == name)
        for name in weights
    }
    for name, target in targets_by_bisection(sizes, weights, 1.5, 2).items():
        source_rows = [row[2:] for row in allocations if row[1] == name]
        assert [(size, actual_target) for _, size, actual_target, _ in source_rows] == [
            (sizes[name], pytest.approx(target))
        ] * len(source_rows)
        assert (
            abs(sum(words * copies for words, *_, copies in source_rows) - target)
            <= 100
        )
        assert all(abs(copies - target / sizes[name]) < 1 for *_, copies in source_rows)
    assert_rows_equal(collect_allocations(docs.repartition(3)), allocations)


def test_seed_breaks_ties_and_document_is_excluded_unless_it_reduces_target_error(
    spark,
):
    docs = make_df(
        spark,
        "doc_id long, source string, text string",
        [(doc_id, "a", "x y") for doc_id in range(21)],
    )
    weights = make_df(spark, WEIGHTS_SCHEMA, [("a", 1)])
    sample_a, sample_b = (
        set(
            rows(
                explode_copies(allocate_copies(docs, weights, 0.5, seed=seed)), "doc_id"
            )
        )
        for seed in (0, 1)
    )
    assert len(sample_a) == len(sample_b) == 10 and sample_a != sample_b


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark,
        "source string",
        [(source,) for source in ["b", None, "é", "B", "b", "a10", "a2"]],
    )
    expected = [
        ("B", 3.0),
        ("a10", 1.0),
        ("a2", 2.0),
        ("b", 3.0),
        ("é", 1.0),
        (None, 2.0),
    ]
    assert_rows_equal(build_cyclic_weights(docs, [3, 1, 2]), expected)


def test_handles_edge_case_rows_when_budget_exceeds_all_caps(spark):
    records = [(1, "a", "x y")] * 2 + [
        (None, None, "z " * 100_000),
        (2, "empty", None),
        (3, "unweighed", "x"),
    ]
    docs = make_df(
        spark,
        "doc_id long, source string, text string, copies string, draw int",
        records,
    )
    weights = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1), ("a", None), (None, 1), ("empty", 1), ("absent", 5)],
    )
    mixed_df = explode_copies(allocate_copies(docs, weights, volume=10, max_epochs=2))
    expected = [(1, 4, 8.0, 0), (1, 4, 8.0, 1)] * 2 + [
        (None, 100_000, 200_000.0, epoch) for epoch in (0, 1)
    ]
    assert_rows_equal(
        mixed_df.select("doc_id", "source_size", "target", "epoch"), expected
    )


def test_empty_input_returns_empty_mix(spark):
    docs = make_df(spark, "doc_id long, source string, text string", [])
    assert rows(allocate_copies(docs, build_cyclic_weights(docs, [1]))) == []
