from itertools import accumulate, groupby

import numpy as np
import pytest

from signalyard.llm.genetic import UNASSIGNED, Island
from signalyard.llm.packing import (
    TOKEN_ID_DTYPE,
    EvolutionConfig,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from signalyard.llm.tokenizing import Tokenizer
from tests.llm.corpus import generate_text, make_texts_df
from tests.llm.test_tokens import WORDS, reference_token_ids
from tests.support import assert_rows_equal, make_df, rows

# Best-fit decreasing needs 11 bins of capacity 100 for these lengths, but the optimum is 9.
ADVERSARIAL_LENGTHS = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12


def assert_contiguous(placements, capacity):
    for _, pieces in groupby(sorted(placements), lambda piece: piece[0]):
        _, offsets, lengths = zip(*pieces)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )


def test_offspring_assign_every_item_once_within_bin_capacity():
    rng = np.random.default_rng(3)
    island = Island(rng.integers(1, 101, 300), 100, rng)
    parents = [island.best_fit(np.full(300, UNASSIGNED), 1.0) for _ in range(2)]
    for _ in range(200):
        parents = [island.child(*parents), parents[0]]
        assert (
            parents[0].min() == 0
            and 0
            < island.fills(parents[0]).min()
            <= island.fills(parents[0]).max()
            <= 100
        )


def test_evolution_beats_best_fit_decreasing_and_is_deterministic(spark):
    pieces = make_df(
        spark, "length long", [(length,) for length in ADVERSARIAL_LENGTHS]
    )

    def run_packing(**config_kwargs):
        return rows(
            pack_pieces(pieces, 100, EvolutionConfig(**config_kwargs)),
            "sequence_id",
            "offset",
            "length",
        )

    greedy = run_packing(children=0, epochs=1)
    evolved = run_packing(children=100)
    assert [len({piece[0] for piece in packing}) for packing in (greedy, evolved)] == [
        11,
        9,
    ]
    assert_contiguous(evolved, 100)
    assert_rows_equal(run_packing(children=100), evolved)


def test_sharded_packing_has_disjoint_sequences_and_little_padding(spark):
    lengths = np.minimum(
        np.random.default_rng(4).lognormal(4, 1, 3000).astype(int) + 1, 512
    ).tolist()
    pieces = make_df(spark, "length long", [(length,) for length in lengths])
    placements = rows(
        pack_pieces(pieces, 512, EvolutionConfig(shard_size=500)),
        "sequence_id",
        "offset",
        "length",
    )
    assert_contiguous(placements, 512)
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert len({piece[0] for piece in placements}) <= sum(lengths) / 512 + 6


@pytest.mark.parametrize("shard_size", [100, 12], ids=["pooled once", "pooled twice"])
def test_repacks_underfilled_sequences_across_shards(spark, shard_size):
    pieces = make_df(spark, "length long", [(10,)] * 600)
    config = EvolutionConfig(shard_size=shard_size, epochs=1)
    placements = rows(
        pack_pieces(pieces, 100, config), "sequence_id", "offset", "length"
    )
    assert_contiguous(placements, 100)
    assert (len(placements), len({piece[0] for piece in placements})) == (600, 60)


def test_unpackable_rows_are_retained_with_null_offset(spark):
    pieces = make_df(
        spark,
        "length long, offset string, item int",
        [(length, "old", 7) for length in (None, 0, 9, 8)],
    )
    expected = [(None, None, 7), (0, None, 7), (9, None, 7), (8, 0, 7)]
    assert_rows_equal(pack_pieces(pieces, 8).drop("sequence_id"), expected)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        None,
        "",
        "a " * 62,
        "a " * 63,
        "a " * 64,
        "a " * 127,
        generate_text(5000, 1),
        *(generate_text(n, n) for n in range(30)),
    ]
    records = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = make_df(spark, "doc_id long, text string, ids int, piece int", records)
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, Tokenizer.from_file(WORDS), 64, end_id=1), 64
    )
    actual = []
    for _, length, ids, pieces in rows(assemble_sequences(packed_df)):
        ids = np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        assert len(ids) == length <= 64
        actual += [
            (doc_id, piece, ids[offset : offset + size])
            for offset, doc_id, piece, size in pieces
        ]
    encoded = zip(
        records, reference_token_ids(WORDS, [text or "" for _, text in records])
    )
    expected = [
        (row[0], n, [*ids, 1][64 * n : 64 * n + 64])
        for row, ids in encoded
        for n in range(len(ids) // 64 + 1)
    ]
    assert_rows_equal(actual, expected)


def test_empty_input_returns_no_sequences(spark):
    assert (
        rows(
            pack_pieces(
                tokenize_into_pieces(
                    make_texts_df(spark, []), Tokenizer.from_file(WORDS), 64, 1
                ),
                64,
            )
        )
        == []
    )


def test_config_rejects_zero_islands():
    with pytest.raises(ValueError, match="positive"):
        EvolutionConfig(islands=0)


def min_bins_by_brute_force(lengths, bin_loads=()):
    """Return the minimum number of bins of capacity 100, trying each item in every bin it fits and in a new bin."""
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    feasible_bins = [
        (i, load) for i, load in enumerate([*bin_loads, 0]) if load + first <= 100
    ]
    candidates = [
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :]) for i, load in feasible_bins
    ]
    return min(min_bins_by_brute_force(rest, candidate) for candidate in candidates)


def test_small_inputs_match_brute_force_optimum():
    rng, n_improved = np.random.default_rng(5), 0
    for _ in range(150):
        island = Island(rng.integers(18, 55, 8), 100, rng)
        greedy_bins, evolved_bins = (
            island.evolve([], 4, children)[0].max() + 1 for children in (0, 216)
        )
        assert evolved_bins == min_bins_by_brute_force(island.lengths.tolist())
        n_improved += evolved_bins < greedy_bins
    assert n_improved > 3


def test_search_continues_while_bin_count_improves():
    island = Island(np.array(ADVERSARIAL_LENGTHS * 100), 100, np.random.default_rng(6))
    greedy, evolved = (
        island.evolve([], 4, children)[0]
        for children in (0, EvolutionConfig().children)
    )
    assert island.fills(evolved).max() <= 100
    # The optimum is 900 bins, and one epoch closes three quarters of the optimality gap.
    assert greedy.max() + 1 == 1100 and evolved.max() + 1 <= 950


def test_joins_placements_without_shuffling_stored_pieces(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("signalyard.llm.packing.RUN_BITS", 4)
    tables_before = spark.catalog.listTables()
    pieces = spark.range(500, numPartitions=3).selectExpr(
        "id", "id * 37 % 110 AS length"
    )
    packed_df = pack_pieces(pieces, 100, EvolutionConfig(epochs=1))
    actual = packed_df.collect()
    assert sorted(row.id for row in actual) == list(range(500))
    assert all(
        (row.sequence_id is not None) == (1 <= row.length <= 100) for row in actual
    )
    assert_contiguous(
        [
            (row.sequence_id, row.offset, row.length)
            for row in actual
            if row.offset is not None
        ],
        100,
    )
    plan_lines = packed_df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan_index = next(i for i, line in enumerate(plan_lines) if "FileScan" in line)
    assert "[row#" in plan_lines[scan_index] and not any(
        "Exchange" in line for line in plan_lines[:scan_index]
    )
    assert spark.catalog.listTables() == tables_before
