"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random

import pytest

from signalyard.llm.chat_digests import compute_repair_digests
from signalyard.llm.chat_repair import repair_conversations
from signalyard.llm.glr import EDGE, RepairParser, RoleGrammar, find_min_cost_path
from signalyard.llm.turns import TURN_BYTES, build_turn_blocks
from tests.llm.chats import (
    CONVERSATIONS_SCHEMA,
    in_order,
    repair_by_brute_force,
    generate_malformed_chats,
)
from tests.support import assert_rows_equal, make_df, rows

TEXTS = [
    "Hello.",
    "Why? \n",
    "Fine!",
    "Yes.",
    "No.",
    "Voilà.",
    "cut of",
    "Ends.\u00a0",
    "",
    " \t\r",
    None,
]


def parse_turns(initials, faults=None, grammar=RoleGrammar()):
    return RepairParser(grammar).parse(
        initials, faults or "-" * len(initials), EDGE, is_last=True
    )[EDGE]


@pytest.mark.parametrize(
    ("initials", "faults", "expected"),
    [
        ("", "", (0, "", "")),
        ("suaua", "-----", (0, "KKKKK", "suaua")),
        ("s", "-", (4, "D", "")),
        ("uu", "--", (3, "KR", "ua")),
        ("uua", "---", (3, "KIKK", "uaua")),
        ("uau", "--t", (4, "KKD", "ua")),
        ("ua", "-b", (7, "KDI", "ua")),
        ("a", "-", (3, "IK", "ua")),
    ],
)
def test_repairs_match_hand_computed_results(initials, faults, expected):
    assert parse_turns(initials, faults) == expected


def test_custom_grammar_allows_tool_calls_and_custom_costs_change_repair():
    rules = (
        ("chat", ""),
        ("chat", "chat u reply"),
        ("reply", "a"),
        ("reply", "reply t a"),
    )
    assert RepairParser(RoleGrammar(rules)).legal_pairs() == ["at", "au", "ta", "ua"]
    assert parse_turns("uatatua", grammar=RoleGrammar(rules)) == (
        3,
        "KKKKKIKK",
        "uatataua",
    )
    assert parse_turns("uua", grammar=RoleGrammar(delete=1)) == (1, "DKK", "ua")


@pytest.mark.parametrize(
    "rules", [(("chat", ""), ("chat", "u a chat")), (("chat", "s u a"),)]
)
def test_rejects_grammars_not_always_satisfiable_in_bounded_space(rules):
    with pytest.raises(ValueError, match="the rules"):
        RepairParser(RoleGrammar(rules))


def test_blockwise_min_cost_path_matches_whole_conversation_repair():
    rng, parser = random.Random(0), RepairParser()
    for _ in range(100):
        initials, faults = (
            "".join(rng.choices(alphabet, k=40)) for alphabet in ("suuaa ", "-----bdt")
        )
        blocks = [
            (initials[start : start + 7], faults[start : start + 7], start == 35)
            for start in range(0, 40, 7)
        ]
        path = find_min_cost_path(parser.passages(*block) for block in blocks)
        repairs = [
            parser.parse(*block[:2], step.entry, block[2])[step.exit]
            for block, step in zip(blocks, path)
        ]
        assert (
            sum(step.cost for step in path),
            "".join(repair.audit for repair in repairs),
        ) == parse_turns(initials, faults)[:2]


@pytest.mark.parametrize("block_turns", [512, 2])
def test_malformed_chat_repairs_match_brute_force(spark, block_turns):
    records = generate_malformed_chats(250, TEXTS)
    records += [(900, 1, "user", "Again.")] * 5 + [
        (901, 0, "user", "long " * 100_000 + "end.")
    ]
    expected_report, expected_turns = [], []
    for conv_id, chat in in_order(records).items():
        report_fields, repaired = repair_by_brute_force(chat)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        expected_report.append((conv_id, *report_fields, digest))
        expected_turns += [
            (conv_id, turn_number, *turn) for turn_number, turn in enumerate(repaired)
        ]
    chats_df = make_df(
        spark, f"{CONVERSATIONS_SCHEMA}, block int, turns int, audit int", records
    ).repartition(3)
    result = repair_conversations(chats_df, block_turns=block_turns)
    assert_rows_equal(compute_repair_digests(result), expected_report)
    assert_rows_equal(result.turns().drop("edit", "source_turn"), expected_turns)


def test_repaired_turns_record_edit_and_source_turn(spark):
    records = [
        (1, -(2**63), "assistant", "Hi."),
        (1, 5, "user", "So?"),
        (1, 2**63 - 1, "user", "So."),
    ]
    result = repair_conversations(make_df(spark, CONVERSATIONS_SCHEMA, records))
    expected = [
        ("user", "I", None),
        ("assistant", "K", -(2**63)),
        ("user", "K", 5),
        ("assistant", "R", 2**63 - 1),
    ]
    assert (
        rows(result.turns().orderBy("turn"), "role", "edit", "source_turn") == expected
    )
    assert rows(result.report(), "gaps", "cost") == [(None, 6)]


@pytest.mark.usefixtures("as_if_large")
def test_block_size_is_bounded_for_skewed_conversations(spark):
    duplicate_rows = [(1, 0, "user", "Hi.")] * 1000
    null_turn_rows = [(2, None, "user", f"{n}.") for n in range(1000)]
    records = (
        duplicate_rows
        + null_turn_rows
        + [(3, n, "user", "x" * 19 * TURN_BYTES) for n in range(10)]
    )
    unsplit_df, split_df = build_turn_blocks(
        make_df(spark, CONVERSATIONS_SCHEMA, [*records, (4, 0, "user", "Hi.")]), 40
    )
    assert rows(unsplit_df, "conv_id") == [(4,)]
    for conv_id, chat in in_order(records).items():
        is_last_flags, blocks = zip(
            *rows(
                split_df.filter(f"conv_id = {conv_id}").orderBy("block"),
                "is_last",
                "turns",
            )
        )
        assert [
            turn for block in blocks for turn in block
        ] == chat and is_last_flags.index(True) == len(is_last_flags) - 1
        assert max(map(len, blocks)) == (2 if conv_id == 3 else 40)


def test_empty_input_returns_no_conversations(spark):
    result = repair_conversations(make_df(spark, CONVERSATIONS_SCHEMA, []))
    assert rows(compute_repair_digests(result)) == rows(result.turns()) == []
