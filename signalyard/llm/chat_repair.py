"""Minimum-cost repair of conversation structure, with an audit trail of every edit.

Spark orders the turns and detects their faults. The parser receives only two characters per turn, so no text
leaves the JVM. Single-block conversations are parsed directly. The blocks of a longer conversation are parsed in
parallel from every possible entry stack, and only the resulting summaries are grouped to find the minimum-cost path.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.columns import bind_once, first_matching_label
from signalyard.llm import glr
from signalyard.llm.glr import RepairParser, RoleGrammar
from signalyard.llm.rows import alias_columns
from signalyard.llm.tasks import prepare_workers
from signalyard.llm.turns import BLOCK_TURNS, build_turn_blocks
from signalyard.operators.joins import null_safe_skew_join
from signalyard.operators.ordered import ordered_scan, running_sum
from signalyard.workspace import Store, scratch_tables, spill

WHITESPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")

FAULT_CODES = {
    "blank": glr.BLANK,
    "duplicate": glr.DUPLICATE,
    "truncated": glr.TRUNCATED,
}

_BLOCK_KEYS = ["conv_id", "block"]
_UNKNOWN_ROLE = " "

_EDIT_STEP_TYPE = pa.struct(
    {"edit": pa.string(), "source": pa.int32(), "role": pa.string()}
)
_EDIT_SCRIPT_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(_EDIT_STEP_TYPE)}
)


def _encode_faults(turns: Column, duplicate_positions: Column) -> Column:
    """Encode the first matching fault of each turn as one character.

    ``duplicate_positions`` lists the positions of turns that duplicate a turn in an earlier block.
    """

    def encode_messages(messages: Column) -> Column:
        def classify_turn(turn: Column, pos: Column) -> Column:
            is_duplicate = (F.array_position(messages, turn) <= pos) | F.array_contains(
                duplicate_positions, pos
            )
            return bind_once(
                F.right(F.rtrim(turn["text"], F.lit(WHITESPACE)), F.lit(1)),
                lambda last_char: first_matching_label(
                    {
                        glr.BLANK: last_char == "",
                        glr.DUPLICATE: is_duplicate,
                        glr.TRUNCATED: ~last_char.isin(*SENTENCE_TERMINATORS),
                    },
                    glr.SOUND,
                ),
            )

        return F.array_join(F.transform(messages, classify_turn), "")

    return bind_once(
        F.transform(turns, lambda turn: turn.dropFields("turn")), encode_messages
    )


def _diagnose_blocks(
    blocks: DataFrame, parser: RepairParser, duplicate_positions: Column
) -> DataFrame:
    def encode_role(turn: Column) -> Column:
        initial = F.left(turn["role"], F.lit(1))
        return F.when(initial.isin(parser.initials), initial).otherwise(_UNKNOWN_ROLE)

    initials = F.array_join(F.transform("turns", encode_role), "")
    return blocks.withColumns(
        {
            "initials": initials,
            "faults": _encode_faults(F.col("turns"), duplicate_positions),
        }
    )


def _find_cross_block_duplicates(multi_block: DataFrame) -> DataFrame:
    """Return, per block, the first position of each (role, text) pair seen in an earlier block of the conversation."""
    digest = F.sha2(
        F.concat_ws(":", F.length("said.role"), "said.role", "said.text"), 256
    )
    return (
        multi_block.select(*_BLOCK_KEYS, F.posexplode("turns").alias("at", "said"))
        .groupBy(*_BLOCK_KEYS, F.unhex(digest).alias("digest"))
        .agg(F.min("at").alias("at"))
        .withColumn(
            "is_first",
            F.row_number().over(
                Window.partitionBy("conv_id", "digest").orderBy("block")
            )
            == 1,
        )
        .filter("NOT is_first")
        .groupBy(*_BLOCK_KEYS)
        .agg(F.collect_list("at").alias("said_before"))
    )


def _with_boundary_stacks(
    multi_block: DataFrame, parser: RepairParser, store: Store
) -> DataFrame:
    """Add each block's ``entry`` and ``exit`` parser stacks on the minimum-cost path, and its ``previous_turn``."""

    @F.arrow_udf("array<array<long>>")
    def compute_transitions(
        initials: pa.Array, faults: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        transitions = map(
            parser.passages,
            initials.to_pylist(),
            faults.to_pylist(),
            is_last.to_pylist(),
        )
        return pa.array(list(transitions), pa.list_(pa.list_(pa.int64())))

    def select_path(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("block")
        transitions = (
            map(glr.BlockTransition._make, block.as_py())
            for block in summaries["passages"]
        )
        entries, exits, *_ = zip(*glr.find_min_cost_path(transitions))
        previous_turns = pa.array(
            [None, *summaries["last_turn"].to_pylist()[:-1]], pa.int64()
        )
        boundary_cols = {
            "entry": entries,
            "exit": exits,
            "previous_turn": previous_turns,
        }
        return pa.table({name: summaries[name] for name in _BLOCK_KEYS} | boundary_cols)

    flagged = null_safe_skew_join(
        multi_block, _find_cross_block_duplicates(multi_block), _BLOCK_KEYS, "left"
    )
    blocks = store(
        _diagnose_blocks(flagged, parser, F.col("said_before")).drop("said_before")
    )
    summary = alias_columns(
        passages=compute_transitions("initials", "faults", "is_last"),
        last_turn=F.array_max("turns.turn"),
    )
    schema = f"{multi_block.select(*_BLOCK_KEYS).schema.toNullable().toDDL()}, entry long, exit long, previous_turn long"
    return null_safe_skew_join(
        blocks,
        blocks.select(*_BLOCK_KEYS, *summary)
        .groupBy("conv_id")
        .applyInArrow(select_path, schema),
        _BLOCK_KEYS,
    )


def _compute_edit_script(parser: RepairParser) -> Column:
    """Compute a block's repair ``cost``, its ``audit`` and the ``steps`` that map repaired turns to their sources."""

    def build_script(
        initials: str, faults: str, entry_stack: int, exit_stack: int
    ) -> tuple:
        repair = parser.parse(initials, faults, entry_stack, exit_stack == glr.EDGE)[
            exit_stack
        ]
        sources = iter(range(len(initials)))
        roles = iter(repair.roles)
        steps = []
        for edit in repair.audit:
            source = None if edit == glr.INSERT else next(sources)
            if edit != glr.DELETE:
                role = parser.assignable.get(next(roles))
                steps.append((edit, source, None if edit == glr.KEEP else role))
        return repair.cost, repair.audit, steps

    @F.arrow_udf(
        "cost long, audit string, steps array<struct<edit: string, source: int, role: string>>"
    )
    def build_scripts(
        initials: pa.Array, faults: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        # Most conversations share a few role and fault patterns, so cache to parse each pattern once per batch.
        arguments = (
            values.to_pylist() for values in (initials, faults, entries, exits)
        )
        return pa.array(list(map(cache(build_script), *arguments)), _EDIT_SCRIPT_TYPE)

    return build_scripts("initials", "faults", "entry", "exit")


def _build_repaired_turn(step: Column) -> Column:
    source = F.get("turns", step["source"])
    role = F.coalesce(step["role"], source["role"])
    text = F.coalesce(source["text"], F.lit(""))
    return F.struct(
        *alias_columns(
            role=role, text=text, edit=step["edit"], source_turn=source["turn"]
        )
    )


def _count_illegal_transitions(initials: Column, legal_pairs: list[str]) -> Column:
    pairs = F.regexp_extract_all(initials, F.lit("(?=(..))"), 1)
    return F.size(F.filter(pairs, lambda pair: ~pair.isin(legal_pairs)))


@dataclass(frozen=True)
class RepairedConversations:
    """The materialized result of :func:`repair_conversations`.

    ``blocks`` holds each block's repaired ``turns`` and diagnostics. ``is_whole`` flags single-block conversations.
    """

    blocks: DataFrame
    legal_pairs: list[str]

    def turns(self) -> DataFrame:
        """Return the repaired turns with their ``edit`` and ``source_turn``, with ``turn`` numbered consecutively from 0."""
        single_block = self.blocks.filter("is_whole")
        multi_block = self.blocks.filter("NOT is_whole")
        size = F.size("turns")
        multi_block = ordered_scan(
            multi_block,
            ["conv_id"],
            ["block"],
            F.col("block"),
            through=running_sum(size),
        )
        with_offsets = (
            single_block.withColumn("through", size)
            .unionByName(multi_block)
            .withColumn("first", F.col("through") - size)
        )
        exploded = with_offsets.select(
            "conv_id", "first", F.posexplode("turns").alias("at", "said")
        )
        return exploded.select(
            "conv_id", (F.col("first") + F.col("at")).alias("turn"), "said.*"
        )

    def report(self) -> DataFrame:
        """Return each conversation's fault counts and the ``cost`` and ``audit`` of its repair.

        ``gaps`` counts missing turn numbers (null on 64-bit overflow). Each turn is counted under its first matching
        fault only. ``illegal`` counts adjacent turns whose role transition the grammar does not allow.
        """
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("block", "audit", "opens", "closes"))
        ).alias("parts")
        counts = (
            F.sum(name).alias(name)
            for name in ("gaps", *FAULT_CODES, "illegal", "cost")
        )
        boundary_pairs = F.zip_with(
            "parts.closes",
            F.slice("parts.opens", 2, F.size("parts")),
            lambda a, b: F.concat(a, b),
        )
        illegal = F.col("illegal") + F.size(
            F.filter(boundary_pairs, lambda pair: ~pair.isin(self.legal_pairs))
        )
        aggregated = self.blocks.groupBy("conv_id").agg(*counts, sorted_parts)
        result_cols = {
            "gaps": F.col("gaps").try_cast("long"),
            "illegal": illegal,
            "audit": F.array_join("parts.audit", ""),
        }
        return aggregated.withColumns(result_cols).drop("parts")


def repair_conversations(
    conversations: DataFrame,
    grammar: RoleGrammar = RoleGrammar(),
    block_turns: int = BLOCK_TURNS,
) -> RepairedConversations:
    """Repair each conversation to match ``grammar`` using minimum-cost Keep, Rerole, Delete and Insert edits.

    A turn is *blank* if it has no non-whitespace characters, otherwise a *duplicate* if an earlier turn has the
    same role and text, otherwise *truncated* if it does not end with a sentence terminator. Blank and duplicate
    turns are always deleted, which removes null and empty texts and duplicate rows. Inserted turns have empty text.
    Roles are matched by their first character, and a turn with an unknown or null role is reassigned or deleted.
    Ties between equal-cost repairs are broken by the ASCII order of the audit string.

    Turn ordering follows :func:`build_turn_blocks`. Long texts are not truncated, other columns are dropped, and
    empty input produces empty output. The result does not depend on ``block_turns``.
    """
    parser = RepairParser(grammar)
    edge_stack = F.lit(glr.EDGE).cast("long")
    prepare_workers(conversations.sparkSession)
    single_block, multi_block = build_turn_blocks(conversations, block_turns)
    boundary_cols = {
        "entry": edge_stack,
        "exit": edge_stack,
        "previous_turn": F.lit(None).cast("long"),
    }
    blocks = _diagnose_blocks(
        single_block, parser, F.array().cast("array<int>")
    ).withColumns(boundary_cols)

    turn_numbers = F.array_distinct(
        F.array_compact(F.array_append("turns.turn", F.col("previous_turn")))
    )
    gaps = (
        F.array_max(turn_numbers).cast("decimal(20,0)")
        - F.array_min(turn_numbers)
        + 1
        - F.size(turn_numbers)
    )
    result_cols = alias_columns(
        is_whole=(F.col("entry") == glr.EDGE) & F.col("is_last"),
        turns=F.transform("script.steps", _build_repaired_turn),
        gaps=F.coalesce(gaps, F.lit(0)),
        **{
            name: F.regexp_count("faults", F.lit(code))
            for name, code in FAULT_CODES.items()
        },
        illegal=_count_illegal_transitions(F.col("initials"), parser.legal_pairs()),
        opens=F.left("initials", F.lit(1)),
        closes=F.right("initials", F.lit(1)),
    )
    with scratch_tables(conversations.sparkSession) as store:
        if not multi_block.isEmpty():
            blocks = blocks.unionByName(
                _with_boundary_stacks(multi_block, parser, store)
            )
        with_scripts = blocks.withColumn("script", _compute_edit_script(parser))
        repaired = spill(
            with_scripts.select(
                *_BLOCK_KEYS, *result_cols, "script.cost", "script.audit"
            )
        )
    return RepairedConversations(repaired, parser.legal_pairs())
