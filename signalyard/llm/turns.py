"""Split conversations into ordered blocks of turns so that no row or task holds an entire long conversation."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.joins import null_safe_skew_join
from signalyard.operators.ordered import group_total, ordered_scan, running_sum
from signalyard.workspace import spill

BLOCK_TURNS = 512

# A turn gains one unit of weight per this many bytes, which limits a block to a few megabytes.
TURN_BYTES = 8192

_SORT_COLUMNS = ("turn", "role", "text")


class TurnBlocks(NamedTuple):
    """Rows of ``conv_id``, an ascending ``block`` number, ``is_last``, and ``turns`` (``turn``, ``role``, ``text``).

    whole: conversations that fit in a single block, which is nearly all of them.
    cut: blocks of the longer conversations, materialized so that they can be read more than once.
    """

    whole: DataFrame
    cut: DataFrame


def _turn_weight() -> Column:
    return 1 + F.floor(
        F.octet_length("role") / TURN_BYTES + F.octet_length("text") / TURN_BYTES
    )


def _collect_single_blocks(turns: DataFrame) -> DataFrame:
    collected = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*_SORT_COLUMNS))).alias("turns")
    )
    return collected.select(
        "conv_id",
        F.lit(0).cast("long").alias("block"),
        F.lit(True).alias("is_last"),
        "turns",
    )


def _cut(turns: DataFrame, block_turns: int) -> DataFrame:
    """Assign each turn to the block where its cumulative weight starts. Duplicates are shuffled as one counted row."""
    counted = (
        turns.groupBy("conv_id", *_SORT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumn("weight", _turn_weight())
    )
    run_weight = F.col("copies") * F.col("weight")
    cumulative = ordered_scan(
        counted,
        ["conv_id"],
        _SORT_COLUMNS,
        through=running_sum(run_weight),
        total=group_total(run_weight),
    )
    start = F.col("through") - run_weight
    last_block = F.floor((F.col("through") - F.col("weight")) / block_turns)

    def count_copies_before(block: Column) -> Column:
        return F.least(
            "copies",
            F.greatest(
                F.ceil((block * block_turns - start) / F.col("weight")), F.lit(0)
            ),
        )

    copies = (
        count_copies_before(F.col("block") + 1) - count_copies_before(F.col("block"))
    ).cast("int")
    runs = F.sort_array(
        F.collect_list(
            F.struct(F.struct(*_SORT_COLUMNS).alias("said"), copies.alias("copies"))
        )
    )
    return (
        cumulative.withColumn(
            "block", F.explode(F.sequence(F.floor(start / block_turns), last_block))
        )
        .filter(copies > 0)
        .groupBy("conv_id", "block")
        .agg(
            F.bool_or(
                (F.col("through") == F.col("total")) & (F.col("block") == last_block)
            ).alias("is_last"),
            F.flatten(
                F.transform(
                    runs, lambda run: F.array_repeat(run["said"], run["copies"])
                )
            ).alias("turns"),
        )
    )


def build_turn_blocks(
    conversations: DataFrame, block_turns: int = BLOCK_TURNS
) -> TurnBlocks:
    """Sort rows of ``conv_id``, ``turn``, ``role`` and ``text`` and collect them into blocks, entirely in the JVM.

    Null turns sort first, and ties on turn are broken by role and text. A null role or text becomes an empty string,
    rows with a null id form one conversation, duplicates are preserved, and other columns are dropped. The text of
    single-block conversations is shuffled only once.
    """
    text_columns = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    turns = conversations.select("conv_id", F.col("turn").cast("long"), *text_columns)
    weights = turns.groupBy("conv_id").agg(F.sum(_turn_weight()).alias("weight"))
    oversized_ids = spill(
        weights.filter(F.col("weight") > block_turns).select("conv_id")
    )
    if oversized_ids.isEmpty():
        return TurnBlocks(
            _collect_single_blocks(turns), _collect_single_blocks(turns).limit(0)
        )
    short_df, long_df = (
        null_safe_skew_join(turns, oversized_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return TurnBlocks(
        _collect_single_blocks(short_df), spill(_cut(long_df, block_turns))
    )
