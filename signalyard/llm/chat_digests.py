"""Per-conversation counts and SHA-256 digests for comparing two versions of a chat dataset."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.chat_format import ChatTemplate, extract_trainable_text
from signalyard.llm.chat_repair import RepairedConversations
from signalyard.llm.rows import alias_columns
from signalyard.operators.joins import null_safe_skew_join
from signalyard.operators.parsing import with_pushdown_barrier

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def _compute_streaming_digest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    digest, separator = hashlib.sha256(), b""
    for batch in batches:
        conv_id = batch["conv_id"][:1]
        for lines in batch["lines"]:
            digest.update(separator + lines.as_py())
            separator = b"\n"
    yield pa.record_batch({"conv_id": conv_id, "repaired_sha256": [digest.hexdigest()]})


def compute_repair_digests(repaired: RepairedConversations) -> DataFrame:
    """Return the repair report with ``repaired_sha256``, the digest of the repaired ``role:text`` lines.

    Partial SHA-256 digests cannot be merged, so the blocks of a long conversation are streamed through one task.
    """
    lines = F.array_join(
        F.transform("turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    blocks = repaired.blocks.withColumn("lines", lines.cast("binary"))
    single_block = blocks.filter("is_whole").select(
        "conv_id", F.sha2("lines", 256).alias("repaired_sha256")
    )
    multi_block = blocks.filter("NOT is_whole AND size(turns) > 0").select(
        "conv_id", "block", "lines"
    )
    sorted_groups = (
        multi_block.repartition("conv_id")
        .sortWithinPartitions("conv_id", "block")
        .groupBy("conv_id")
    )
    digests = single_block.unionByName(
        sorted_groups.applyInArrow(_compute_streaming_digest, single_block.schema)
    )
    return null_safe_skew_join(repaired.report(), digests, ["conv_id"], "left").fillna(
        {"repaired_sha256": EMPTY_SHA256}
    )


def compute_example_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests of the final example's turns and of the trainable text of all examples.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``formatted_chars`` is the total
    length of all examples. Spark can only hash complete values, so a conversation's text must fit in a single row.
    """

    def concat_in_order(name: str) -> Column:
        parts = F.collect_list(
            F.when(F.isnotnull(name), F.struct("example", "part", name))
        )
        return F.array_join(F.sort_array(parts)[name], "")

    def serialize_turn(turn: Column) -> Column:
        return F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))

    turns = F.when(
        F.col("is_final"), F.transform(template.parse("text"), serialize_turn)
    )
    parsed = with_pushdown_barrier(
        examples,
        turns=turns,
        reply=extract_trainable_text(template),
        chars=F.length("text"),
    )
    counts = alias_columns(n_turns=F.sum(F.array_size("turns")), chars=F.sum("chars"))
    texts = alias_columns(said=concat_in_order("said"), loss=concat_in_order("reply"))
    aggregated = (
        parsed.withColumn("said", F.array_join("turns", ""))
        .groupBy("conv_id")
        .agg(*counts, *texts)
    )
    return aggregated.select(
        "conv_id",
        "n_turns",
        *alias_columns(
            turns_sha256=F.sha2("said", 256), loss_chars=F.length("loss").cast("long")
        ),
        *alias_columns(loss_sha256=F.sha2("loss", 256), formatted_chars=F.col("chars")),
    )
