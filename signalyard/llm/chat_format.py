"""Chat formatting by prefix-target expansion, using only built-in Spark functions.

Each assistant turn becomes a separate example: the preceding turns are the context, and only the reply is
trainable. Each turn is escaped and rendered once. Total example size is quadratic in conversation length, so
examples are generated after the shuffle, one at a time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, to_column
from signalyard.functions.text import substring_after
from signalyard.llm.rows import alias_columns
from signalyard.llm.turns import BLOCK_TURNS, build_turn_blocks
from signalyard.operators.ordered import group_total, ordered_scan, running_sum

ASSISTANT = "assistant"

ESCAPE = "\\"
ROLE_END = "\n"
_ESCAPE_CODES = "0123456789"


def _has_suffix_prefix_overlap(first: str, second: str) -> bool:
    return any(
        first.endswith(second[:length])
        for length in range(1, min(len(first), len(second)))
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as ``turn_start``, the role, a newline, the text, ``turn_end`` and a newline.

    ``reserved`` lists additional control strings, such as a tokenizer's special tokens. In roles and texts, control
    strings and the backslash itself are escaped as a backslash and a digit. This prevents text from injecting a
    turn and keeps rendering reversible.
    """

    turn_start: str = "<turn>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        markers = self._escaped(in_role=False)[1:]
        if len(self._escaped(in_role=True)) > len(_ESCAPE_CODES):
            raise ValueError("too many control strings for codes of one digit")
        if not all(re.fullmatch(r"[^\d\\\n][^\\\n]*", marker) for marker in markers):
            raise ValueError(
                "a control string may not be empty, start with a digit, or hold a backslash or line feed"
            )
        for (i, first), (j, second) in product(enumerate(markers), repeat=2):
            if _has_suffix_prefix_overlap(first, second) or (
                i != j and first in second
            ):
                raise ValueError(
                    f"the control strings {first!r} and {second!r} can run into each other"
                )

    @property
    def closing(self) -> str:
        return f"{self.turn_end}\n"

    def _escaped(self, in_role: bool) -> list[str]:
        return [ESCAPE, self.turn_start, self.turn_end, *self.reserved] + [
            ROLE_END
        ] * in_role

    def escape(self, text: ColumnOrName, in_role: bool = False) -> Column:
        for control, code in zip(self._escaped(in_role), _ESCAPE_CODES):
            text = F.replace(text, F.lit(control), F.lit(ESCAPE + code))
        return to_column(text)

    def unescape(self, text: ColumnOrName, in_role: bool = False) -> Column:
        for control, code in reversed([*zip(self._escaped(in_role), _ESCAPE_CODES)]):
            text = F.replace(text, F.lit(ESCAPE + code), F.lit(control))
        return to_column(text)

    def render(self, turn: Column) -> Column:
        """Render a struct with ``role`` and ``text`` fields as a formatted turn."""
        role = self.escape(turn["role"], in_role=True)
        text = self.escape(turn["text"])
        return F.concat(
            F.lit(self.turn_start), role, F.lit(ROLE_END), text, F.lit(self.closing)
        )

    def parse(self, formatted: ColumnOrName) -> Column:
        """Parse formatted text into an array of turns with their original, unescaped ``role`` and ``text``."""

        def parse_turn(segment: Column) -> Column:
            role = F.substr(
                F.substring_index(segment, ROLE_END, 1), F.lit(len(self.turn_start) + 1)
            )
            text = substring_after(segment, ROLE_END)
            return F.struct(
                *alias_columns(
                    role=self.unescape(role, in_role=True), text=self.unescape(text)
                )
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.closing}\E"), ""), parse_turn
        )


def _render_blocks(
    blocks: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Return each block's ``rendered`` turns and ``ends``, the boundaries of the examples that end in the block."""

    def build_end(turn: Column, pos: Column) -> Column:
        is_reply = turn["role"] == ASSISTANT
        is_trailing = (
            F.lit(keep_unanswered) & F.col("is_last") & (pos + 1 == F.size("turns"))
        )
        reply_chars = F.when(is_reply, F.length(template.escape(turn["text"])))
        return F.when(
            is_reply | is_trailing,
            F.struct(
                *alias_columns(
                    turns=pos + 1, turn=turn["turn"], reply_chars=reply_chars
                )
            ),
        )

    rendered = F.transform("turns", lambda turn: template.render(turn))
    return blocks.select(
        "conv_id",
        "block",
        *alias_columns(
            rendered=rendered, ends=F.array_compact(F.transform("turns", build_end))
        ),
    )


def build_prefix_examples(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Build one training example per assistant turn.

    ``example`` is numbered from 0 within each ``conv_id``, and ``is_final`` flags the last one. ``text`` is the
    formatted conversation up to and including the reply, and ``turn`` is the reply's turn number. The trainable
    code points are ``text[loss_start:loss_end]``. An example that spans several blocks has one row per block,
    ordered by ``part``, and only the last row has a loss span. With ``keep_unanswered``, a conversation that does
    not end with a reply produces an extra example without a loss span, so no turn is lost.

    Turn ordering and null handling follow :func:`build_turn_blocks`. A duplicate reply produces its own example,
    an empty reply has an empty span, and long texts are not truncated. Other columns are dropped, and empty input
    produces empty output.
    """
    single_block, multi_block = (
        _render_blocks(blocks, template, keep_unanswered)
        for blocks in build_turn_blocks(conversations, block_turns)
    )
    n_ends = F.size("ends").cast("long")
    multi_block = ordered_scan(
        multi_block,
        ["conv_id"],
        ["block"],
        F.col("block"),
        through=running_sum(n_ends),
        total=group_total(n_ends),
    )
    # Each block is replicated for every later reply, so fix the partition count to stop Spark coalescing by size.
    multi_block = multi_block.repartition(
        int(multi_block.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "conv_id",
        "block",
    )
    blocks = single_block.withColumns({"through": n_ends, "total": n_ends}).unionByName(
        multi_block
    )

    first = F.col("through") - n_ends
    last = F.col("total") - 1
    end = F.get("ends", (F.col("example") - first).cast("int"))
    text = F.array_join(
        F.slice("rendered", 1, F.coalesce(end["turns"], F.size("rendered"))), ""
    )
    examples = blocks.withColumn(
        "example", F.explode(F.when(first <= last, F.sequence(first, last)))
    )
    examples = examples.withColumns({"text": text, "end": end})
    loss_end = F.when(
        F.isnotnull("end.reply_chars"), F.length("text") - len(template.closing)
    )
    return examples.select(
        "conv_id",
        "example",
        *alias_columns(
            part=F.col("block"),
            is_final=F.col("example") == last,
            turn=F.col("end.turn"),
        ),
        "text",
        *alias_columns(
            loss_start=loss_end - F.col("end.reply_chars"), loss_end=loss_end
        ),
    )


def extract_trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text in the loss span of a :func:`build_prefix_examples` row, or null if it has no span."""
    return template.unescape(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )
