"""Longest-prefix match join between IPv4 or IPv6 addresses and any number of nested CIDR ranges.

Ranges are indexed in a trie with one hex digit per level. Each range is stored at the node for all but the last
digit of its prefix, and covers an interval of that last digit. A node therefore holds at most 31 ranges and an
address visits at most 8 nodes (32 for IPv6), so the lookup is an equi-join with bounded fan-out on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, first_match
from signalyard.functions.network import ip_to_hex, hex_to_ip
from signalyard.functions.text import substring_after
from signalyard.operators.joins import skew_join
from signalyard.operators.parsing import with_pushdown_barrier
from signalyard.operators.ranking import top_per_group
from signalyard.operators.sizing import spread
from signalyard.workspace import spill

DIGIT_BITS = 4

_TRIE_COLUMNS = ("_node", "_low", "_high", "_length")


def _node(digits: Column, depth: Column) -> Column:
    return F.struct(
        F.length(digits).alias("width"), F.left(digits, depth).alias("digits")
    )


def _digit(digits: Column, depth: Column) -> Column:
    return F.conv(F.substring(digits, depth + 1, 1), 16, 10).cast("int")


def _parsed(ranges: DataFrame) -> DataFrame:
    """Parse ``network`` into hex ``_digits`` and prefix ``_length``. The length is null for malformed input."""
    df = with_pushdown_barrier(
        spread(ranges), _digits=ip_to_hex(F.substring_index("network", "/", 1))
    )
    address_bits = F.length("_digits") * DIGIT_BITS
    suffix = substring_after("network", "/")
    prefix_length = F.when(suffix.isNull(), address_bits).when(
        suffix.rlike(r"\A[0-9]{1,3}\z"), suffix.try_cast("int")
    )
    return with_pushdown_barrier(
        df, _length=F.when(prefix_length <= address_bits, prefix_length)
    )


def find_malformed_ranges(ranges: DataFrame) -> DataFrame:
    """Return the rows whose ``network`` is neither an IP address nor a CIDR range with a valid prefix length."""
    return _parsed(ranges).filter(F.isnull("_length")).select(*ranges.columns)


def _build_trie(ranges: DataFrame, precedence: Sequence[ColumnOrName]) -> DataFrame:
    digits = F.col("_digits")
    prefix_length = F.col("_length")
    depth = F.floor(F.greatest(prefix_length - 1, F.lit(0)) / DIGIT_BITS).cast("int")
    span = F.pow(2, DIGIT_BITS * (depth + 1) - prefix_length).cast("int")
    low = _digit(digits, depth) - _digit(digits, depth) % span
    valid_df = _parsed(ranges).filter(prefix_length.isNotNull())
    nodes_df = valid_df.withColumns(
        {"_node": _node(digits, depth), "_low": low, "_high": low + span - 1}
    )
    # Put the digits first in the key: they distinguish most ranges within the leading bytes that the sort compares.
    dedup_keys = ["_node.digits", "_node.width", "_low", "_length"]
    deduped_df = top_per_group(
        nodes_df, dedup_keys, [*precedence, *ranges.columns], 1, "_place"
    )
    return deduped_df.select(*ranges.columns, *_TRIE_COLUMNS)


def _format_cidr() -> Column:
    """Format a trie entry in CIDR notation, as network address and prefix length."""
    network_hex = F.rpad(
        F.concat("_node.digits", F.hex("_low")), F.col("_node.width"), "0"
    )
    return F.concat_ws("/", hex_to_ip(network_hex), "_length")


def with_longest_prefix_match(
    df: DataFrame,
    address_col: str,
    ranges: DataFrame,
    precedence: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Add the columns of the most specific range containing each row's address, or nulls if none matches.

    The ``network`` column of ``ranges`` holds a CIDR range such as ``10.8.4.0/22`` or ``2001:db8::/32``, or a
    single address. It is returned in canonical CIDR form, with host bits cleared. Duplicate ranges are resolved
    by keeping the first in ``precedence`` order. Malformed ranges and malformed addresses never match.

    Each distinct address is looked up once, and only at trie levels that contain ranges.
    """
    trie = spill(_build_trie(ranges, precedence))
    levels_by_width = (
        trie.groupBy("_node.width")
        .agg(F.collect_set(F.length("_node.digits")))
        .collect()
    )
    digits, depth = F.col("_digits"), F.col("_depth")
    depths = first_match(
        (
            (F.length(digits) == width, F.lit(levels))
            for width, levels in levels_by_width
        ),
        None,
    )
    probes = (
        with_pushdown_barrier(
            df.select(address_col).distinct(), _digits=ip_to_hex(address_col)
        )
        .withColumn("_depth", F.explode(depths.cast("array<int>")))
        .select(
            address_col,
            _node(digits, depth).alias("_node"),
            _digit(digits, depth).alias("_digit"),
        )
    )
    matches = skew_join(
        probes,
        trie,
        ["_node"],
        condition=F.col("_digit").between(F.col("_low"), F.col("_high")),
    )
    longest_matches = top_per_group(
        matches, [address_col], [F.desc("_length")], 1, "_place"
    )
    lookup_df = longest_matches.withColumn("network", _format_cidr()).select(
        address_col, *ranges.columns
    )
    return skew_join(df, lookup_df, [address_col], "left").select(
        *df.columns, *ranges.columns
    )
