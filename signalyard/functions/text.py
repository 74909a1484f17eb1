"""Case conversion, tokenization and n-grams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, bind_once, to_column


def lower(text: ColumnOrName) -> Column:
    """Convert to lowercase using Unicode rules, regardless of the executor locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def upper(text: ColumnOrName) -> Column:
    """Convert to uppercase using Unicode rules (German sharp s becomes ``SS``), regardless of the executor locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")


def null_if_empty(text: ColumnOrName) -> Column:
    """Return ``text``, or null if it is an empty string."""
    return F.nullif(text, F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether ``text`` is null, empty or contains only Unicode whitespace."""
    text = to_column(text)
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def substring_after(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the first ``separator``, or null if the separator is not found."""
    pos = F.instr(text, separator)
    return F.when(pos > 0, F.substr(text, pos + len(separator)))


def find_all_matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def words(text: ColumnOrName) -> Column:
    """Split ``text`` on Unicode whitespace, preserving punctuation and case."""
    return find_all_matches(text, r"\P{IsWhite_Space}+")


def tokens(text: ColumnOrName) -> Column:
    """Split ``text`` into lowercase alphanumeric tokens. Null input yields an empty array."""
    return find_all_matches(lower(F.coalesce(text, F.lit(""))), r"[\p{L}\p{N}]+")


def ngrams(items: ColumnOrName, size: int) -> Column:
    """Return all overlapping n-grams of ``size`` items as space-separated strings."""
    if size == 1:
        return to_column(items)

    def build_ngrams(array: Column) -> Column:
        num_ngrams = F.greatest(F.size(array) - (size - 1), F.lit(0))
        return F.transform(
            F.slice(array, 1, num_ngrams),
            lambda first, i: F.concat_ws(
                " ", first, *(array[i + offset] for offset in range(1, size))
            ),
        )

    return bind_once(to_column(items), build_ngrams)


def count_items(items: ColumnOrName) -> Column:
    """Count the occurrences of each distinct array element, returning an array of ``struct<item, count>``.

    Sorting within each row avoids the shuffle that an explode and group-by would require.
    """

    def run_length_encode(sorted_items: Column) -> Column:
        run_boundaries = F.filter(
            F.sequence(F.lit(0), F.size(sorted_items)),
            lambda i: ~F.get(sorted_items, i).eqNullSafe(F.get(sorted_items, i - 1)),
        )
        return bind_once(
            run_boundaries,
            lambda starts: F.transform(
                F.slice(starts, 2, F.size(starts)),
                lambda end, i: F.struct(
                    sorted_items[end - 1].alias("item"),
                    (end - starts[i]).alias("count"),
                ),
            ),
        )

    return bind_once(F.sort_array(items), run_length_encode)


def multiset_intersection_size(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the size of the multiset intersection: the sum of each item's minimum count across the two arrays."""

    def enumerate_occurrences(items: ColumnOrName) -> Column:
        def expand_run(run: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(1), run["count"]),
                lambda n: F.concat_ws(":", n, run["item"]),
            )

        return F.flatten(F.transform(count_items(items), expand_run))

    return F.size(
        F.array_intersect(enumerate_occurrences(left), enumerate_occurrences(right))
    )


def collapse_repeated_words(text: ColumnOrName) -> Column:
    """Collapse spaces and tabs to single spaces, trim the result and remove consecutive duplicate words."""
    normalized = F.trim(F.regexp_replace(text, r"[ \t]+", " "))
    return F.regexp_replace(normalized, r"(?<![^ ])([^ ]++)(?: \1(?![^ ]))++", "$1")
