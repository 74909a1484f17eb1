"""Full-string regex matching, glob patterns and PII redaction."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, any_of, to_column
from signalyard.functions.text import find_all_matches


class EntityPattern(NamedTuple):
    """A regex for an entity type. ``clue`` is a substring of every match, used as a cheap prefilter.

    If ``first_only`` is set, only the first match counts, e.g. a client address followed by proxy addresses.
    """

    pattern: str
    clue: str = ""
    first_only: bool = False

    def found(self, text: Column) -> Column:
        matches = find_all_matches(text, self.pattern)
        return F.slice(matches, 1, 1) if self.first_only else matches

    def replaced(self, text: Column, replacement: str) -> Column:
        if self.first_only:
            return F.array_join(F.split(text, self.pattern, 2), replacement)
        return F.regexp_replace(text, self.pattern, replacement)


# PII types in matching order. URLs come first so that an email address inside a URL counts as part of the URL.
ENTITY_PATTERNS = {
    "URL": EntityPattern(r"https?://[^\s]+", "://"),
    "EMAIL": EntityPattern(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", "@"),
    "DATETIME": EntityPattern(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "-"),
    "PHONE": EntityPattern(r"\d{3}-\d{3}-\d{4}", "-"),
}


def anchor_pattern(pattern: str) -> str:
    """Anchor ``pattern`` so that it must match the entire string."""
    return rf"\A(?:{pattern})\z"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the regex matches the entire string."""
    return to_column(text).rlike(anchor_pattern(pattern))


def _glob_to_regex(glob: str) -> str:
    return "(?s)" + "(.*?)".join(re.escape(literal) for literal in glob.split("*"))


def matches_glob(text: ColumnOrName, globs: Iterable[str]) -> Column:
    """Return whether the entire string matches any of the globs. Only ``*`` is treated as a wildcard."""
    pattern = "|".join(_glob_to_regex(glob) for glob in globs)
    return is_full_match(text, pattern) if pattern else F.lit(False)


def contains_glob(text: ColumnOrName, glob: str) -> Column:
    """Return whether the glob matches anywhere in the string."""
    return to_column(text).rlike(_glob_to_regex(glob))


def extract_glob_captures(
    text: ColumnOrName, glob: str, names: Iterable[str]
) -> list[Column]:
    """Return one named column per ``*``, holding its non-greedy capture from the leftmost match."""
    pattern = _glob_to_regex(glob)
    return [
        F.regexp_extract(text, pattern, group).alias(name)
        for group, name in enumerate(names, 1)
    ]


def split_log_fields(text: ColumnOrName) -> Column:
    """Split a log line on spaces, keeping text in double quotes or square brackets as a single field."""
    return find_all_matches(text, r'"[^"]*"|\[[^\]]*\]|[^ ]+')


def _matches_prefilter(
    text: Column, entity_patterns: Mapping[str, EntityPattern]
) -> Column:
    return any_of(text.contains(pattern.clue) for pattern in entity_patterns.values())


def redact(
    text: ColumnOrName, entity_patterns: Mapping[str, EntityPattern] = ENTITY_PATTERNS
) -> Column:
    """Replace each match with ``[ENTITY_TYPE]``. Each pattern is applied to the output of the previous one."""
    redacted = text = to_column(text)
    for entity_type, pattern in entity_patterns.items():
        redacted = pattern.replaced(redacted, f"[{entity_type}]")
    return F.when(_matches_prefilter(text, entity_patterns), redacted).otherwise(text)


def entities(
    text: ColumnOrName, entity_patterns: Mapping[str, EntityPattern] = ENTITY_PATTERNS
) -> Column:
    """Extract the matches that :func:`redact` replaces as ``ENTITY_TYPE:text``, ordered by pattern, then position."""

    def tag_matches(entity_type: str, matches: Column) -> Column:
        return F.transform(
            matches, lambda match: F.concat(F.lit(f"{entity_type}:"), match)
        )

    match_arrays = []
    redacted = text = to_column(text)
    for entity_type, pattern in entity_patterns.items():
        match_arrays.append(tag_matches(entity_type, pattern.found(redacted)))
        redacted = pattern.replaced(redacted, f"[{entity_type}]")
    return F.when(
        _matches_prefilter(text, entity_patterns), F.concat(*match_arrays)
    ).otherwise(F.array())
