"""Declarative log event filters, used by subscriptions and metric filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import all_of, any_of, collect_matching_values
from signalyard.functions.patterns import matches_glob, split_log_fields
from signalyard.operators.parsing import string, with_json_fields
from signalyard.sources.logs import in_log_group


def message_field(position: int) -> Column:
    """Return the space-separated message field at a 1-based position. Negative positions count from the end."""
    return F.try_element_at(split_log_fields("message"), F.lit(position))


@dataclass(frozen=True)
class LogFilter:
    """Case-sensitive conditions combined with AND. Allowed values are glob patterns combined with OR.

    group: a log group name, or a prefix if it ends with a slash.
    contains: a substring that the message must contain.
    fields: allowed values, keyed by the position of a space-separated field.
    members: allowed values, keyed by the dotted path of a string in a JSON message.
    """

    group: str | None = None
    contains: str | None = None
    fields: Mapping[int, Sequence[str]] = field(default_factory=dict)
    members: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def text_matches(self) -> Column:
        """Return a predicate for the conditions that do not require JSON parsing."""
        conditions = [in_log_group(self.group)] if self.group else []
        if self.contains:
            conditions.append(F.col("message").contains(self.contains))
        return all_of(
            [
                *conditions,
                *(
                    matches_glob(message_field(position), globs)
                    for position, globs in self.fields.items()
                ),
            ]
        )


def match_events(
    events: DataFrame, filters: Mapping[str, LogFilter], output_col: str
) -> DataFrame:
    """Return one row per event and matching filter, with the filter name in ``output_col``."""
    paths = sorted(
        {path for log_filter in filters.values() for path in log_filter.members}
    )
    col_by_path = {path: f"_member_{index}" for index, path in enumerate(paths)}
    parsed_df = events
    if paths:
        needs_parsing = any_of(
            log_filter.text_matches()
            for log_filter in filters.values()
            if log_filter.members
        )
        parsed_df = with_json_fields(
            events.withColumn("_json", F.when(needs_parsing, F.col("message"))),
            "_json",
            {name: string(*path.split(".")) for path, name in col_by_path.items()},
        )

    def matches_filter(log_filter: LogFilter) -> Column:
        json_conditions = (
            matches_glob(col_by_path[path], globs)
            for path, globs in log_filter.members.items()
        )
        return all_of([log_filter.text_matches(), *json_conditions])

    matched_filters = collect_matching_values(
        (matches_filter(log_filter), name) for name, log_filter in filters.items()
    )
    return parsed_df.select(
        *events.columns, F.explode(matched_filters).alias(output_col)
    )
