"""Helpers for composing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert ``value`` to a column, treating a string as a column name."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return condition.eqNullSafe(True)


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, falling back to ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, such as a rejection reason, branch name or status."""
    return first_match(
        ((condition, label) for label, condition in conditions.items()), default
    )


def collect_matching_values(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Return an array of the values from all ``(condition, value)`` pairs whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, value) for condition, value in cases))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it per array element."""
    return F.transform(F.array(value), func)[0]
