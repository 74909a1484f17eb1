"""The default current time for jobs: either the system clock or a fixed time set for reruns."""

from __future__ import annotations

from datetime import date, datetime, timezone

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_fixed: datetime | None = None


def set_fixed_time(as_of: datetime | None) -> None:
    """Freeze the clock at ``as_of`` for all jobs in this process, e.g. for a backfill. Pass None to unfreeze it."""
    global _fixed
    _fixed = as_of


def now() -> datetime:
    return (_fixed or datetime.now()).astimezone(timezone.utc)


def today() -> date:
    return now().date()
