"""Jobs that ingest raw files, database tables and raw events into the data lake."""

from signalyard.plans.lake.medallion import medallion_user_events

__all__ = [
    "medallion_user_events",
]
