"""Spark jobs for an operations team's logs, metrics, topics, documents and data warehouse."""

from signalyard.session import build_session, configure

__all__ = ["build_session", "configure"]
__version__ = "0.1.0"
