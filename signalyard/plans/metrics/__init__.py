"""Jobs over scraped metric samples: rates, dashboards, alert rules, alarms and maintenance."""

from signalyard.plans.metrics.upkeep import (
    counter_rates,
    metric_relabel,
    metric_retention_rollup,
)

__all__ = [
    "counter_rates",
    "metric_relabel",
    "metric_retention_rollup",
]
