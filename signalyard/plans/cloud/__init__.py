"""Cloud account housekeeping: costs, budgets, object storage and access keys."""

from signalyard.plans.cloud.costs import budget_alerts, cluster_cost_breakdown
from signalyard.plans.cloud.inventory import object_lifecycle_plan, stale_access_keys

__all__ = [
    "budget_alerts",
    "cluster_cost_breakdown",
    "object_lifecycle_plan",
    "stale_access_keys",
]
