"""Jobs over proxy access logs: ingestion, rate limits, traffic screening, client networks and backend health."""

from signalyard.plans.proxy.backends import upstream_health_audit
from signalyard.plans.proxy.networks import client_network_attribution
from signalyard.plans.proxy.traffic import (
    access_log_ingest,
    edge_traffic_screening,
    rate_limit_audit,
)

__all__ = [
    "access_log_ingest",
    "client_network_attribution",
    "edge_traffic_screening",
    "rate_limit_audit",
    "upstream_health_audit",
]
