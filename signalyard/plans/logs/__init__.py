"""Reports on centralized logs: latency, errors, traces, messages and serverless functions."""

from signalyard.plans.logs.embedded import embedded_metric_extraction
from signalyard.plans.logs.errors import (
    error_timechart,
    http_errors_by_pod,
    recent_errors,
    service_degraded_from_logs,
    service_level_mix,
)
from signalyard.plans.logs.latency import (
    approx_latency_quantiles,
    latency_anomaly_band,
    latency_percentiles_by_bin,
    latency_sla_histogram,
    slowest_transactions,
)
from signalyard.plans.logs.messages import (
    glob_parsed_actions,
    log_message_counts,
    log_pii_redaction,
)
from signalyard.plans.logs.serverless import (
    function_concurrency_sizing,
    function_errors_by_stream,
    function_power_tuning,
    function_runtime_report,
)
from signalyard.plans.logs.traces import (
    service_call_graph,
    trace_span_tree,
    trace_timelines,
)
from signalyard.plans.logs.usage import (
    approx_distinct_users,
    latest_observation_tile,
    query_history_insights,
)
from signalyard.plans.logs.watchlist import log_watchlist_scan

__all__ = [
    "approx_distinct_users",
    "approx_latency_quantiles",
    "embedded_metric_extraction",
    "error_timechart",
    "function_concurrency_sizing",
    "function_errors_by_stream",
    "function_power_tuning",
    "function_runtime_report",
    "glob_parsed_actions",
    "http_errors_by_pod",
    "latency_anomaly_band",
    "latency_percentiles_by_bin",
    "latency_sla_histogram",
    "latest_observation_tile",
    "log_message_counts",
    "log_pii_redaction",
    "log_watchlist_scan",
    "query_history_insights",
    "recent_errors",
    "service_call_graph",
    "service_degraded_from_logs",
    "service_level_mix",
    "slowest_transactions",
    "trace_span_tree",
    "trace_timelines",
]
