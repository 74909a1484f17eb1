"""Software delivery jobs: CI controllers, build logs, load tests and source repositories."""

from signalyard.plans.delivery.build_logs import (
    ci_log_shipping,
    load_test_gate,
    log_file_grep,
)
from signalyard.plans.delivery.controllers import (
    ci_health_metrics,
    executor_saturation_alert,
    plugin_audit,
    slow_build_watch,
)
from signalyard.plans.delivery.secrets import secret_scan

__all__ = [
    "ci_health_metrics",
    "ci_log_shipping",
    "executor_saturation_alert",
    "load_test_gate",
    "log_file_grep",
    "plugin_audit",
    "secret_scan",
    "slow_build_watch",
]
