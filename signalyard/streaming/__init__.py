"""Structured Streaming jobs.

Each entry point takes ``(spark, data_dir, out_dir)``, processes all available input, and returns its output table.
Rerunning with the same ``out_dir`` resumes from the checkpoint without data loss or duplicates.
Use ``StreamSettings`` to run continuously instead. By default, late events are never dropped.
"""

from signalyard.streaming.alarms import live_alarm_transitions
from signalyard.streaming.alerts import (
    ci_log_pattern_alerts,
    gauge_alerts_stream,
    stream_threshold_triggers,
)
from signalyard.streaming.logs import (
    app_log_ingest,
    log_metric_filters,
    log_subscription_routing,
    stream_late_arrivals,
)
from signalyard.streaming.orders import (
    materialized_daily_summary,
    table_stream_to_table,
)
from signalyard.streaming.purchases import (
    stream_click_purchase_join,
    stream_product_demand,
)
from signalyard.streaming.topics import (
    cdc_user_replica,
    consume_with_dead_letters,
    topic_archive_sink,
    topic_mirror,
    uppercase_stream,
)
from signalyard.streaming.windows import (
    stream_hopping_totals,
    stream_sliding_average,
    stream_snapshot_groups,
    stream_tumbling_totals,
    stream_user_sessions,
)

__all__ = [
    "app_log_ingest",
    "cdc_user_replica",
    "ci_log_pattern_alerts",
    "consume_with_dead_letters",
    "gauge_alerts_stream",
    "live_alarm_transitions",
    "log_metric_filters",
    "log_subscription_routing",
    "materialized_daily_summary",
    "stream_click_purchase_join",
    "stream_hopping_totals",
    "stream_late_arrivals",
    "stream_product_demand",
    "stream_sliding_average",
    "stream_snapshot_groups",
    "stream_threshold_triggers",
    "stream_tumbling_totals",
    "stream_user_sessions",
    "table_stream_to_table",
    "topic_archive_sink",
    "topic_mirror",
    "uppercase_stream",
]
