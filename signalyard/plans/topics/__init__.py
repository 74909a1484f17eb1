"""Batch jobs for broker topics: publishing, replay, compaction, partition sizing and feed processing."""

from signalyard.plans.topics.feeds import email_retry_job, signup_validation_job
from signalyard.plans.topics.health import (
    delivery_latency_report,
    topic_partition_sizing,
)
from signalyard.plans.topics.records import (
    publish_keyed_records,
    replay_from_timestamp,
    topic_compaction,
)

__all__ = [
    "delivery_latency_report",
    "email_retry_job",
    "publish_keyed_records",
    "replay_from_timestamp",
    "signup_validation_job",
    "topic_compaction",
    "topic_partition_sizing",
]
