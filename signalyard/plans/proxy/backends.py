"""Health metrics for the proxies' upstream backends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.joins import null_safe_skew_join
from signalyard.operators.outages import count_outages
from signalyard.sources.access_logs import read_backend_attempts
from signalyard.workspace import spill

FAILING_STATUSES = (500, 502, 503, 504)


def upstream_health_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    max_failures: int = 3,
    span_s: int = 30,
    failing_statuses: Sequence[int] = FAILING_STATUSES,
) -> DataFrame:
    """Count each backend's attempts and failures, and how often a passive health check would have marked it down.

    ``max_failures`` failures within ``span_s`` seconds start an outage that lasts ``span_s`` seconds. Failures
    during an outage do not count toward the next one.
    """
    backend_keys = ["host", "backend"]
    is_failure = F.col("status").isin([str(status) for status in failing_statuses])
    counts_by_second = spill(
        read_backend_attempts(spark, data_dir)
        .groupBy(*backend_keys, F.when(is_failure, F.unix_seconds("ts")).alias("at"))
        .agg(F.count("*").alias("attempts"), F.count_if(is_failure).alias("failures"))
    )
    totals = counts_by_second.groupBy(*backend_keys).agg(
        *(F.sum(name).alias(name) for name in ("attempts", "failures"))
    )
    outages = count_outages(counts_by_second, backend_keys, max_failures, span_s)
    return null_safe_skew_join(totals, outages, backend_keys, "left").fillna(
        {"outages": 0}
    )
