"""Request latency reports based on the durations in application logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.clock import MINUTE
from signalyard.functions.columns import first_matching_label
from signalyard.functions.times import bin_start
from signalyard.operators import percentiles
from signalyard.sources.logs import read_app_records

PERCENTILES = (50, 95, 99)

# Service-level objectives for request latency, in milliseconds.
SLA_BOUNDS_MS = (100, 200, 300, 500, 1000, 2000)


def _read_timed_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_app_records(spark, data_dir, "duration_ms", *columns).filter(
        F.isnotnull("duration_ms")
    )


def latency_percentiles_by_bin(
    spark: SparkSession, data_dir: str, *, bin_s: int = 5 * MINUTE
) -> DataFrame:
    """Compute the mean and exact p50, p95 and p99 request latency per time bin."""
    requests_df = _read_timed_requests(spark, data_dir, "ts").withColumn(
        "bin_start", bin_start("ts", bin_s)
    )
    return (
        percentiles.value_counts(requests_df, ["bin_start"], "duration_ms")
        .groupBy("bin_start")
        .agg(
            F.sum("occurrences").alias("requests"),
            percentiles.total("duration_ms").alias("total_ms"),
            percentiles.mean("duration_ms").alias("avg_ms"),
            *(
                percentiles.interpolated("duration_ms", p).alias(f"p{p}_ms")
                for p in PERCENTILES
            ),
        )
    )


def approx_latency_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each service's latency percentiles per day, plus an all-days rollup with a null ``event_day``.

    The quantile sketches are mergeable, so even the highest-volume service shuffles only a few kilobytes per task.
    """
    requests_df = _read_timed_requests(spark, data_dir, "ts", "service").filter(
        F.isnotnull("service")
    )
    estimates = F.percentile_approx(
        "duration_ms", [p / 100 for p in PERCENTILES], round(1 / rank_error)
    )
    return (
        requests_df.withColumn("event_day", F.to_date("ts"))
        .groupingSets([["service", "event_day"], ["service"]], "service", "event_day")
        .agg(
            F.count("*").alias("requests"),
            *(
                estimates[index].alias(f"p{p}_ms")
                for index, p in enumerate(PERCENTILES)
            ),
        )
    )


def latency_sla_histogram(
    spark: SparkSession, data_dir: str, *, bounds_ms: Sequence[int] = SLA_BOUNDS_MS
) -> DataFrame:
    """Build a cumulative latency histogram per service, ending with a ``+Inf`` bucket."""
    bucket_counts = {
        str(bound): F.count_if(F.col("duration_ms") <= bound) for bound in bounds_ms
    }
    bucket_counts["+Inf"] = F.count("*")
    buckets = [
        F.struct(
            F.lit(le).alias("le"),
            count.alias("requests"),
            (count / bucket_counts["+Inf"]).alias("share"),
        )
        for le, count in bucket_counts.items()
    ]
    grouped_by_service = _read_timed_requests(spark, data_dir, "service").groupBy(
        "service"
    )
    return grouped_by_service.agg(F.array(*buckets).alias("buckets")).select(
        "service", F.inline("buckets")
    )


def latency_anomaly_band(
    spark: SparkSession,
    data_dir: str,
    *,
    bin_s: int = 5 * MINUTE,
    baseline_bins: int = 12,
    num_stddevs: float = 2.0,
) -> DataFrame:
    """Flag bins where a service's mean latency is over ``num_stddevs`` standard deviations from its baseline.

    The baseline is the rolling mean of the preceding ``baseline_bins`` bins.
    """
    bin_means_df = (
        _read_timed_requests(spark, data_dir, "ts", "service")
        .filter(F.isnotnull("service"))
        .groupBy("service", bin_start("ts", bin_s).alias("bin_start"))
        .agg(F.avg("duration_ms").alias("mean_ms"))
    )
    # The input is pre-aggregated to one row per bin, so window partitions do not grow with request volume.
    baseline_window = (
        Window.partitionBy("service")
        .orderBy("bin_start")
        .rowsBetween(-baseline_bins, -1)
    )
    has_full_baseline = F.count("*").over(baseline_window) == baseline_bins
    baseline_df = bin_means_df.withColumns(
        {
            "baseline_ms": F.when(
                has_full_baseline, F.avg("mean_ms").over(baseline_window)
            ),
            "spread_ms": F.when(
                has_full_baseline, F.stddev_samp("mean_ms").over(baseline_window)
            ),
        }
    )
    mean = F.col("mean_ms")
    baseline = F.col("baseline_ms")
    margin = num_stddevs * F.col("spread_ms")
    conditions = {
        "warming_up": baseline.isNull(),
        "high": mean > baseline + margin,
        "low": mean < baseline - margin,
    }
    return baseline_df.withColumn("verdict", first_matching_label(conditions, "normal"))


def slowest_transactions(
    spark: SparkSession, data_dir: str, *, count: int = 20, threshold_ms: float = 1000
) -> DataFrame:
    """Return the ``count`` slowest transactions above ``threshold_ms``, with their trace context."""
    context_cols = ["ts", "log_stream", "trace_id", "user_id", "endpoint"]
    sort_order = [F.desc("duration_ms"), F.asc("event_id")]
    return (
        _read_timed_requests(spark, data_dir, *context_cols)
        .filter(F.col("duration_ms") > threshold_ms)
        .orderBy(*sort_order)
        .limit(count)
        .withColumn("place", F.row_number().over(Window.orderBy(*sort_order)))
        .select("place", "event_id", *context_cols, "duration_ms")
    )
