"""Extract metric samples from log events in CloudWatch Embedded Metric Format (EMF)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.json_values import (
    as_integer,
    as_list,
    as_number,
    as_string,
    member,
)
from signalyard.operators.parsing import parse_json_members
from signalyard.sources import lake
from signalyard.sources.catalog import read_table
from signalyard.sources.logs import EMBEDDED_METRICS_GROUP, in_log_group
from signalyard.workspace import resolve_output_dir


def extract_embedded_samples(events_df: DataFrame) -> DataFrame:
    """Return one sample per event, metric definition, dimension set and metric.

    Samples are dropped if the event lacks the timestamp, the metric value or a referenced dimension.
    """

    def get_field(name: Column) -> Column:
        return F.try_element_at("members", name)

    metadata = get_field(F.lit("_aws"))
    dimension_names = F.sort_array(
        F.array_distinct(F.transform(as_list("dimension_set"), as_string))
    )
    dimension_pairs = F.transform(
        dimension_names,
        lambda name: F.concat(name, F.lit("="), as_string(get_field(name))),
    )
    metric_name = as_string(member("declared", "Name"))
    return (
        parse_json_members(
            events_df.select("event_id", "message").distinct(), "message"
        )
        .withColumn(
            "ts",
            F.timestamp_micros(
                F.try_multiply(as_integer(member(metadata, "Timestamp")), F.lit(1000))
            ),
        )
        .filter(F.isnotnull("ts"))
        .withColumn(
            "definition", F.explode(as_list(member(metadata, "CloudWatchMetrics")))
        )
        .withColumn(
            "dimension_set", F.explode(as_list(member("definition", "Dimensions")))
        )
        .withColumn("pairs", dimension_pairs)
        .filter(F.forall("pairs", F.isnotnull))
        .withColumn("declared", F.explode(as_list(member("definition", "Metrics"))))
        .select(
            "event_id",
            "ts",
            as_string(member("definition", "Namespace")).alias("namespace"),
            metric_name.alias("metric"),
            as_string(member("declared", "Unit")).alias("unit"),
            F.array_join("pairs", ",").alias("dimensions"),
            as_number(get_field(metric_name)).alias("reading"),
        )
        .filter(F.isnotnull("reading"))
    )


def embedded_metric_extraction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract embedded metric samples and their dimensions from log events into the ``samples`` table."""
    output_path = resolve_output_dir(spark, "embedded_metric_extraction", out_dir)
    events_df = read_table(spark, data_dir, "log_events").filter(
        in_log_group(EMBEDDED_METRICS_GROUP)
    )
    return lake.overwrite(extract_embedded_samples(events_df), f"{output_path}/samples")
