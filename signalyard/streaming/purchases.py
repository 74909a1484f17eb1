"""Stream joins and unions for purchase attribution and product demand."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.clock import MINUTE
from signalyard.functions.json_values import as_integer, as_string, member
from signalyard.functions.numbers import sum_or_zero
from signalyard.functions.times import millis_between
from signalyard.operators.joins import skew_join
from signalyard.operators.parsing import variant_array, parse_json_objects, string
from signalyard.sources.catalog import read_table
from signalyard.sources.documents import DOC_TYPE_FIELDS
from signalyard.sources.topics import (
    DOC_WRITES,
    POSITION_COLUMNS,
    RECORD_ID_COLUMNS,
    USER_EVENTS,
    user_events,
)
from signalyard.streaming.runner import StreamJob, StreamSettings


def stream_click_purchase_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_s: int = 10 * MINUTE,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Join each purchase to the user's clicks on that product in the preceding ``within_s`` seconds.

    Matches are appended to ``attributions``. The join key includes a time bucket, and each click is replicated
    to its own bucket and the next. This spreads a hot user across tasks to reduce skew, and ensures that only
    events close in time are compared.
    """
    job = StreamJob(spark, "stream_click_purchase_join", data_dir, out_dir, settings)
    events = user_events(
        job.records(USER_EVENTS), "user_id", "product", "event_type"
    ).dropna()

    def build_join_side(event_type: str, num_buckets: int) -> DataFrame:
        time_bucket = F.floor(F.unix_seconds("event_time") / within_s)
        return job.once(
            events.filter(F.col("event_type") == event_type),
            POSITION_COLUMNS,
            "event_time",
        ).select(
            "user_id",
            "product",
            F.explode(F.sequence(time_bucket, time_bucket + (num_buckets - 1))).alias(
                "slot"
            ),
            F.col("partition_id").alias(f"{event_type}_partition"),
            F.col("record_offset").alias(f"{event_type}_offset"),
            F.col("event_time").alias(f"{event_type}_time"),
        )

    purchase_time = F.col("purchase_time")
    attributions = (
        build_join_side("purchase", num_buckets=1)
        .join(build_join_side("click", num_buckets=2), ["user_id", "product", "slot"])
        .filter(
            F.col("click_time").between(
                purchase_time - timedelta(seconds=within_s), purchase_time
            )
        )
        .select(
            "purchase_partition",
            "purchase_offset",
            "click_partition",
            "click_offset",
            "user_id",
            "product",
            millis_between("click_time", "purchase_time")
            .cast("long")
            .alias("delay_ms"),
        )
    )
    return job.append_to("attributions", attributions)


def stream_product_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Union purchase events and order lines into ``demand``, and return the total units per product."""
    job = StreamJob(spark, "stream_product_demand", data_dir, out_dir, settings)
    records = job.records(USER_EVENTS, DOC_WRITES)
    columns = [*RECORD_ID_COLUMNS, "line", "ts", "product", "units"]
    purchases = (
        user_events(records, "event_type", "product")
        .filter(F.col("event_type") == "purchase")
        .withColumns({"topic": F.lit(USER_EVENTS), "line": F.lit(0), "units": F.lit(1)})
    )
    order_lines = (
        parse_json_objects(
            records.filter(F.col("topic") == DOC_WRITES),
            "payload",
            {**DOC_TYPE_FIELDS, "lines": variant_array("lines")},
        )
        .filter(F.col("doc_type") == "order")
        .select("*", F.posexplode("lines").alias("line", "entry"))
        .withColumns(
            {
                "product": as_string(member("entry", "product")),
                "units": as_integer(member("entry", "qty")),
            }
        )
    )
    demand_events = job.once(
        purchases.select(*columns).unionByName(order_lines.select(*columns)).dropna(),
        [*RECORD_ID_COLUMNS, "line"],
    )
    demand = job.log(
        "demand", demand_events.withColumn("product_name", F.lit("")).schema
    )

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        bucket_docs = read_table(spark, data_dir, "bucket_docs").withColumnRenamed(
            "doc_key", "product"
        )
        product_docs = skew_join(
            bucket_docs, batch.select("product").distinct(), ["product"], "left_semi"
        )
        product_names = parse_json_objects(
            product_docs, "doc", {"product_name": string("name")}
        ).select("product", "product_name")
        demand.append(skew_join(batch, product_names, ["product"], "left"), batch_id)

    job.each_batch(demand_events, enrich_batch)
    unit_totals = (
        sum_or_zero(F.when(F.col("topic") == topic, F.col("units"))).alias(name)
        for name, topic in (("event_units", USER_EVENTS), ("order_units", DOC_WRITES))
    )
    return (
        demand.read()
        .groupBy("product")
        .agg(F.max_by("product_name", "ts").alias("product_name"), *unit_totals)
    )
