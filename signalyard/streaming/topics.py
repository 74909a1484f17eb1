"""Consumers that store, transform, replicate, archive or mirror topics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.columns import first_matching_label, is_true
from signalyard.functions.numbers import sum_or_zero
from signalyard.functions.patterns import is_full_match
from signalyard.functions.text import upper
from signalyard.operators.joins import skew_join
from signalyard.operators.parsing import integer, string, with_json_fields
from signalyard.operators.ranking import latest_per_key, top_per_group
from signalyard.sources.catalog import SCHEMAS
from signalyard.sources.topics import (
    EVENT_FIELDS,
    POSITION_COLUMNS,
    RECORD_ID_COLUMNS,
    USER_CHANGES,
    USER_EVENTS,
    write_to_kafka,
)
from signalyard.streaming.runner import StreamJob, StreamSettings
from signalyard.streaming.tables import BatchLog
from signalyard.workspace import materialize

PARTITION_KEYS = ["topic", "partition_id"]


def consume_with_dead_letters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topics: Sequence[str] = (USER_EVENTS,),
    start: datetime | None = None,
    settings: StreamSettings = StreamSettings(
        records_per_batch=100_000, bytes_per_batch=2**28
    ),
) -> DataFrame:
    """Consume topics in bounded batches into ``events``, routing unparseable records to ``dead_letters``.

    Reading begins at the earliest offset, or at each partition's first record at or after ``start``.
    Returns the sink that each record was written to.
    """
    job = StreamJob(spark, "consume_with_dead_letters", data_dir, out_dir, settings)
    records = job.once(job.records(*topics, start=start), RECORD_ID_COLUMNS)
    rejection_rules = {
        "null_payload": F.isnull("payload"),
        "not_json_object": ~F.col("is_json"),
        "bad_timestamp": F.isnull("event_time"),
    }
    parsed_df = with_json_fields(records, "payload", EVENT_FIELDS).withColumn(
        "reason", first_matching_label(rejection_rules)
    )
    events = job.log(
        "events",
        parsed_df.select(*RECORD_ID_COLUMNS, "record_key", *EVENT_FIELDS).schema,
    )
    dead_letters = job.log(
        "dead_letters", parsed_df.select(*records.columns, "reason").schema
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        events.append(batch_df.filter(F.isnull("reason")), batch_id)
        dead_letters.append(batch_df.filter(F.isnotnull("reason")), batch_id)

    job.each_batch(parsed_df, route_batch)
    return (
        events.read()
        .withColumn("sink", F.lit("processed"))
        .unionByName(
            dead_letters.read().withColumn("sink", F.lit("dead_letter")),
            allowMissingColumns=True,
        )
        .select(*POSITION_COLUMNS, "record_key", "sink", "reason", "event_time")
    )


def uppercase_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: str = USER_EVENTS,
    target_brokers: str | None = None,
    target_topic: str = "output-topic",
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Copy a topic to ``output_topic``, dropping tombstones and uppercasing the remaining payloads.

    If ``target_brokers`` is set, each batch is also published to ``target_topic`` on those Kafka brokers.
    """
    job = StreamJob(spark, "uppercase_stream", data_dir, out_dir, settings)
    records = job.once(
        job.records(topic).filter(F.isnotnull("payload")).drop("topic"),
        POSITION_COLUMNS,
    )
    output = job.log("output_topic", records.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        written_df = output.append(batch_df, batch_id)
        if target_brokers:
            write_to_kafka(
                written_df.withColumn("topic", F.lit(target_topic)), target_brokers
            )

    job.each_batch(
        records.withColumn("payload", upper("payload")), write_batch, cache=False
    )
    return output.read()


def unwrap_cdc_envelopes(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``user_id``, ``is_delete`` and the after-image ``columns`` from each CDC envelope.

    A null ``user_id`` means the record is not a valid change event.
    """
    fields = {
        "op": string("op"),
        "old_id": integer("before", "id"),
        "new_id": integer("after", "id"),
    }
    is_delete = F.col("op") == "d"
    user_id = F.when(is_delete, F.col("old_id")).when(
        F.col("op").isin("c", "r", "u"), F.col("new_id")
    )
    parsed_df = with_json_fields(
        records,
        "payload",
        {**fields, **{name: string("after", name) for name in columns}},
    )
    return parsed_df.withColumns({"user_id": user_id, "is_delete": is_delete}).drop(
        *fields
    )


def cdc_user_replica(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    columns: Sequence[str] = ("name", "email", "tier"),
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Keep ``replica`` in sync with the users table by merging its CDC stream.

    Deletes are retained as tombstones, so a late-arriving older change cannot restore a deleted user.
    ``columns`` may be extended between runs. Payloads that are not valid change events go to ``unreadable``.
    """
    job = StreamJob(spark, "cdc_user_replica", data_dir, out_dir, settings)
    records = job.records(USER_CHANGES).filter(F.isnotnull("payload"))
    changes_df = unwrap_cdc_envelopes(records, columns)
    replica = job.keyed(
        "replica",
        changes_df.select("user_id", *columns, "is_delete", *POSITION_COLUMNS).schema,
        ["user_id"],
    )
    dead_letters = job.log("unreadable", records.schema)

    def get_latest_changes(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["user_id"], ["record_offset", "partition_id"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        replica.merge(
            batch_df.filter(F.isnotnull("user_id")).select(*replica.columns),
            get_latest_changes,
            batch_id,
        )
        dead_letters.append(batch_df.filter(F.isnull("user_id")), batch_id)

    job.each_batch(changes_df, merge_batch)
    users_df = replica.read().filter(~F.col("is_delete"))
    return users_df.select(
        "user_id", *columns, F.col("record_offset").alias("last_offset")
    )


def _with_sealed_flag(records: DataFrame, file_records: int) -> DataFrame:
    """Add ``is_sealed``, which is false for a partition's trailing records that do not fill a complete file."""
    counts_df = records.groupBy(*PARTITION_KEYS).count()
    tail_df = top_per_group(
        records.select(*RECORD_ID_COLUMNS),
        PARTITION_KEYS,
        [F.desc("record_offset")],
        file_records,
    )
    remainder_df = tail_df.join(counts_df, PARTITION_KEYS).filter(
        F.col("place") <= F.col("count") % file_records
    )
    open_offsets_df = materialize(
        remainder_df.groupBy(*PARTITION_KEYS).agg(
            F.min("record_offset").alias("open_from")
        )
    )
    is_open = is_true(F.col("record_offset") >= F.col("open_from"))
    return skew_join(records, open_offsets_df, PARTITION_KEYS, "left").withColumn(
        "is_sealed", ~is_open
    )


def _open_archive(spark: SparkSession, out_dir: str) -> BatchLog:
    return BatchLog(
        spark, f"{out_dir}/archive", f"{SCHEMAS['topic_records']}, is_sealed boolean"
    )


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the records archived by :func:`topic_archive_sink`: all sealed files plus the latest open files."""
    archive = _open_archive(spark, out_dir)
    versions = archive.batches()
    is_live = F.col("is_sealed") | F.col("batch_id").isin(versions[-1:])
    return (
        archive.read_with_batch_id(versions)
        .filter(is_live)
        .drop("is_sealed", "batch_id")
    )


def topic_archive_sink(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_records: int = 1000,
    compact_every: int = 100,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Archive all topics in directories by topic and partition, and return summary statistics for the archive.

    Each batch is written to ``landing`` immediately, even if that creates small files. Every ``compact_every``
    batches and at the end of the run, pending batches are compacted into a new version of ``archive``. Full files are
    sealed and never rewritten. Each partition's last, open file is merged into the next version, including across runs.
    """
    job = StreamJob(spark, "topic_archive_sink", data_dir, out_dir, settings)
    records = job.once(job.records(), RECORD_ID_COLUMNS)
    landing = job.log("landing", records.schema)
    archive = _open_archive(spark, job.folder)

    def compact(min_batches: int) -> None:
        latest_version = archive.batches()[-1:]
        pending_ids = [
            batch_id
            for batch_id in landing.batches()
            if batch_id > max(latest_version, default=-1)
        ]
        if len(pending_ids) >= min_batches:
            unsealed_df = (
                archive.read(latest_version).filter("NOT is_sealed").drop("is_sealed")
            )
            merged_df = _with_sealed_flag(
                landing.read(pending_ids).unionByName(unsealed_df), file_records
            )
            archive.append(
                merged_df, pending_ids[-1], [*PARTITION_KEYS, "is_sealed"], file_records
            )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        landing.append(batch_df, batch_id, PARTITION_KEYS, file_records)
        compact(compact_every)

    job.each_batch(records, write_batch, cache=False)
    compact(1)
    return (
        read_archive(spark, job.folder)
        .withColumn("file", F.input_file_name())
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.isnull("payload")).alias("tombstones"),
            sum_or_zero(F.octet_length("payload")).alias("payload_bytes"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            F.count_distinct("file").alias("files"),
        )
    )


def topic_mirror(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pattern: str = ".*",
    source_alias: str = "primary",
    target_brokers: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Mirror the topics that match ``pattern`` to ``cluster``, with an ``offset_map`` for failover.

    Source offsets are preserved. This is the only numbering that maintains partition order under out-of-order
    delivery, and it lets a consumer resume from the same offset after failover.

    If ``target_brokers`` is set, each batch is also published to those Kafka brokers with at-least-once delivery.
    The brokers assign their own offsets, so ``offset_map`` applies only to ``cluster``.
    """
    job = StreamJob(spark, "topic_mirror", data_dir, out_dir, settings)
    mirrored_df = job.once(
        job.records().filter(is_full_match("topic", pattern)), RECORD_ID_COLUMNS
    ).select(
        F.concat(F.lit(f"{source_alias}."), "topic").alias("target_topic"),
        "partition_id",
        F.col("record_offset").alias("source_offset"),
        F.col("record_offset").alias("target_offset"),
        "record_key",
        "payload",
        "ts",
    )
    cluster = job.log("cluster", mirrored_df.schema)
    offset_map = job.log(
        "offset_map", mirrored_df.drop("record_key", "payload", "ts").schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        written_df = cluster.append(batch_df, batch_id)
        offset_map.append(written_df, batch_id)
        if target_brokers:
            kafka_df = written_df.withColumnsRenamed(
                {"target_topic": "topic", "source_offset": "record_offset"}
            )
            write_to_kafka(kafka_df, target_brokers)

    job.each_batch(mirrored_df, write_batch, cache=False)
    return cluster.read()
