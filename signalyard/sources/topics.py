"""Message broker records, from the ``topic_records`` table or directly from Kafka.

A record is uniquely identified by its topic, partition and offset. It may be delivered more than once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.parsing import (
    integer,
    parse_json_objects,
    number,
    string,
    timestamp,
)
from signalyard.sources.catalog import read_table

BROKER_FORMAT = "kafka"

USER_EVENTS = "user-events"
DOC_WRITES = "doc-writes"
USER_CHANGES = "cdc.users"
SIGNUPS = "signups"
EMAIL_RESULTS = "email-results"

POSITION_COLUMNS = ["partition_id", "record_offset"]
RECORD_ID_COLUMNS = ["topic", *POSITION_COLUMNS]

EVENT_FIELDS = {
    "event_id": integer("event_id"),
    "event_time": timestamp("timestamp"),
    "user_id": integer("user_id"),
    "event_type": string("event_type"),
    "value": number("value"),
    "product": string("product"),
    "source": string("metadata", "source"),
}

# Maps ``topic_records`` column names to those of Spark's Kafka source and sink.
_KAFKA_COLUMN_NAMES = {
    "topic": "topic",
    "partition_id": "partition",
    "record_offset": "offset",
    "record_key": "key",
    "payload": "value",
    "ts": "timestamp",
}


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read a topic's raw records, including duplicate deliveries."""
    return read_table(spark, data_dir, "topic_records").filter(F.col("topic") == topic)


def user_events(records: DataFrame, *field_names: str) -> DataFrame:
    """Parse the requested ``EVENT_FIELDS`` from user events with a valid ``event_time``, keeping duplicates."""
    fields = {name: EVENT_FIELDS[name] for name in ("event_time", *field_names)}
    events = parse_json_objects(
        records.filter(F.col("topic") == USER_EVENTS), "payload", fields
    )
    return events.filter(F.isnotnull("event_time")).select(
        *POSITION_COLUMNS, "ts", *fields
    )


def to_kafka_schema(records: DataFrame) -> DataFrame:
    """Rename columns to the Kafka schema and encode the key and value as UTF-8 bytes."""
    encoded = records.withColumns(
        {name: F.encode(name, "UTF-8") for name in ("record_key", "payload")}
    )
    return encoded.select(
        *(
            F.col(table_col).alias(kafka_col)
            for table_col, kafka_col in _KAFKA_COLUMN_NAMES.items()
        )
    )


def from_kafka_schema(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``topic_records`` schema. This is the inverse of :func:`to_kafka_schema`."""
    decoded = records.withColumns(
        {name: F.col(name).cast("string") for name in ("key", "value")}
    )
    return decoded.select(
        *(
            F.col(kafka_col).alias(table_col)
            for table_col, kafka_col in _KAFKA_COLUMN_NAMES.items()
        )
    )


def kafka_options(
    servers: str,
    topics: Sequence[str] = (),
    start: datetime | None = None,
    records_per_batch: int | None = None,
) -> dict[str, str]:
    """Build options for Spark's Kafka source. By default, read all topics from the earliest offset."""
    options = {
        "kafka.bootstrap.servers": servers,
        "kafka.isolation.level": "read_committed",
    }
    options |= {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
    if start:
        options["startingTimestamp"] = str(round(start.timestamp() * 1000))
        options["startingOffsetsByTimestampStrategy"] = "latest"
    else:
        options["startingOffsets"] = "earliest"
    if records_per_batch:
        options["maxOffsetsPerTrigger"] = str(records_per_batch)
    return options


def write_to_kafka(records: DataFrame, servers: str) -> None:
    """Write each record to its topic and partition in offset order, with at-least-once delivery.

    Each Kafka partition is written by a single task to preserve ordering. The brokers assign new offsets.
    """
    sorted_records = records.repartition("topic", "partition_id").sortWithinPartitions(
        *RECORD_ID_COLUMNS
    )
    options = {
        "kafka.bootstrap.servers": servers,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
    kafka_records = to_kafka_schema(sorted_records).select(
        "topic", "partition", "key", "value"
    )
    kafka_records.write.format(BROKER_FORMAT).options(**options).mode("append").save()
