"""Test reading and writing broker topics, using fake data sources in place of the Kafka connector."""

import ast
from datetime import datetime, timezone

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from signalyard import streaming
from signalyard.plans import topics
from signalyard.streaming.runner import StreamSettings
from tests.support import rows


def test_job_subscribes_to_topic_and_decodes_records(spark, data, monkeypatch):
    # Define these classes locally so that they are pickled by value when sent to the workers.
    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.topic = options["subscribe"]
            self.servers = options["kafka.bootstrap.servers"]

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, {"next": 2}), {"next": 2}

        def readBetweenOffsets(self, start, end):
            value = f"{self.topic} at {self.servers}".encode()
            timestamp = datetime(2025, 3, 14, tzinfo=timezone.utc)
            return iter(
                [("é".encode(), value, self.topic, 3, 7, timestamp)]
                * (end["next"] - start["next"])
            )

    class FakeKafkaSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"

        def simpleStreamReader(self, schema):
            return FakeKafkaReader(self.options)

    spark.dataSource.register(FakeKafkaSource)
    monkeypatch.setattr(
        "signalyard.streaming.runner.BROKER_FORMAT", FakeKafkaSource.name()
    )
    result_df = streaming.uppercase_stream(
        spark, data.path, settings=StreamSettings(brokers="broker:9092")
    )
    assert rows(result_df.drop("ts")) == [(3, 7, "é", "USER-EVENTS AT BROKER:9092")]


@pytest.fixture
def sent(spark, tmp_path, monkeypatch):
    """Return a function that lists the records sent to the fake broker, in arrival order."""
    log_path = tmp_path / "broker.log"

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, servers):
            self.servers = servers

        def write(self, records):
            with log_path.open("a") as log_file:
                log_file.writelines(
                    f"{(self.servers, *record)}\n" for record in records
                )
            return WriterCommitMessage()

    class FakeKafkaSink(DataSource):
        @classmethod
        def name(cls):
            return "stand_in_sink"

        def writer(self, schema, overwrite):
            assert (
                schema.simpleString()
                == "struct<topic:string,partition:int,key:binary,value:binary>"
            )
            return FakeKafkaWriter(self.options["kafka.bootstrap.servers"])

    spark.dataSource.register(FakeKafkaSink)
    monkeypatch.setattr("signalyard.sources.topics.BROKER_FORMAT", FakeKafkaSink.name())
    return lambda: [
        ast.literal_eval(line) for line in log_path.read_text().splitlines()
    ]


def test_publish_sends_each_record_once_in_order_per_key(spark, data, out, sent):
    for stage_ids in ([3, 1, 2], [4]):
        data.add(
            "stage_orders",
            [{"stage_id": stage_id, "cust_no": 7} for stage_id in stage_ids],
        )
        topics.publish_keyed_records(spark, data.path, out, partitions=1, brokers="b:1")
    expected = [
        ("b:1", "order-events", 0, b"7", b'{"stage_id":%d' % stage_id)
        for stage_id in (1, 2, 3, 4)
    ]
    assert [(*record, value[:13]) for *record, value in sent()] == expected


def test_stream_writes_to_broker_topic(spark, data, sent):
    streaming.uppercase_stream(
        spark, data.add_records("user-events", ["é", None]), target_brokers="b:1"
    )
    assert sent() == [("b:1", "output-topic", 0, None, "É".encode())]


def test_mirror_renames_matching_topics_and_sends_in_offset_order(
    spark, data, out, sent
):
    data.add_records("orders", ["late", None], first_offset=5, key="k")
    data.add_records("audit", ["skipped"])
    for _ in range(2):
        streaming.topic_mirror(
            spark,
            data.add_records("orders", ["first"]),
            out,
            pattern="o.*",
            target_brokers="b:1",
        )
    records = [(None, b"first"), (b"k", b"late"), (b"k", None)]
    assert sent() == [("b:1", "primary.orders", 0, *record) for record in records]
