"""Topic tests. No broker is used, so Kafka coverage is limited to options and record schema."""

from datetime import UTC, datetime
from unittest.mock import Mock, call

import pytest

from pinglake.schemas import MESSAGES_SCHEMA
from pinglake.sources.topics import (
    LATEST,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests.rows import collect_column, messages_table, minute, collect_rows, table


def test_open_topic_resolves_uri_to_kafka_or_folder_topic():
    assert open_topic("kafka://one:9092,two:9092/pings") == KafkaTopic(
        "one:9092,two:9092", "pings"
    )
    assert open_topic("kafka://one:9092/pings", batch_size=500).records_per_batch == 500
    assert isinstance(open_topic("hdfs://cluster/topics/pings"), FolderTopic)
    with pytest.raises(ValueError, match="servers/topic"):
        open_topic("kafka://one:9092")


def test_kafka_read_options_tolerate_data_loss_and_limit_batch_size():
    assert KafkaTopic("one:9092", "pings", records_per_batch=500).read_options(
        LATEST
    ) == {
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "pings",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "1000000",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError, match="start position"):
        KafkaTopic("one:9092", "pings").read_options("newest")


def test_kafka_records_are_mapped_to_messages_schema():
    columns = "key binary, value binary, topic string, partition int, offset bigint"
    records = table(
        f"{columns}, timestamp timestamp", [(None, b"{}", "pings", 3, 42, minute(0))]
    )
    messages = from_kafka_records(records)
    assert messages.schema == MESSAGES_SCHEMA
    assert collect_rows(messages) == [(3, 42, minute(0), b"{}")]


def test_folder_topic_is_append_only(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    assert collect_rows(topic.read(spark)) == []
    for value in (b"first", b"first", b"second"):
        topic.publish(table("value binary", [(value,)]))
    assert sorted(collect_column(topic.read(spark), "value")) == [
        b"first",
        b"first",
        b"second",
    ]


def test_folder_topic_sets_received_at_only_when_missing(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    start_time = datetime.now(UTC)
    topic.publish(messages_table(b"captured"))
    topic.publish(table("value binary", [(b"new",)]))
    arrival_times = dict(collect_rows(topic.read(spark), "value", "received_at"))
    assert arrival_times[b"captured"] == minute(0)
    assert start_time <= arrival_times[b"new"] <= datetime.now(UTC)


def test_kafka_publish_writes_values_without_keys():
    messages = Mock()
    KafkaTopic("one:9092", "pings").publish(messages)
    options = {"kafka.bootstrap.servers": "one:9092", "topic": "pings"}
    expected = call.select("value").write.format("kafka").options(**options).save()
    assert messages.mock_calls == expected.call_list()
