"""Publish pings to a topic from a batch or streaming DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pinglake.functions.times import MONITOR_ZONE
from pinglake.operators.wire import encode_pings
from pinglake.sources.topics import Topic
from pinglake.streaming.sinks import DEFAULT_TRIGGER, Trigger, start_foreach_batch_sink


def publish_pings(
    pings: DataFrame, topic: Topic, time_zone: str = MONITOR_ZONE
) -> None:
    """Publish each ping as a message without a key. Does not trigger a shuffle."""
    topic.publish(encode_pings(pings, time_zone))


def start_publisher(
    pings: DataFrame,
    topic: Topic,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    time_zone: str = MONITOR_ZONE,
) -> StreamingQuery:
    """Publish a ping stream with at-least-once delivery: an interrupted batch is resent."""
    messages = encode_pings(pings, time_zone)
    return start_foreach_batch_sink(
        messages, lambda batch_df, _: topic.publish(batch_df), checkpoint, trigger
    )
