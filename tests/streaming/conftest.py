"""Fixtures for running a streaming query one micro-batch at a time."""

import pytest

from pinglake.schemas import PINGS_SCHEMA
from pinglake.sources.lakes import read_parquet_or_empty
from pinglake.sources.topics import EARLIEST, FolderTopic
from pinglake.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    await_writers,
    start_parquet_sink,
)
from tests.rows import pings_table, collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that publishes a batch of pings, restarts the query and collects all sink rows."""
    topic = FolderTopic(f"{tmp_path}/topic", PINGS_SCHEMA)
    sink_path = f"{tmp_path}/sink"

    def run_batch(transform, *pings):
        topic.publish(pings_table(*pings))
        result_df = transform(topic.subscribe(spark, f"{tmp_path}/position", EARLIEST))
        await_writers(
            start_parquet_sink(
                result_df, sink_path, f"{tmp_path}/checkpoint", AVAILABLE_NOW_TRIGGER
            )
        )
        return collect_sorted_rows(
            read_parquet_or_empty(spark, sink_path, result_df.schema)
        )

    return run_batch
