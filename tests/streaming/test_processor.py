from threading import Timer

import pytest
from pyspark.errors import StreamingQueryException

from pinglake.plans import explore
from pinglake.sources.lakes import metrics_scan, read_raw_lake
from pinglake.sources.topics import EARLIEST, FolderTopic
from pinglake.streaming.processor import Processor
from pinglake.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    await_writers,
    start_foreach_batch_sink,
)
from tests.rows import (
    messages_table,
    minute,
    ping,
    collect_rows,
    collect_sorted_rows,
    window,
    wire_bytes,
)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(f"{tmp_path}/topic")


def publish(topic, *minutes):
    topic.publish(messages_table(*(wire_bytes(ping(minute(n))) for n in minutes)))


def test_restart_restores_window_state_and_writes_late_pings_to_raw_lake(
    spark, tmp_path, topic
):
    processor = Processor(str(tmp_path))

    def restart():
        processor.run(spark, topic, EARLIEST, AVAILABLE_NOW_TRIGGER)
        n_raw_pings = read_raw_lake(spark, processor.raw_lake).count()
        return n_raw_pings, collect_sorted_rows(
            metrics_scan(spark, processor.metrics_lake)
        )

    publish(topic, 0.1, 0.9, 1.5, 2)
    assert restart() == (4, [window(0, pings=2)])
    publish(topic, 0.5, 1.1, 4)
    after_second_run = (7, [window(0, pings=2), window(1, pings=2), window(2, pings=1)])
    assert restart() == after_second_run
    assert restart() == after_second_run


def test_backlog_is_skipped_only_on_first_start(spark, tmp_path, topic):
    processor = Processor(str(tmp_path))
    for n in (0, 1):
        publish(topic, n)
        processor.run(spark, topic, trigger=AVAILABLE_NOW_TRIGGER)
    assert collect_rows(read_raw_lake(spark, processor.raw_lake)) == [ping(minute(1))]


def test_batch_jobs_can_read_date_partitioned_lakes(spark, tmp_path, topic):
    publish(topic, 0, 24 * 60)
    Processor(str(tmp_path), by_date=True).run(
        spark, topic, EARLIEST, AVAILABLE_NOW_TRIGGER
    )

    assert len(list(tmp_path.glob("pings.parquet/event_date=2024-04-0[67]"))) == 2
    stored_and_recomputed = [window(n, pings=1) for n in (0, 0, 24 * 60)]
    union_df = explore.union_metrics(spark, str(tmp_path))
    assert collect_sorted_rows(union_df.drop("file_id")) == stored_and_recomputed


@pytest.mark.parametrize(("max_lead_s", "windows"), [(None, 1), (5, 3)])
def test_clock_skew_stalls_metrics_unless_corrected(
    spark, tmp_path, topic, max_lead_s, windows
):
    processor = Processor(str(tmp_path), max_lead_s=max_lead_s)
    # Messages arrive one minute apart, but the second has an event time one day ahead.
    messages = messages_table(
        *(wire_bytes(ping(minute(n))) for n in (0, 24 * 60, 2, 3, 4))
    )
    for batch_filter in ("record_offset < 2", "record_offset >= 2"):
        topic.publish(messages.filter(batch_filter))
        processor.run(spark, topic, EARLIEST, AVAILABLE_NOW_TRIGGER)

    written_rows = collect_sorted_rows(metrics_scan(spark, processor.metrics_lake))
    assert written_rows == [window(n, pings=1) for n in range(windows)]
    assert ping(minute(24 * 60)) in collect_rows(
        read_raw_lake(spark, processor.raw_lake)
    )


def test_query_termination_stops_other_query(spark, tmp_path, topic):
    raw_query, metrics_query = Processor(str(tmp_path)).start(
        topic.subscribe(spark, f"{tmp_path}/position")
    )
    Timer(0.2, raw_query.stop).start()
    await_writers(raw_query, metrics_query, wait_for_all=False)
    assert spark.streams.active == []


def test_query_failure_stops_other_query(spark, tmp_path, topic):
    def fail_batch(_batch, _batch_id):
        raise OSError("disk full")

    publish(topic, 0)
    messages = topic.subscribe(spark, f"{tmp_path}/position", EARLIEST)
    healthy_query = Processor(str(tmp_path)).start_raw(messages)
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_writers(
            healthy_query,
            start_foreach_batch_sink(messages, fail_batch, f"{tmp_path}/failing"),
        )
    assert spark.streams.active == []
