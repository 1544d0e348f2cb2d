"""Test jobs and live tables against lakes that the stream processor writes incrementally."""

import pytest
from pyspark.errors import AnalysisException

from pinglake.plans import audits, housekeeping
from pinglake.sources.topics import EARLIEST, FolderTopic
from pinglake.streaming.followers import LIVE_METRICS, STATUS_ALERTS
from pinglake.streaming.processor import Processor
from pinglake.streaming.sinks import AVAILABLE_NOW_TRIGGER, await_writers
from tests.rows import (
    collect_column,
    messages_table,
    minute,
    ping,
    collect_sorted_rows,
    window,
    wire_bytes,
)


@pytest.fixture
def process(spark, tmp_path):
    """Provide a function that runs the processor on new pings and returns its output directory."""
    topic = FolderTopic(f"{tmp_path}/topic")
    processor = Processor(str(tmp_path), by_date=True)

    def run(*pings):
        topic.publish(messages_table(*map(wire_bytes, pings)))
        processor.run(spark, topic, EARLIEST, AVAILABLE_NOW_TRIGGER)
        return processor.root

    return run


def test_incremental_rollup_skips_already_processed_files(spark, tmp_path, process):
    def run_rollup(data_dir):
        rollup = housekeeping.incremental_hourly_rollup(
            spark, data_dir, f"{tmp_path}/hourly"
        )
        return collect_sorted_rows(rollup, "hour_start", "windows", "error_count")

    assert run_rollup(process(ping(minute(0)), ping(minute(2), status=503))) == [
        (minute(0), 1, 0)
    ]
    for file in tmp_path.glob("metric_windows.parquet/event_date=*/*.parquet"):
        file.write_bytes(b"damaged on purpose")
    assert run_rollup(process(ping(minute(4)))) == [(minute(0), 2, 1)]


def test_only_committed_files_are_audited_and_compacted(spark, tmp_path, process):
    data_dir = process(ping(minute(0)), ping(minute(1), None), ping(minute(3)))
    (partition,) = tmp_path.glob("metric_windows.parquet/event_date=*")
    (partition / "part-left-by-a-lost-task.parquet").write_bytes(b"damaged on purpose")

    row_counts = collect_column(audits.lake_file_audit(spark, data_dir), "row_count")
    assert sum(row_counts) == 2 and all(row_counts)
    compacted = housekeeping.compact_metrics_lake(spark, data_dir).drop(
        "versions", "event_date"
    )
    assert collect_sorted_rows(compacted) == [
        window(0, pings=1),
        window(1, None, pings=1),
    ]


def test_followers_resume_from_checkpoint(spark, tmp_path, process):
    followers = {f"{tmp_path}/live": LIVE_METRICS, f"{tmp_path}/alerts": STATUS_ALERTS}
    first_batch = ping(minute(0), status=503), ping(minute(2))
    batch_with_late_ping = ping(minute(0.5)), ping(minute(4))
    for pings in (first_batch, batch_with_late_ping):
        data_dir = process(*pings)
        for root, follower in followers.items():
            await_writers(follower.start(spark, data_dir, root, AVAILABLE_NOW_TRIGGER))

    live_metrics, alerts = (
        follower.table(spark, root).read() for root, follower in followers.items()
    )
    assert collect_sorted_rows(live_metrics)[0] == window(0, pings=2, errors=1)
    assert collect_sorted_rows(alerts, "start_time", "status") == [
        (minute(0), "DOWN"),
        (minute(2), "OK"),
    ]


def test_follower_can_start_before_any_date_partition_exists(spark, tmp_path, process):
    root = f"{tmp_path}/alerts"
    query = STATUS_ALERTS.start(spark, process(ping(minute(0), status=503)), root)
    try:
        process(ping(minute(2)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_column(STATUS_ALERTS.table(spark, root).read(), "status") == ["DOWN"]


def test_follower_raises_when_lake_is_missing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        STATUS_ALERTS.start(
            spark, str(tmp_path), f"{tmp_path}/alerts", AVAILABLE_NOW_TRIGGER
        )
