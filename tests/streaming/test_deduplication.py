from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pinglake.distributed.limits import TASK_ROWS_SETTING
from pinglake.session import scoped_settings
from pinglake.sources.tables import read_table, table_path
from pinglake.streaming.deduplication import DeduplicatedMetrics
from pinglake.streaming.followers import DEDUPLICATED_METRICS
from pinglake.streaming.sinks import AVAILABLE_NOW_TRIGGER, await_writers
from tests.effort import recorded_tasks
from tests.faults import stopped_at
from tests.rows import minute, ping, pings_table, collect_sorted_rows, window


def test_deduplicates_across_batches_and_evicts_expired_state(spark, tmp_path):
    def run_batch(batch_id, *pings):
        restarted_metrics = DeduplicatedMetrics(spark, str(tmp_path))
        restarted_metrics.apply(pings_table(*pings), batch_id)
        return (
            collect_sorted_rows(restarted_metrics.read()),
            restarted_metrics.open_pings.read().count(),
        )

    first_ping = ping(minute(0.1))
    null_status_ping = ping(minute(0.1), status=None)
    assert run_batch(
        0, first_ping, first_ping, null_status_ping, ping(minute(1.9)), ping(None)
    ) == ([], 3)

    # This ping is over a minute late, but its window is still open.
    late_ping = ping(minute(0.2))
    closed_windows = [window(0, pings=3)]
    assert run_batch(1, first_ping, null_status_ping, late_ping, ping(minute(2))) == (
        closed_windows,
        2,
    )
    assert run_batch(2, first_ping, ping(minute(0.3))) == (closed_windows, 2)


def test_retried_batch_writes_windows_exactly_once(spark, tmp_path):
    metrics = DeduplicatedMetrics(spark, str(tmp_path))
    batch = pings_table(ping(minute(0)), ping(minute(2)))
    with stopped_at(metrics.open_pings, "overwrite"):
        metrics.apply(batch, 0)
    metrics.apply(batch, 0)
    metrics.apply(pings_table(ping(minute(4))), 1)
    assert collect_sorted_rows(metrics.read()) == [
        window(0, pings=1),
        window(2, pings=1),
    ]


def test_stream_reads_each_ping_once(spark, small_fleet, tmp_path):
    query = DEDUPLICATED_METRICS.start(
        spark, small_fleet, str(tmp_path), AVAILABLE_NOW_TRIGGER
    )
    await_writers(query)
    n_input_rows = sum(progress.numInputRows for progress in query.recentProgress)
    assert 0 < n_input_rows <= read_table(spark, small_fleet, "pings").count()


def test_backlog_deduplication_limits_rows_per_task(spark, tmp_path):
    metrics = DeduplicatedMetrics(spark, str(tmp_path))
    pings = [ping(minute(i / 40)) for i in range(4000)]
    with scoped_settings(spark, {TASK_ROWS_SETTING: "500"}), recorded_tasks(
        spark
    ) as tasks:
        metrics.apply(
            pings_table(*pings, *pings[::7], *[pings[0], pings[-1]] * 1000), 0
        )
    assert collect_sorted_rows(metrics.read()) == [
        window(i, pings=40) for i in range(98)
    ]
    assert collect_sorted_rows(metrics.open_pings.read()) == pings[-80:]
    assert max(max(task.shuffled_in, task.written) for task in tasks) < 750


def test_backlog_is_split_into_small_input_partitions(spark, tmp_path):
    latencies = pa.table({"latency_ms": np.random.default_rng(0).random(4_000_000)})
    pq.write_table(latencies, table_path(tmp_path, "pings"), row_group_size=100_000)
    partition_counts = []
    mock_table = Mock(
        apply=lambda batch, _: partition_counts.append(batch.rdd.getNumPartitions())
    )
    follower = DEDUPLICATED_METRICS._replace(open_table=Mock(return_value=mock_table))
    follower.run(spark, str(tmp_path), f"{tmp_path}/out", AVAILABLE_NOW_TRIGGER)
    assert len(partition_counts) == 1 and partition_counts[0] >= 4
