from pinglake.streaming.live_tables import CurrentHealthTable, LiveMetrics
from tests.rows import (
    metrics_table,
    minute,
    ping,
    pings_table,
    collect_sorted_rows,
    window,
)


def test_late_pings_update_window_once_without_rewriting_other_partitions(
    spark, tmp_path
):
    live_metrics = LiveMetrics(spark, str(tmp_path))
    live_metrics.apply(
        pings_table(ping(minute(0), None), ping(minute(90)), ping(None)), 0
    )
    files_before = set(live_metrics.read().inputFiles())

    for _ in range(2):
        LiveMetrics(spark, str(tmp_path)).apply(
            pings_table(ping(minute(0.5), None, 0, 0.0)), 1
        )
    assert collect_sorted_rows(live_metrics.read()) == [
        window(0, None, 50.0, 2, 1),
        window(90, pings=1),
    ]
    assert len(files_before & set(live_metrics.read().inputFiles())) == 1


def test_health_table_keeps_latest_window_per_url(spark, tmp_path):
    health_table = CurrentHealthTable(spark, str(tmp_path))
    health_table.apply(
        metrics_table(window(5, "a"), window(5, "quiet"), window(5, None)), 0
    )
    health_table.apply(
        metrics_table(window(4, "a", errors=1), window(6, None, errors=1)), 1
    )
    assert collect_sorted_rows(health_table.read(), "url", "start_time", "status") == [
        ("a", minute(5), "OK"),
        ("quiet", minute(5), "OK"),
        (None, minute(6), "DOWN"),
    ]
