from pinglake.operators import recent
from tests.rows import (
    collect_column,
    metrics_table,
    minute,
    ping,
    pings_table,
    collect_rows,
    collect_sorted_rows,
    window,
)

HISTORY = [
    window(2, "b", 310.0),
    window(0, "a", 140.004),
    window(2, "a", 0.0, errors=60),
    window(1, "a", 120.125, errors=2),
]


def test_recent_windows_sort_newest_first_with_url_tiebreaker():
    latest_windows = recent.recent_windows(metrics_table(*HISTORY), 3)
    assert collect_rows(latest_windows, "recency", "url", "start_time") == [
        (1, "a", minute(2)),
        (2, "b", minute(2)),
        (3, "a", minute(1)),
    ]


def test_qos_report_is_chronological_and_rounded():
    assert collect_rows(recent.qos_report(metrics_table(*HISTORY), 3)) == [
        (1, 3, minute(2), 120.12, 60, 2, 96.67),
        (2, 3, minute(3), 310.0, 60, 0, 100.0),
        (3, 3, minute(3), 0.0, 60, 60, 0.0),
    ]


def test_windows_are_counted_after_the_limit():
    metrics = metrics_table(*HISTORY)
    assert collect_rows(recent.count_recent_windows(metrics)) == [(4,)]
    assert collect_sorted_rows(recent.count_recent_windows(metrics, 2, by="url")) == [
        ("a", 2),
        ("b", 1),
    ]


def test_chart_series_can_be_computed_overall_or_per_url():
    metrics = metrics_table(*HISTORY)
    assert collect_rows(recent.latency_series(metrics, 2, slow_ms=250)) == [
        (1, minute(3), 310.0, 250),
        (2, minute(3), 0.0, 250),
    ]
    assert collect_sorted_rows(recent.uptime_series(metrics, 1, by="url")) == [
        ("a", 1, minute(3), 0.0, 60),
        ("b", 1, minute(3), 100.0, 0),
    ]


def test_current_health_uses_latest_window():
    health = recent.current_health(metrics_table(*HISTORY))
    columns = "url", "updated", "status", "down_uptime", "latency_label", "delta_label"
    assert collect_rows(health, *columns) == [
        ("a", "12:03:00", "DOWN", 0.0, "N/A (Timeout)", "-100.0%")
    ]


def test_chronological_position_orders_by_time_then_url():
    ordered = [HISTORY[index] for index in (1, 3, 2, 0)]
    expected = [(position, *row) for position, row in enumerate(ordered, 1)]
    assert (
        collect_rows(recent.with_chronological_position(metrics_table(*HISTORY)))
        == expected
    )


def test_preview_sorts_null_timestamps_last():
    pings = pings_table(ping(None), ping(minute(1)), ping(minute(0)), ping(minute(0)))
    preview = recent.preview_pings(pings)
    assert collect_column(preview, "timestamp") == [
        minute(0),
        minute(0),
        minute(1),
        None,
    ]
