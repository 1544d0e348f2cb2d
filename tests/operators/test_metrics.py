"""Test window aggregation and health metrics on a small dataset with hand-computed results."""

import pytest

from pinglake.operators import health
from pinglake.operators.metrics import (
    deduplicate_windows,
    union_metrics,
    window_metrics,
)
from pinglake.operators.summaries import (
    describe_metrics,
    latency_histogram,
    overall_uptime,
)
from tests.rows import (
    INF,
    NAN,
    utc_time,
    collect_column,
    metrics_table,
    minute,
    ping,
    pings_table,
    collect_rows,
    collect_sorted_rows,
    window,
)

PINGS = [
    ping(utc_time("12:00:00"), latency=200.0),
    ping(utc_time("12:00:59.999999"), latency=400.0),
    ping(utc_time("12:01:00"), latency=300.01),
    ping(utc_time("12:02:10"), latency=900.0),
    ping(utc_time("12:02:20"), status=0, latency=0.0),
    ping(utc_time("12:04:10"), status=0, latency=0.0),
    ping(utc_time("12:00:30"), "b", status=201, latency=50.0),
    ping(utc_time("12:04:30"), "b", status=None, latency=70.0),
    ping(None, "b", status=500),
]
WINDOWS = [
    window(0, "a", 300.0, 2, 0),
    window(0, "b", 50.0, 1, 1),
    window(1, "a", 300.01, 1, 0),
    window(2, "a", 450.0, 2, 1),
    window(4, "a", 0.0, 1, 1),
    window(4, "b", 70.0, 1, 0),
]


def test_aggregates_pings_into_half_open_minute_windows():
    assert collect_sorted_rows(window_metrics(pings_table(*PINGS))) == WINDOWS


def test_window_duration_is_configurable():
    windows_df = window_metrics(pings_table(*PINGS), "5 minutes").drop("avg_latency")
    assert collect_sorted_rows(windows_df) == [
        (minute(0), minute(5), "a", 6, 2),
        (minute(0), minute(5), "b", 2, 1),
    ]


def test_down_takes_precedence_over_slow_and_thresholds_are_exclusive():
    status_df = health.with_latency_label(health.with_status(metrics_table(*WINDOWS)))
    columns = "uptime_pct", "status", "latency_label", "delta_label"
    assert collect_rows(health.with_uptime_delta(status_df), *columns) == [
        (100.0, "OK", "300.0 ms", "OK"),
        (0.0, "DOWN", "50.0 ms", "-100.0%"),
        (100.0, "SLOW", "300.01 ms", "OK"),
        (50.0, "DOWN", "450.0 ms", "-50.0%"),
        (0.0, "DOWN", "N/A (Timeout)", "-100.0%"),
        (100.0, "OK", "70.0 ms", "OK"),
    ]


def test_thresholds_are_configurable():
    status_df = health.with_status(metrics_table(*WINDOWS), min_uptime=50, slow_ms=400)
    assert collect_column(status_df, "status") == [
        "OK",
        "DOWN",
        "OK",
        "SLOW",
        "DOWN",
        "OK",
    ]


def test_null_or_nan_latency_is_not_slow():
    metrics_df = metrics_table(
        *(window(0, latency=latency) for latency in (None, NAN, INF))
    )
    assert collect_column(health.with_status(metrics_df), "status") == [
        "OK",
        "OK",
        "SLOW",
    ]


def test_filters_use_half_open_range_and_reject_unknown_statuses():
    in_range_df = health.filter_time_range(
        metrics_table(*WINDOWS), minute(1), minute(4)
    )
    status_df = health.with_status(in_range_df)
    assert collect_rows(in_range_df) == WINDOWS[2:4]
    assert collect_column(health.filter_status(status_df, ["DOWN"]), "start_time") == [
        minute(2)
    ]
    with pytest.raises(ValueError, match="down"):
        health.filter_status(status_df, ["down"])


def test_throughput_uses_window_duration():
    metrics_df = metrics_table(
        *((minute(0), minute(end), "a", 1.0, 30, 30) for end in (1, 5, 0))
    )
    assert collect_column(health.with_throughput(metrics_df), "pings_per_sec") == [
        0.5,
        0.1,
        None,
    ]


def test_overall_uptime_weights_windows_equally():
    overall_df = overall_uptime(metrics_table(*WINDOWS))
    assert collect_rows(overall_df) == [(6, pytest.approx(350 / 6), "58.33%")]


def test_describe_metrics_matches_pandas():
    metrics_df = metrics_table(
        *WINDOWS, window(5, latency=None), window(6, latency=NAN)
    )
    expected = metrics_df.toArrow().to_pandas().describe()
    stats_by_column = {
        name: stats for name, *stats in collect_rows(describe_metrics(metrics_df))
    }
    for name in ("avg_latency", "total_pings", "error_count"):
        assert stats_by_column[name] == pytest.approx(list(expected[name]))


def test_histogram_floors_latency_to_bucket_lower_bound():
    metrics_df = metrics_table(
        *(window(0, latency=ms) for ms in (-1.0, 0.0, 49.9, 300.0, NAN, None))
    )
    assert collect_sorted_rows(latency_histogram(metrics_df)) == [
        (-50, 1),
        (0, 2),
        (300, 1),
        (None, 2),
    ]


def test_union_matches_columns_by_name_and_keeps_duplicates():
    metrics_df = metrics_table(window(0))
    union_df = union_metrics(
        metrics_df, metrics_df, metrics_df.select("url", "start_time")
    )
    assert collect_rows(union_df) == [
        window(0),
        window(0),
        (minute(0), None, "a", None, None, None),
    ]


def test_deduplication_prefers_highest_pings_then_errors_then_latency():
    preferred = window(0, None, 5.0, 60, 2)
    duplicates = (
        window(0, None, None, 60, 2),
        window(0, None, 9.0, 60, 1),
        window(0, None, 9.0, 59, 9),
    )
    assert collect_rows(
        deduplicate_windows(metrics_table(*duplicates, preferred, preferred))
    ) == [(*preferred, 5)]
