from datetime import date

from pinglake.operators import fleet
from tests.rows import metrics_table, minute, collect_sorted_rows, window

MINUTES_PER_DAY = 24 * 60


def test_daily_report_computes_window_weighted_and_ping_weighted_uptime():
    windows = (
        window(0, pings=10, errors=5),
        window(1, pings=90),
        window(MINUTES_PER_DAY, "b", latency=301.0),
    )
    report_df = fleet.daily_uptime_report(metrics_table(*windows))
    assert collect_sorted_rows(
        report_df.filter("level IN ('all', 'day_url')").drop("event_date")
    ) == [
        ("all", None, 3, 1, 1, 250 / 3, 155 / 160 * 100),
        ("day_url", "a", 2, 1, 0, 75.0, 95.0),
        ("day_url", "b", 1, 0, 1, 100.0, 100.0),
    ]


def test_worst_endpoints_error_share_is_relative_to_all_endpoints():
    counts_by_url = {"a": (10, 5), "b": (20, 10), "c": (100, 5), "healthy": (60, 0)}
    metrics_df = metrics_table(
        *(window(0, url, 1.0, *counts) for url, counts in counts_by_url.items())
    )
    worst_df = fleet.worst_endpoints_daily(metrics_df, n=2)
    assert collect_sorted_rows(worst_df, "position", "url", "error_share") == [
        (1, "b", 0.5),
        (2, "a", 0.25),
    ]


def test_day_over_day_uses_previous_calendar_day_and_excludes_outage_latency():
    windows = (
        window(0),
        window(MINUTES_PER_DAY, latency=150.0),
        window(MINUTES_PER_DAY + 1, latency=0.0, errors=60),
    )
    changes_df = fleet.day_over_day_change(
        metrics_table(*windows, window(3 * MINUTES_PER_DAY))
    )
    assert collect_sorted_rows(
        changes_df, "event_date", "mean_uptime_pct", "latency_ratio"
    ) == [
        (date(2024, 4, 6), 100.0, None),
        (date(2024, 4, 7), 50.0, 1.5),
        (date(2024, 4, 9), 100.0, None),
    ]


def test_local_hour_profile_merges_repeated_dst_hour():
    windows = window(14.5 * 60, pings=10), window(15.5 * 60, latency=200.0, pings=30)
    assert collect_sorted_rows(fleet.local_hour_profile(metrics_table(*windows))) == [
        ("a", 23, 2, 175.0, 100.0)
    ]


def test_host_is_fully_down_only_when_all_reporting_urls_are_down():
    url_a_windows = [window(n, "http://H:1/a", pings=10, errors=10) for n in range(3)]
    url_b_windows = [
        window(n, "http://h/b", pings=10, errors=errors)
        for n, errors in ((0, 10), (1, 0))
    ]
    assert collect_sorted_rows(
        fleet.host_health(metrics_table(*url_a_windows, *url_b_windows))
    ) == [("h", 2, 50, 40, 20.0, 3, 3, 2)]


def test_downsampling_keeps_first_last_and_earliest_min_max():
    latencies = [50.0, 900.0, 10.0, 900.0, 10.0, 70.0, None]
    metrics_df = metrics_table(
        *(window(n, latency=latency) for n, latency in enumerate(latencies))
    )
    assert collect_sorted_rows(fleet.downsample_latency(metrics_df)) == [
        ("a", minute(0), 6, 50.0, 70.0, 10.0, minute(2), 900.0, minute(1))
    ]
