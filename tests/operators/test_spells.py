import pytest

from pinglake.models.smoothing import smoothed_latency
from pinglake.operators.fleet import host_health
from pinglake.operators.metrics import resized_window_metrics
from pinglake.operators.objectives import error_budget_report, rolling_uptime_burn
from pinglake.operators.outages import (
    failure_streaks,
    latency_before_outage,
    outage_episodes,
)
from pinglake.operators.spells import spells
from pinglake.operators.timelines import (
    displayed_status_timeline,
    monitoring_gaps,
    state_intervals,
    status_history,
)
from pinglake.session import scoped_settings
from tests.effort import recorded_tasks
from tests.rows import (
    collect_column,
    metrics_table,
    minute,
    ping,
    pings_table,
    collect_sorted_rows,
    window,
)

# Down from 12:58 to 13:02 across the hour boundary, followed by a gap and a final down window.
HISTORY = [
    window(55),
    window(56),
    window(57),
    window(57, latency=400.0),
    window(58, latency=400.0),
    *(window(n, errors=1) for n in (58, 59, 60, 61, 65)),
    window(58, url=None),
]


def test_spells_split_at_status_changes_gaps_and_hour_boundaries():
    result = spells(metrics_table(*HISTORY))
    assert collect_sorted_rows(
        result, "start_time", "end_time", "minutes", "status"
    ) == [
        (minute(55), minute(57), 2, "OK"),
        (minute(57), minute(58), 1, "SLOW"),
        (minute(58), minute(60), 2, "DOWN"),
        (minute(60), minute(62), 2, "DOWN"),
        (minute(65), minute(66), 1, "DOWN"),
    ]


def test_outages_span_hour_boundaries_but_not_gaps():
    assert collect_sorted_rows(outage_episodes(metrics_table(*HISTORY))) == [
        ("a", minute(58), minute(62), 4, "gap"),
        ("a", minute(65), minute(66), 1, "open"),
    ]


def test_status_history_carries_status_across_gaps():
    assert collect_sorted_rows(status_history(metrics_table(*HISTORY))) == [
        ("a", minute(55), minute(57), "OK", None, 2),
        ("a", minute(57), minute(58), "SLOW", "OK", 1),
        ("a", minute(58), None, "DOWN", "SLOW", 5),
    ]


def test_displayed_status_is_forward_filled_across_multi_day_gap():
    last_minute = 2 * 24 * 60 + 1
    timeline = displayed_status_timeline(
        metrics_table(window(0, errors=1), window(last_minute, url=None))
    )
    assert collect_sorted_rows(timeline) == [
        ("a", minute(age), "DOWN", age) for age in range(last_minute + 1)
    ]


def test_outage_lookback_periods_are_inclusive_and_can_span_hours():
    lookback_windows = [
        window(-age, latency=float(age)) for age in (0, 1, 10, 11, 150, 151)
    ]
    outages = window(0, errors=1), window(0, "never clean", errors=1)
    result = latency_before_outage(metrics_table(*lookback_windows, *outages), 10, 150)
    assert collect_sorted_rows(result) == [
        ("a", minute(0), 2, 5.5, 2, 80.5, 5.5 / 80.5),
        ("never clean", minute(0), 0, None, 0, None, None),
    ]


def span(start, end, errors=0):
    return minute(start), minute(end), "a", 100.0, 10, errors


def test_consecutive_five_minute_down_windows_form_one_outage_without_gaps():
    metrics = metrics_table(
        *(span(n, n + 5, errors=1) for n in range(30, 90, 5)), span(90, 95)
    )
    assert collect_sorted_rows(outage_episodes(metrics)) == [
        ("a", minute(30), minute(90), 60, "recovered")
    ]
    assert collect_sorted_rows(monitoring_gaps(metrics)) == []
    assert collect_column(error_budget_report(metrics), "spent_pct") == [
        pytest.approx(6000 / 43)
    ]
    assert collect_column(displayed_status_timeline(metrics), "age_minutes") == [0] * 65


def test_multi_hour_window_is_split_without_double_counting_pings():
    metrics = metrics_table(span(50, 190, errors=1))
    assert collect_sorted_rows(spells(metrics), "minutes") == [
        (10,),
        (10,),
        (60,),
        (60,),
    ]
    assert collect_sorted_rows(host_health(metrics), "total_pings", "minutes") == [
        (10, 140)
    ]


@pytest.mark.parametrize(
    ("job", "end"),
    [(spells, 1.5), (spells, 0), (rolling_uptime_burn, 5), (smoothed_latency, 5)],
)
def test_unsupported_window_length_raises(job, end):
    with pytest.raises(Exception, match="need.* windows"):
        job(metrics_table(span(0, end))).collect()


def test_state_interval_spans_window_length_change():
    statuses = {0: 200, 3: None, 4: 503, 4.5: 200, 9: 0, 10: 200, 25: 200}
    pings = pings_table(
        *(ping(minute(n), status=status) for n, status in statuses.items())
    )
    intervals = state_intervals(resized_window_metrics(pings, minute(5), 1, 5))
    assert collect_sorted_rows(intervals.drop("url", "ended_at")) == [
        (minute(0), "up", 1, 1, 1, 0),
        (minute(1), "gap", 2, 0, 0, 0),
        (minute(3), "up", 1, 1, 1, 0),
        (minute(4), "down", 6, 2, 3, 2),
        (minute(10), "up", 5, 1, 1, 0),
        (minute(15), "gap", 10, 0, 0, 0),
        (minute(25), "up", 5, 1, 1, 0),
    ]
    with pytest.raises(ValueError, match="overlap"):
        resized_window_metrics(pings, minute(7), 1, 5)


def test_state_intervals_stay_contiguous_with_duplicate_or_overlapping_windows():
    metrics = metrics_table(
        span(0, 5), span(0, 5), span(1, 2, errors=1), span(3, 8, errors=1)
    )
    assert collect_sorted_rows(
        state_intervals(metrics), "started_at", "ended_at", "state", "windows"
    ) == [
        (minute(0), minute(5), "up", 3),
        (minute(5), minute(8), "down", 1),
    ]


@pytest.mark.usefixtures("either_plan")
def test_failure_streaks_count_distinct_timestamps_regardless_of_gaps():
    statuses = [
        (0, 503),
        (1, 0),
        (2, 200),
        (3, 503),
        (3, 200),
        (4, 0),
        (4, 0),
        (5, None),
    ]
    statuses += [(900, 404), (901, 200), (902, 0), (903, 0), (904, 0)]
    pings = pings_table(*(ping(minute(n), status=status) for n, status in statuses))
    assert collect_sorted_rows(failure_streaks(pings)) == [
        ("a", minute(3), minute(900), 3, minute(901)),
        ("a", minute(902), minute(904), 3, None),
    ]


@pytest.mark.parametrize("n_urls", [1, 50])
def test_failure_streak_sort_is_distributed_across_tasks(spark, n_urls):
    urls = [f"url-{n:02d}" for n in range(n_urls)]
    seconds = range(4000 // n_urls)
    pings = [
        ping(minute(n / 60), url, 200 if n % 4 == 3 else 503)
        for url in urls
        for n in seconds
    ]
    with scoped_settings(spark, {"spark.pinglake.sortRows": "200"}), recorded_tasks(
        spark
    ) as tasks:
        streaks = collect_sorted_rows(failure_streaks(pings_table(*pings)))
    assert streaks == [
        (url, minute(n / 60), minute((n + 2) / 60), 3, minute((n + 3) / 60))
        for url in urls
        for n in seconds[::4]
    ]
    assert max(task.shuffled_in for task in tasks) < len(pings) / 3
