"""Physical plan checks that catch performance regressions which would not affect job results."""

import re

import pytest

from pinglake.operators.wire import decode_pings
from pinglake.plans import explore, latency, reliability, reports
from pinglake.sources.tables import read_table
from tests.rows import get_physical_plan

EXPECTED_SHUFFLE_COUNTS = {
    explore.window_health: 0,
    explore.preview_pings: 0,
    explore.window_metrics: 1,
    reports.qos_report_per_url: 1,
    reports.daily_uptime_report: 2,
    reliability.status_history: 2,
    reliability.flapping_endpoints: 2,
    reliability.outage_episodes: 2,
    reliability.reliability_summary: 2,
    reliability.rolling_uptime_burn: 2,
}


@pytest.mark.parametrize("job", EXPECTED_SHUFFLE_COUNTS)
def test_job_has_single_scan_and_expected_shuffle_count(spark, small_fleet, job):
    nodes = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(job(spark, small_fleet)), re.MULTILINE
    )
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (
        1,
        EXPECTED_SHUFFLE_COUNTS[job],
    )


def test_time_range_filter_is_pushed_down(spark, small_fleet):
    (pushed_filters,) = re.findall(
        "PushedFilters.*", get_physical_plan(explore.filter_windows(spark, small_fleet))
    )
    assert (
        "GreaterThanOrEqual(start_time" in pushed_filters
        and "LessThan(start_time" in pushed_filters
    )


def test_scan_prunes_unused_columns(spark, small_fleet):
    plan = get_physical_plan(explore.overall_uptime(spark, small_fleet))
    assert "ReadSchema: struct<total_pings:bigint,error_count:bigint>" in plan


def test_partial_window_group_limit_runs_before_shuffle(spark, small_fleet):
    assert "row_number(), 60, Partial" in get_physical_plan(
        reports.chart_series_per_url(spark, small_fleet)
    )


def test_filter_on_decoded_columns_does_not_reparse_json(spark, small_fleet):
    pings = decode_pings(read_table(spark, small_fleet, "ping_messages"))
    assert get_physical_plan(pings.dropna()).count("from_json") == get_physical_plan(
        pings
    ).count("from_json")


def test_smoothed_latency_reuses_exchange(spark, small_fleet):
    smoothed_df = latency.smoothed_latency(spark, small_fleet)
    smoothed_df.collect()
    assert "ReusedExchange" in get_physical_plan(smoothed_df)
