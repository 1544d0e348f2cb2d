import pytest

from pinglake.operators import latency
from tests.rows import (
    NAN,
    metrics_table,
    minute,
    ping,
    pings_table,
    collect_sorted_rows,
    window,
)

pytestmark = pytest.mark.usefixtures("either_plan")

UNANSWERED_PINGS = ping(minute(0), status=0, latency=0.0), ping(minute(0), latency=NAN)


def pings_with_latencies(*latencies):
    return pings_table(
        *UNANSWERED_PINGS, *(ping(minute(0), latency=float(ms)) for ms in latencies)
    )


def test_percentiles_interpolate_and_exclude_unanswered_pings():
    ((_, _, *stats),) = collect_sorted_rows(
        latency.latency_percentiles(pings_with_latencies(*range(0, 501, 50)))
    )
    assert stats == pytest.approx([11, 250, 250, 475, 495, 500, 4])


def test_outliers_exceed_median_by_more_than_ten_mads():
    pings_df = pings_with_latencies(1, 98, 99, 100, 100, 100, 102, 120, 121)
    assert collect_sorted_rows(latency.latency_outliers(pings_df)) == [
        ("a", minute(0), 121, 100, 2, 10.5)
    ]


def test_breaches_exceed_four_times_lower_median_of_error_free_windows():
    error_free_windows = (
        window(n, latency=ms) for n, ms in enumerate([0.0, 10.0, 20.0, 30.0, 40.0])
    )
    baselines_df = latency.latency_baselines(
        metrics_table(*error_free_windows, window(9, latency=99.0, errors=1))
    )
    breaches_df = latency.baseline_breaches(pings_with_latencies(80, 90), baselines_df)
    assert collect_sorted_rows(breaches_df) == [("a", minute(0), 90.0, 20.0, 4.5)]
