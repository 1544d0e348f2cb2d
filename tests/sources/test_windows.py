import pyarrow.parquet as pq

from pinglake.plans import reliability
from pinglake.schemas import METRICS_SCHEMA
from pinglake.sources.tables import table_path
from pinglake.sources.windows import normalize_window_ends
from tests.rows import (
    arrow_table,
    sort_rows,
    metrics_table,
    minute,
    collect_sorted_rows,
)


def span(start, end, url="a"):
    return minute(start), minute(end), url, 0.0, 1, 1


def test_inconsistent_window_ends_are_normalized():
    valid_windows = [
        span(0, 1),
        span(3, 4, "b"),
        span(10, 15),
        span(10, 15, "b"),
        span(15, 20),
    ]
    # Synthetic windows with deliberately invalid end times.
    invalid_bounds = [(0, 2), (2, 4), (5, -300), (6, 6)]
    normalized_df = normalize_window_ends(
        metrics_table(*valid_windows, *(span(*bounds) for bounds in invalid_bounds))
    )
    assert collect_sorted_rows(normalized_df) == sort_rows(
        [*valid_windows, *(span(n, n + 1) for n, _ in invalid_bounds)]
    )


def test_mixed_window_durations_yield_single_outage_without_gaps(spark, tmp_path):
    windows = [span(-1, 0), *(span(n, n + 5) for n in range(0, 60, 5))]
    pq.write_table(
        arrow_table(METRICS_SCHEMA, windows), table_path(tmp_path, "metric_windows")
    )
    outages = reliability.outage_episodes(spark, str(tmp_path))
    assert collect_sorted_rows(outages) == [("a", minute(-1), minute(60), 61, "open")]
    assert collect_sorted_rows(reliability.monitoring_gaps(spark, str(tmp_path))) == []
