import pytest

from pinglake.plans import dashboards
from tests.lake_folder import write_file
from tests.rows import minute, collect_rows, collect_sorted_rows, window


@pytest.fixture
def lake(tmp_path):
    write_file(tmp_path, "older.parquet", 5, *map(window, range(70)))
    write_file(
        tmp_path, "newer.parquet", 3, window(70, latency=2.675, pings=3000, errors=1)
    )
    return tmp_path


def test_terminal_report_sets_status_only_for_latest_window(spark, lake):
    write_file(lake, "too-old-to-be-read.parquet", 9, kept=0.5)
    report = collect_rows(dashboards.terminal_health_report(spark, str(lake), files=2))
    assert len(report) == 10
    assert report[0] == (1, 10, minute(62), "a", 100.0, 60, 0, 100.0, None, None)
    assert report[-1] == (
        10,
        10,
        minute(71),
        "a",
        2.68,
        3000,
        1,
        99.97,
        "DOWN",
        "2.68 ms",
    )


@pytest.mark.parametrize("kept", [0, 0.5])
def test_corrupt_file_skips_terminal_refresh_but_not_web_refresh(spark, lake, kept):
    write_file(lake, "being-written.parquet", 0, window(71), kept=kept)
    assert collect_rows(dashboards.terminal_health_report(spark, str(lake))) == []
    assert collect_rows(dashboards.web_dashboard_kpis(spark, str(lake))) == [
        ("a", "13:11:00", "2.67 ms", 1, "100.0 %", "-0.0%")
    ]


def test_charts_show_sixty_windows_and_table_shows_latest_ten(spark, lake):
    series = dashboards.web_dashboard_series(spark, str(lake))
    assert collect_rows(series, "position", "start_time", "table_position") == [
        (position, minute(10 + position), 61 - position if position > 50 else None)
        for position in range(1, 61)
    ]


def test_dashboards_are_empty_when_lake_is_missing(spark, tmp_path):
    missing_path = f"{tmp_path}/missing"
    assert collect_rows(dashboards.terminal_health_report(spark, missing_path)) == []
    assert collect_rows(dashboards.web_dashboard_kpis(spark, missing_path)) == []
    assert collect_rows(dashboards.web_dashboard_series(spark, missing_path)) == []
    assert collect_rows(dashboards.dashboard_refresh_history(spark, missing_path)) == []


def test_failed_refresh_keeps_terminal_display_but_clears_web_display(spark, tmp_path):
    lake = tmp_path / "a lake, 100% +1"
    write_file(
        lake,
        "event_date=2024-04-06/rows.parquet",
        3,
        window(-5, "b"),
        window(-5, errors=1),
    )
    write_file(lake, "event_date=2024-04-06/torn.parquet", 2, window(-3), kept=0.5)
    write_file(lake, "event_date=2024-04-07/rows.parquet", 1)
    write_file(lake, "event_date=2024-04-07/torn.parquet", 0)
    history = dashboards.dashboard_refresh_history(spark, str(lake), 5, 2, 120, 2)
    display = "a", minute(-4), "DOWN"
    assert collect_sorted_rows(history) == [
        ("terminal", minute(-3), "shown", *display, 60),
        ("terminal", minute(-2), "unreadable", *display, 120),
        ("terminal", minute(-1), "unreadable", *display, 180),
        ("terminal", minute(0), "empty", *display, 240),
        ("web", minute(-2), "shown", *display, 120),
        ("web", minute(0), "empty", None, None, None, None),
    ]
