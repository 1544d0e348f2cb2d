from datetime import date

from pinglake.operators.objectives import error_budget_report, backtest_paging_rules
from tests.rows import metrics_table, minute, collect_sorted_rows, window

APRIL, MAY = date(2024, 4, 1), date(2024, 5, 1)
# Minute offset of the start of May.
MAY_DAY = (24 * 24 + 12) * 60


def make_outage_windows(start_minute: int, minutes: int, url: str = "a") -> list[tuple]:
    return [window(start_minute + elapsed, url, errors=1) for elapsed in range(minutes)]


def test_error_budget_is_exhausted_at_first_minute_over_allowance():
    over_budget = [
        *make_outage_windows(0, 40),
        *make_outage_windows(0, 40),
        window(45),
        *make_outage_windows(58, 9),
        window(200),
    ]
    report = error_budget_report(
        metrics_table(
            *over_budget, *make_outage_windows(0, 43, "exact"), window(0, None)
        )
    )
    assert collect_sorted_rows(report) == [
        ("a", APRIL, 43, 51, 49, 49 / 43 * 100, minute(61)),
        ("exact", APRIL, 43, 43, 43, 100.0, None),
    ]


def test_outage_across_month_boundary_is_split_between_budgets():
    report = error_budget_report(metrics_table(*make_outage_windows(MAY_DAY - 10, 60)))
    assert collect_sorted_rows(
        report, "month", "allowed_minutes", "down_minutes", "exhausted_at"
    ) == [
        (APRIL, 43, 10, None),
        (MAY, 44, 50, minute(MAY_DAY + 44)),
    ]


def test_higher_paging_threshold_reduces_pages_and_coverage():
    metrics = metrics_table(
        *make_outage_windows(0, 1),
        *make_outage_windows(2, 3),
        *make_outage_windows(57, 6, "b"),
        *make_outage_windows(0, 9, None)
    )
    assert collect_sorted_rows(backtest_paging_rules(metrics, [1, 3, 3, 6, 7])) == [
        (1, 3, 2, 0, 100.0),
        (3, 2, 2, 1, 90.0),
        (6, 1, 1, 2, 60.0),
        (7, 0, 0, 3, 0.0),
    ]
