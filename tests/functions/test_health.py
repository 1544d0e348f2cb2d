from pinglake.functions.health import burn_rate, uptime_pct
from tests.rows import collect_column, table

COUNTS_SCHEMA = "total_pings bigint, error_count bigint"


def test_uptime_is_null_without_pings():
    counts = table(COUNTS_SCHEMA, [(60, 0), (60, 2), (1, 1), (0, 0)])
    assert collect_column(counts, uptime_pct()) == [100.0, 58 / 60 * 100, 0.0, None]


def test_burn_rate_is_one_when_error_rate_equals_error_budget():
    counts = table(COUNTS_SCHEMA, [(8, 0), (8, 2), (8, 8), (0, 0)])
    assert collect_column(counts, burn_rate("total_pings", "error_count", 0.25)) == [
        0,
        1,
        4,
        None,
    ]
