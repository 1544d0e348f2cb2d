from datetime import date

from pinglake.operators.planned_work import uptime_outside_maintenance
from pinglake.schemas import MAINTENANCE_PERIODS_SCHEMA
from tests.rows import metrics_table, minute, collect_sorted_rows, table, window

SHOP = "https://Shop.example:8443/health"
API = "https://shop.example/api"


def test_excludes_windows_overlapping_url_or_host_maintenance(either_plan):
    periods = [
        (1, SHOP, None, minute(0.99), minute(2)),
        (2, None, "SHOP.example", minute(4), minute(4.01)),
        (3, SHOP, None, minute(3.5), minute(3.5)),
        (4, SHOP, None, minute(3.9), minute(2.1)),
        (5, API, None, minute(100), None),
        (6, "shop.example", SHOP, minute(0), None),
    ]
    windows = [window(n, SHOP, errors=15 * n) for n in range(5)]
    windows += [
        window(4, API),
        window(5, API, errors=30),
        window(3 * 1440, API),
        window(4, None),
    ]
    result = uptime_outside_maintenance(
        metrics_table(*windows), table(MAINTENANCE_PERIODS_SCHEMA, periods)
    )
    assert collect_sorted_rows(result) == [
        (SHOP, date(2024, 4, 6), 5, 3, 50.0, 37.5),
        (API, date(2024, 4, 6), 2, 1, 75.0, 50.0),
        (API, date(2024, 4, 9), 1, 1, 100.0, None),
    ]
