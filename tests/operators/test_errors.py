from pinglake.operators.errors import db_status_impact, status_code_breakdown
from tests.rows import minute, ping, pings_table, collect_sorted_rows


def test_status_categories_are_disjoint_and_top_error_ties_use_lowest_code():
    codes = [200, 200, 200, 204, 301, 404, 404, 503, 503, 0, None, 999]
    (row,) = status_code_breakdown(
        pings_table(*(ping(None, status=c) for c in codes))
    ).collect()
    assert row.asDict() == {
        "url": "a",
        "total_pings": 12,
        "ok": 3,
        "other_2xx": 1,
        "client_errors": 2,
        "server_errors": 2,
        "no_connection": 1,
        "no_status": 1,
        "other_codes": 2,
        "top_error_code": 404,
    }


def test_db_status_normalization_only_lowercases_ascii_and_trims_spaces():
    pings_df = pings_table(
        ping(minute(0), "a", 200, 10.0, " Connected "),
        ping(minute(0), "b", 503, 30.0, "connected"),
        ping(minute(0), None, 503, None, "CAÍDA"),
        *[ping(minute(0), "a", 0, 0.0, None)] * 2,
    )
    assert collect_sorted_rows(db_status_impact(pings_df)) == [
        ("caÍda", 1, 1, None, 0, 0.25),
        ("connected", 2, 1, 20.0, 2, 0.25),
        (None, 2, 2, 0.0, 1, 0.5),
    ]
