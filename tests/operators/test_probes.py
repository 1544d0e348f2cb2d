from datetime import timedelta

from pinglake.operators.probes import (
    failure_pings,
    probes_to_pings,
    response_pings,
    filter_usable_probes,
)
from tests.rows import collect_column, minute, probe, probes_table, collect_rows

FINISHED_AT = minute(0) + timedelta(microseconds=150_234)
ANSWERED_PROBE = probe('{"database": "error"}', status=503)
CONNECTION_ERROR_PROBE = probe(None, None, "connection_error")
# Synthetic response bodies, most of them intentionally malformed.
INVALID_PROBES = [
    *(
        probe(body)
        for body in ["<html>", "[1]", "null", '"up"', '{"a": ', "{} {}", "{'a': 1}", ""]
    ),
    probe(None),
    probe(None, None, "read_timeout"),
    probe("{}", None, "other_error"),
    probe("{}", 200, "Response"),
]


def test_responses_and_failed_connections_become_pings():
    probes = probes_table(ANSWERED_PROBE, CONNECTION_ERROR_PROBE, *INVALID_PROBES)
    response = (FINISHED_AT, "a", 503, 150.23, "error")
    failure = (FINISHED_AT, "a", 0, 0, "disconnected")
    assert collect_rows(filter_usable_probes(probes)) == [
        ANSWERED_PROBE,
        CONNECTION_ERROR_PROBE,
    ]
    assert collect_rows(probes_to_pings(probes)) == [response, failure]
    assert collect_rows(response_pings(probes)) == [response]
    assert collect_rows(failure_pings(probes)) == [failure]


def test_db_status_uses_last_top_level_field_with_exact_name():
    expected = {
        '{"database": "connected"}': "connected",
        '\n{"d\\u0061tabase": " caf\\u00e9"}\n': " café",
        '{"database": "first", "database": "last"}': "last",
        '{"database": "first", "database": null}': None,
        '{"database": null}': None,
        '{"database": "null"}': "null",
        '{"database": ""}': "",
        '{"database": true}': "true",
        '{"database": {"lag": [1, 2]}}': '{"lag":[1,2]}',
        '{"Database": "up", "checks": {"database": "up"}}': "unknown",
        "{}": "unknown",
    }
    pings = probes_to_pings(probes_table(*map(probe, expected)))
    assert collect_column(pings, "db_status") == list(expected.values())
