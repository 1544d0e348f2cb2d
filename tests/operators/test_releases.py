from datetime import timedelta

from pinglake.operators.releases import release_impact
from tests.rows import minute, probes_table, collect_sorted_rows


def make_release_probe(
    end_minute, version=None, latency_ms=100, status=200, outcome="response"
):
    body = "{}" if version is None else f'{{"version": "{version}"}}'
    start = minute(end_minute) - timedelta(milliseconds=latency_ms)
    return 1, "a", start, minute(end_minute), outcome, status, body


def test_release_impact_forward_fills_versions_and_compares_with_previous(either_plan):
    probes = probes_table(
        make_release_probe(0, status=503),
        make_release_probe(1, "9"),
        make_release_probe(2, latency_ms=400),
        # Two versions share a timestamp; the lexicographically greater one is forward-filled.
        make_release_probe(3, "10", latency_ms=0),
        make_release_probe(3, "2", latency_ms=50, status=503),
        make_release_probe(3, outcome="connection_error"),
        make_release_probe(4, outcome="read_timeout"),
        make_release_probe(5, "9"),
        make_release_probe(6, "10", latency_ms=0),
        make_release_probe(7, "11"),
    )
    assert collect_sorted_rows(release_impact(probes).drop("url")) == [
        ("10", minute(3), 2, 0, 100.0, 0.0, "9", 0.0, 0.0),
        ("11", minute(7), 1, 0, 100.0, 100.0, "10", None, 0.0),
        ("2", minute(3), 2, 2, 0.0, 50.0, "9", 0.25, -100.0),
        ("9", minute(1), 3, 0, 100.0, 200.0, None, None, None),
    ]
