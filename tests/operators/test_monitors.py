from pinglake.operators import monitors
from pinglake.schemas import MONITOR_STARTS_SCHEMA
from tests.rows import (
    metrics_table,
    minute,
    probe,
    probes_table,
    collect_sorted_rows,
    table,
    window,
)


def make_probe(monitor_id, start, end, status=200):
    return monitor_id, "a", minute(start), minute(end), "response", status, "{}"


def test_probes_without_pings_lower_only_true_uptime():
    failure_outcomes = (
        "connection_error",
        "read_timeout",
        "read_timeout",
        "other_error",
    )
    failures = (probe(None, None, outcome) for outcome in failure_outcomes)
    probes = probes_table(*[probe()] * 3, probe("<html>", 502), *failures)
    assert collect_sorted_rows(monitors.true_availability(probes)) == [
        ("a", 8, 4, 1, 2, 1, 1, 75.0, 37.5)
    ]


def test_health_states_use_last_string_value_of_each_top_level_field():
    probes = probes_table(
        probe('{"db": "up", "db": "down", "lag": 3}', 503),
        probe('{"db": "down", "checks": {"cache": "up"}}'),
    )
    states = monitors.health_body_states(probes).drop("first_seen", "last_seen")
    assert collect_sorted_rows(states) == [("a", "db", "down", 2, 1)]


def test_probe_cadence_is_measured_per_monitor_run(either_plan):
    spans = [
        (-1, -1),
        (0, 0.25),
        (0, 0.5),
        (1, 1),
        (2, 2),
        (4.5, 5),
        (10, 12),
        (11, 13),
    ]
    starts = table(
        MONITOR_STARTS_SCHEMA, [(1, minute(0), "a", 30), (1, minute(10), "a", None)]
    )
    probes = probes_table(*(make_probe(1, *span) for span in spans))
    assert collect_sorted_rows(monitors.probe_cadence(probes, starts)) == [
        (1, minute(0), 30, 4, 80.0, 150.0, 1),
        (1, minute(10), 1, 2, -60.0, -60.0, 0),
        (1, None, None, 1, None, None, None),
    ]


def test_monitor_disagreement_requires_quorum():
    statuses = [(503, 200, 200), (200, 503, 503), (503, 503, 503), (503, 200)]
    probes = (
        make_probe(monitor_id, minute_index, minute_index, status)
        for minute_index, votes in enumerate(statuses)
        for monitor_id, status in enumerate(votes)
    )
    assert collect_sorted_rows(
        monitors.monitor_disagreement(probes_table(*probes))
    ) == [
        ("a", 0, 3, 2, 1, 1),
        ("a", 1, 3, 2, 0, 0),
        ("a", 2, 3, 2, 0, 0),
    ]


def test_monitored_endpoints_come_from_latest_start_per_monitor():
    starts = [
        (1, -9, "dropped"),
        (1, -5, "live"),
        (2, 0, "silent"),
        (3, 0, "new"),
        (3, 99, "next"),
    ]
    starts = table(
        MONITOR_STARTS_SCHEMA,
        [(monitor_id, minute(n), url, 1) for monitor_id, n, url in starts],
    )
    metrics = metrics_table(window(10, "other"), window(5, "live"), window(4, "silent"))
    assert collect_sorted_rows(monitors.silent_endpoints(starts, metrics)) == [
        ("live", 1, minute(6), 5, "live"),
        ("new", 1, None, None, "never_seen"),
        ("silent", 1, minute(5), 6, "silent"),
    ]
