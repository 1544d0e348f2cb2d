from functools import partial

import pytest

from pinglake.streaming.burn_alerts import burn_rate_alerts
from tests.rows import minute, ping, pings_table

# Alert when the error rate exceeds 25% in both the 1-minute and 4-minute windows.
compute_alerts = partial(
    burn_rate_alerts, error_budget=0.25, max_rate=1, short_minutes=1, long_minutes=4
)


def make_ping_history(url: str, *statuses: int) -> list[tuple]:
    return [ping(minute(i), url, status) for i, status in enumerate(statuses)]


def test_alert_fires_once_and_resolves_in_later_batch(deliver):
    transient_failure = make_ping_history("blip", 200, 200, 200, 503, 200, 200)
    sustained_failure = make_ping_history("failing", 200, 200, 200, 503, 0, 503, 503)
    firing_alert = ("failing", minute(5), "firing", 4.0, 2.0)
    assert deliver(compute_alerts, *transient_failure, *sustained_failure) == [
        firing_alert
    ]

    alerts_after_recovery = deliver(
        compute_alerts, ping(minute(7), "failing"), ping(minute(9), "blip")
    )
    assert alerts_after_recovery == [
        firing_alert,
        ("failing", minute(8), "resolved", 0.0, 3.0),
    ]


def test_missing_data_does_not_resolve_alert(deliver):
    assert deliver(
        compute_alerts,
        *make_ping_history("a", 0),
        *make_ping_history(None, 0),
        ping(minute(30), "b")
    ) == [
        ("a", minute(1), "firing", 4.0, 4.0),
        ("a", minute(2), "no_data", None, 4.0),
    ]


def test_long_window_must_be_multiple_of_short_window():
    with pytest.raises(ValueError, match="no multiple"):
        burn_rate_alerts(pings_table(), short_minutes=7)
