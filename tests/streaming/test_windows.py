import pytest

from pinglake.streaming import sinks
from pinglake.streaming.windows import sliding_uptime, stream_window_metrics
from tests.rows import minute, ping, window


@pytest.mark.parametrize("on_cluster", [False, True])
def test_late_pings_are_counted_while_window_is_open(
    deliver, on_cluster, monkeypatch, tmp_path
):
    monkeypatch.setattr(sinks, "is_single_machine", lambda _: not on_cluster)
    assert deliver(stream_window_metrics, ping(minute(0.1)), ping(minute(1.9))) == []

    # The watermark has passed this ping's event time, but not yet the end of its window.
    late_ping = ping(minute(0.2), status=None)
    assert deliver(stream_window_metrics, late_ping, ping(minute(2))) == [
        window(0, pings=2)
    ]
    assert any(tmp_path.glob("checkpoint/state/**/*.changelog")) == on_cluster


def test_ping_is_counted_in_five_sliding_windows_across_batches(deliver):
    assert (
        len(deliver(sliding_uptime, ping(minute(0), status=503), ping(minute(3)))) == 2
    )
    windows = deliver(sliding_uptime, ping(minute(7), "b"))
    assert [(start, n_pings, uptime) for start, *_, n_pings, _, uptime in windows] == [
        (minute(-4), 1, 0.0),
        (minute(-3), 1, 0.0),
        (minute(-2), 1, 0.0),
        (minute(-1), 2, 50.0),
        (minute(0), 2, 50.0),
        (minute(1), 1, 100.0),
    ]
