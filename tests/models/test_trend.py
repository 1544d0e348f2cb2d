from random import Random

import numpy as np
import pytest

from pinglake.models.trend import robust_latency_trend
from tests.rows import NAN, metrics_table, collect_rows, window

MINUTES_PER_DAY = 24 * 60

_random = Random(12)
POINTS = {
    "spiky drift": [
        (
            offset,
            100 + offset / 30 + _random.gauss(0, 3) + _random.choice([0] * 9 + [4000]),
        )
        for offset in range(0, 3000, 5)
    ],
    "wide noise with repeats": [
        (i // 3, _random.lognormvariate(6, 1)) for i in range(600)
    ],
    "two far levels": [
        (offset, _random.choice([50, 2000]) + _random.random()) for offset in range(200)
    ],
    "one remote window": [
        (offset, _random.gauss(90, 30)) for offset in [*range(40), -100_000]
    ],
    "exact line": [(offset, 10.0 + 2 * offset) for offset in range(30)],
    "constant": [(offset, 80.5) for offset in range(40)],
}


@pytest.mark.usefixtures("either_plan")
def test_fits_are_within_tolerance_of_minimum_huber_loss():
    rows = [
        window(offset, url, latency)
        for url, points in POINTS.items()
        for offset, latency in points
    ]
    rows += [window(i // 2, "too few minutes") for i in range(58)]
    rows += [window(900, "constant", 0.0, errors=1), window(901, "constant", NAN)]
    fits = {
        url: fit
        for url, *fit in collect_rows(robust_latency_trend(metrics_table(*rows)))
    }

    assert set(fits) == set(POINTS)
    for url, (window_count, intercept, slope, mean_loss) in fits.items():
        minutes, latencies = np.array(POINTS[url]).T
        days = (minutes - minutes.max()) / MINUTES_PER_DAY
        assert window_count == len(days)
        assert mean_loss == pytest.approx(
            _huber_loss(latencies - intercept - slope * days), abs=1e-9
        )
        assert mean_loss <= 1.001 * _min_huber_loss(days, latencies) + 1e-9
    assert fits["spiky drift"][2] == pytest.approx(MINUTES_PER_DAY / 30, rel=0.05)


def _huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 20, abs_residuals**2 / 2, 20 * (abs_residuals - 10)
    ).mean()


def _min_huber_loss(days: np.ndarray, latencies: np.ndarray) -> float:
    """Find the minimum Huber loss by nested ternary search, which is valid because the loss is convex."""

    def minimize(objective, low=-1e5, high=1e5):
        for _ in range(60):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    return minimize(
        lambda slope: minimize(
            lambda intercept: _huber_loss(latencies - intercept - slope * days)
        )
    )


@pytest.mark.usefixtures("either_plan")
def test_raises_when_fit_does_not_converge(monkeypatch):
    monkeypatch.setattr("pinglake.models.trend._IDLE_PASSES", 2)
    rows = (
        window(offset, latency=latency) for offset, latency in POINTS["spiky drift"]
    )
    with pytest.raises(Exception, match="stopped improving"):
        robust_latency_trend(metrics_table(*rows), tolerance=-1).collect()
