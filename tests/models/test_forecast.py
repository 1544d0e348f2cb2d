from random import Random

import numpy as np
import pytest

from pinglake.models.forecast import forecast_latency
from pinglake.models.linear import fit_ridge
from pinglake.plans import learning
from tests.rows import (
    NAN,
    metrics_table,
    minute,
    collect_rows,
    collect_sorted_rows,
    table,
    window,
)


def test_holdout_forecast_outperforms_naive_baseline(spark, medium_fleet):
    forecast_df = learning.latency_forecast(spark, medium_fleet)
    actual, previous, predicted = np.array(
        collect_rows(forecast_df.drop("url", "start_time"))
    ).T
    assert len(actual) > 3000
    assert np.abs(predicted - actual).mean() <= 0.95 * np.abs(previous - actual).mean()


def test_forecast_does_not_leak_current_or_future_values():
    rng = Random(13)
    latencies = [rng.lognormvariate(5, 0.3) for _ in range(200)]

    def collect_forecasts(values):
        metrics_df = metrics_table(
            *(window(offset, latency=value) for offset, value in enumerate(values))
        )
        return dict(
            collect_rows(
                forecast_latency(metrics_df, minute(150)), "start_time", "predicted_ms"
            )
        )

    original = collect_forecasts(latencies)
    perturbed = collect_forecasts([*latencies[:150], *[4000.0] * 50])
    assert perturbed[minute(150)] == pytest.approx(original[minute(150)])
    assert perturbed[minute(199)] > 10 * original[minute(199)]


def test_falls_back_to_last_valid_value_without_training_data():
    valid_windows = (
        window(0, latency=-1.0),
        window(1, latency=0.0),
        window(9, latency=50.0),
    )
    metrics_df = metrics_table(
        *valid_windows, window(2, latency=NAN), window(3, errors=1), window(4, None)
    )
    assert collect_sorted_rows(forecast_latency(metrics_df, minute(0))) == [
        ("a", minute(1), 0.0, -1.0, pytest.approx(-1.0)),
        ("a", minute(9), 50.0, 0.0, 0.0),
    ]


def test_ridge_recovers_coefficients_with_zero_variance_feature():
    grid = [
        ([x, y, 0.0], 1 + 2 * x - 3 * y) for x in (-1.0, 0.0, 1.0) for y in (-2.0, 2.0)
    ]
    model = fit_ridge(table("features array<double>, label double", grid), width=3)
    assert (model.intercept, *model.weights) == pytest.approx((1, 2, -3, 0), abs=0.01)
