from random import Random

import numpy as np
import pytest

from pinglake.models.risk import predict_outage_risk
from pinglake.plans import learning
from tests.rows import (
    NAN,
    metrics_table,
    minute,
    collect_rows,
    collect_sorted_rows,
    window,
)


def test_holdout_risk_scores_meet_minimum_auc(spark, medium_fleet):
    predictions = collect_rows(
        learning.outage_risk(spark, medium_fleet), "went_down", "risk"
    )
    positive_scores = np.array([risk for went_down, risk in predictions if went_down])
    negative_scores = np.array(
        [risk for went_down, risk in predictions if not went_down]
    )
    assert all(0 <= risk <= 1 for _, risk in predictions)
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.7


def test_risk_score_does_not_leak_future_values():
    rng = Random(14)
    past_windows = [
        window(offset, latency=rng.lognormvariate(5, 0.3), errors=int(offset % 20 == 5))
        for offset in range(201)
    ]

    def get_first_prediction(errors):
        future_windows = (
            window(offset, latency=900.0, errors=errors) for offset in range(201, 220)
        )
        predictions_df = predict_outage_risk(
            metrics_table(*past_windows, *future_windows), test_from=minute(200)
        )
        return collect_sorted_rows(predictions_df, "start_time", "went_down", "risk")[0]

    start_time, went_down, risk = get_first_prediction(errors=0)
    assert (start_time, went_down) == (minute(200), False)
    assert get_first_prediction(errors=1) == (minute(200), True, pytest.approx(risk))


def test_scores_only_error_free_minutes_with_data_in_next_five_minutes():
    latencies = {0: None, 1: NAN, 6: 1.0, 7: 1.0, 13: 1.0}
    error_free_windows = (
        window(offset, latency=latency) for offset, latency in latencies.items()
    )
    metrics_df = metrics_table(
        *error_free_windows, window(6, errors=1), window(2, None, errors=1)
    )
    assert collect_sorted_rows(
        predict_outage_risk(metrics_df, test_from=minute(0))
    ) == [
        ("a", minute(0), False, 0.5),
        ("a", minute(1), True, 0.5),
    ]
