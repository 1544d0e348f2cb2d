import math
from random import Random

import pytest

from pinglake.models.anomalies import (
    build_baseline_profiles,
    score_windows,
    compute_anomaly_scores,
)
from tests.rows import NAN, collect_column, metrics_table, collect_rows, window

MINUTES_PER_DAY = 24 * 60
# Minute of day when the peak hour starts. Latency is ten times higher during that hour.
PEAK_START_MINUTE = 600


def generate_baseline_day(rng: Random, day: int) -> list[tuple]:
    return [
        window(
            day * MINUTES_PER_DAY + start + offset,
            latency=base_latency * rng.uniform(0.9, 1.1),
        )
        for start, base_latency in ((0, 100), (PEAK_START_MINUTE, 1000))
        for offset in range(60)
    ]


def test_injected_anomalies_score_highest_on_holdout_day():
    rng = Random(15)
    holdout_start = 30 * MINUTES_PER_DAY
    history_df = metrics_table(
        *(row for day in range(30) for row in generate_baseline_day(rng, day))
    )
    anomalies = {
        "latency": window(holdout_start, latency=1000.0),
        "traffic": window(holdout_start, pings=3),
        "errors": window(holdout_start + PEAK_START_MINUTE, latency=500.0, errors=30),
    }
    holdout_df = metrics_table(*anomalies.values(), *generate_baseline_day(rng, 30))

    scored_df = score_windows(holdout_df, build_baseline_profiles(history_df)).orderBy(
        "score", ascending=False
    )
    ranked_rows = collect_rows(scored_df.drop("latency_z", "traffic_z", "errors_z"))
    assert {cause: tuple(row) for *row, _, cause in ranked_rows[:3]} == anomalies
    assert ranked_rows[2][-2] > 3 > ranked_rows[3][-2]


@pytest.mark.parametrize("minutes", [50, 12 * 60])
def test_detects_outage_included_in_baseline_history(minutes):
    def latency_at(offset: int) -> float:
        return (
            1000.0
            if PEAK_START_MINUTE <= offset % MINUTES_PER_DAY < PEAK_START_MINUTE + 60
            else 100.0
        )

    outage = range(MINUTES_PER_DAY, MINUTES_PER_DAY + minutes)
    history = (
        window(n, latency=latency_at(n), errors=60 * (n in outage))
        for n in range(3 * MINUTES_PER_DAY)
    )
    scored_rows = collect_rows(
        compute_anomaly_scores(metrics_table(*history), "UTC"), "error_count", "score"
    )
    assert min(score for errors, score in scored_rows if errors) > 10
    assert max(score for errors, score in scored_rows if not errors) < 1


def test_scores_are_finite_for_edge_case_windows():
    edge_cases = [
        window(0, None),
        window(0, "b", None),
        window(0, "c", NAN),
        window(0, "d", -5.0, 0),
    ]
    scores = collect_column(
        compute_anomaly_scores(metrics_table(*edge_cases, *edge_cases)), "score"
    )
    assert len(scores) == 2 * len(edge_cases) and all(map(math.isfinite, scores))
