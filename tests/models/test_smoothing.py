from itertools import accumulate
from random import Random

import pytest

from pinglake.models.smoothing import smoothed_latency
from tests.rows import collect_column, metrics_table, window


@pytest.mark.parametrize("alpha", [0.0001, 0.1, 0.99])
def test_matches_ewma_recurrence_across_days_and_gaps(alpha):
    rng = Random(10)
    latencies = {
        offset: rng.lognormvariate(5, 1)
        for offset in [*range(4000), 9000, 50_000, 50_001]
    }
    metrics_df = metrics_table(
        *(window(offset, latency=latency) for offset, latency in latencies.items())
    )

    expected = accumulate(
        latencies.values(), lambda acc, x: alpha * x + (1 - alpha) * acc
    )
    smoothed_df = smoothed_latency(metrics_df, alpha).orderBy("start_time")
    assert collect_column(smoothed_df, "smoothed_ms") == pytest.approx(
        list(expected), rel=1e-10
    )


def test_constant_latency_is_preserved_exactly():
    metrics_df = metrics_table(*(window(offset, latency=0.1) for offset in range(2000)))
    assert set(collect_column(smoothed_latency(metrics_df), "smoothed_ms")) == {0.1}


def test_rejects_out_of_range_alpha():
    with pytest.raises(ValueError, match="alpha"):
        smoothed_latency(metrics_table(), alpha=1)


@pytest.mark.parametrize("spike", [1.7e12, 1e18, 1e300])
def test_spike_at_day_boundary_decays_per_ewma_recurrence(spike):
    latencies = {
        offset: spike if offset == 720 else 100 + offset % 7
        for offset in range(700, 2200)
    }
    metrics_df = metrics_table(
        *(window(offset, latency=float(ms)) for offset, ms in latencies.items())
    )
    expected = accumulate(latencies.values(), lambda acc, x: 0.1 * x + 0.9 * acc)
    smoothed_df = smoothed_latency(metrics_df).orderBy("start_time")
    assert collect_column(smoothed_df, "smoothed_ms") == pytest.approx(
        list(expected), rel=1e-11
    )
