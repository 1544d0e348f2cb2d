from collections import defaultdict
from fractions import Fraction
from random import Random
from statistics import fmean, pvariance

import pytest

from pinglake.models.change_points import detect_latency_change_points
from tests.rows import NAN, metrics_table, minute, collect_sorted_rows, window

_random = Random(8)


def generate_step_series(*levels: tuple[float, int], noise: float = 0) -> list[float]:
    return [
        level + _random.gauss(0, noise) for level, count in levels for _ in range(count)
    ]


SERIES = {
    "staircase": generate_step_series(
        (100, 60), (300, 45), (120, 80), (400, 31), (200, 70), noise=15
    ),
    "saves exactly a tenth": generate_step_series((100, 40), (200, 10), (100, 40)),
    "two equally good cuts": generate_step_series((100, 40), (200, 15), (100, 40)),
    "shift too near the end": generate_step_series((100, 80), (900, 10), noise=1),
    "just long enough": generate_step_series((1, 30), (2, 30)),
    "too short": generate_step_series((1, 30), (200, 29)),
    "saves too little": generate_step_series((1, 40), (1.2, 40)),
    "noise only": generate_step_series((100, 300), noise=20),
    "constant": generate_step_series((5, 100)),
    "": [7.0],
}


@pytest.mark.usefixtures("either_plan")
def test_segments_match_brute_force_binary_segmentation():
    # Each value is the mean of two rows. The minutes in between contain only NaN or error windows.
    rows = [window(0, None)]
    for url, series in SERIES.items():
        for index, value in enumerate(series):
            rows += [window(2 * index, url, value + offset) for offset in (-1, 1)]
            rows += [
                window(2 * index + 1, url, NAN),
                window(2 * index + 1, url, 9e9, errors=1),
            ]

    segments_by_url = defaultdict(list)
    for url, *segment in collect_sorted_rows(
        detect_latency_change_points(metrics_table(*rows))
    ):
        segments_by_url[url].append(tuple(segment))
    assert segments_by_url == {
        url: _reference_segments(series) for url, series in SERIES.items()
    }


def _reference_segments(series: list[float]) -> list[tuple]:
    exact_values = list(map(Fraction, series))

    def cost(start: int, end: int) -> Fraction:
        return pvariance(exact_values[start:end]) * (end - start)

    def split(start: int, end: int) -> list[tuple]:
        costs = {
            index: cost(start, index) + cost(index, end)
            for index in range(start + 30, end - 29)
        }
        best_split = min(costs, key=costs.get, default=None)
        if costs and cost(start, end) - costs[best_split] > max(
            cost(0, len(series)) / 10, 1
        ):
            return split(start, best_split) + split(best_split, end)
        mean = pytest.approx(fmean(series[start:end]))
        return [(minute(2 * start), minute(2 * end - 2), end - start, mean)]

    return split(0, len(series))
