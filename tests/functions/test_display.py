from random import Random

import numpy as np

from pinglake.functions.display import (
    delta_label,
    format_metric,
    latency_label,
    round_metric,
)
from tests.rows import INF, NAN, collect_column, collect_rows, table

_random = Random(1)
# With three decimal places, many values fall on or very close to a rounding tie.
NUMBERS = [0.125, 1.005, 2.675, -0.04, 12_345_678.5]
NUMBERS += [_random.randrange(-5000, 5_000_000) / 1000 for _ in range(2000)]


def numbers_table(values):
    return table("number double", ((value,) for value in values))


def test_round_metric_matches_numpy():
    rounded = collect_rows(
        numbers_table(NUMBERS), round_metric("number"), round_metric("number", 1)
    )
    assert rounded == list(zip(np.round(NUMBERS, 2), np.round(NUMBERS, 1), strict=True))


def test_format_metric_matches_python_formatting():
    formatted_cols = (format_metric("number", digits, " ms") for digits in range(3))
    assert collect_rows(numbers_table(NUMBERS), *formatted_cols) == [
        tuple(f"{number:.{digits}f} ms" for digits in range(3)) for number in NUMBERS
    ]


def test_format_metric_returns_null_for_non_finite_values():
    assert (
        collect_column(
            numbers_table([None, NAN, INF, -INF]), format_metric("number", 2)
        )
        == [None] * 4
    )


def test_latency_label_shows_timeout_only_when_down_with_zero_latency():
    cases = [
        (0.0, "DOWN", "N/A (Timeout)"),
        (0.0, "OK", "0.0 ms"),
        (0.001, "DOWN", "0.0 ms"),
        (150.5, "DOWN", "150.5 ms"),
        (150.254, "OK", "150.25 ms"),
        (2e7, "SLOW", "20000000.0 ms"),
        (NAN, "DOWN", None),
        (None, "OK", None),
    ]
    df = table("avg_latency double, status string, expected string", cases)
    assert collect_column(df, latency_label()) == [label for *_, label in cases]


def test_delta_label_keeps_minus_sign_when_rounded_to_zero():
    labels = collect_column(
        numbers_table([0.0, -0.01, -12.5, None]), delta_label("number")
    )
    assert labels == ["OK", "-0.0%", "-12.5%", "OK"]
