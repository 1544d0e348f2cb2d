"""Compare sketch estimates with exact values on inputs large enough to trigger compression."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import size

from pinglake.operators import sketches
from tests.rows import (
    INF,
    NAN,
    collect_column,
    metrics_table,
    minute,
    ping,
    pings_table,
    collect_rows,
    window,
)

_random = Random(11)
ANSWERED_PINGS = [
    ping(
        minute(_random.randrange(180)), url, 503, round(_random.lognormvariate(5, 1), 2)
    )
    for url, count in {"hot": 40_000, "calm": 300, "": 1}.items()
    for _ in range(count)
] + [
    ping(minute(0), "odd", latency=latency)
    for latency in (-80.0, -80.0, -3.0, 0.0, 1e-9)
]
UNANSWERED_PINGS = [
    ping(minute(0), "calm", status=0, latency=0.0),
    ping(minute(0), "calm", status=None),
    *(ping(minute(0), "calm", latency=latency) for latency in (None, NAN, INF)),
    ping(minute(0), None),
]


def sorted_latencies(url=None, hour_start=None) -> np.ndarray:
    return np.sort(
        [
            latency
            for timestamp, ping_url, _, latency, _ in ANSWERED_PINGS
            if url in (None, ping_url)
            and hour_start in (None, timestamp.replace(minute=0))
        ]
    )


@pytest.fixture
def several_merge_groups(monkeypatch):
    monkeypatch.setattr(sketches, "_MERGE_FAN_IN", 2)


@pytest.mark.usefixtures("several_merge_groups")
def test_approx_percentile_rank_error_is_within_half_a_percent():
    pings = pings_table(*ANSWERED_PINGS, *UNANSWERED_PINGS).repartition(5)
    rows = collect_rows(sketches.approx_latency_percentiles(pings))
    assert {url for url, *_ in rows} == {"hot", "calm", "", "odd", None}
    for url, count, *estimates in rows:
        exact = sorted_latencies(url)
        assert count == len(exact)
        assert estimates == sorted(estimates) and set(estimates) <= set(exact)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert (exact < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (exact <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_merged_summaries_give_percentiles_within_one_percent():
    summaries = sketches.latency_summaries(
        pings_table(*ANSWERED_PINGS, *UNANSWERED_PINGS, ping(None))
    )
    assert max(collect_column(summaries, size("bins"))) < 500

    merged = collect_rows(sketches.summary_percentiles(summaries))
    assert Counter(level for level, *_ in merged) == {"url": 4, "hour": 3}
    for _, url, hour_start, count, *estimates in merged:
        exact = sorted_latencies(url, hour_start)
        expected = [exact[math.ceil(quantile * count) - 1] for quantile in (0.5, 0.95)]
        assert count == len(exact)
        assert estimates == pytest.approx(expected, rel=0.0101)


def test_distinct_endpoints_are_estimated_per_hour_and_trailing_day():
    rng = Random(2)
    monitored = {}
    failing = defaultdict(set)
    for hour, count in {0: 6000, 1: 3000, 23: 40, 24: 1, 60: 5}.items():
        monitored[hour] = {"", *map(str, rng.sample(range(10_000), count))}
        failing[hour] = {
            url for url in monitored[hour] if hour < 60 and not url.endswith("7")
        }
    rows = [
        window(60 * hour + minute_offset, url, errors=int(url in failing[hour]))
        for hour, urls in monitored.items()
        for url in urls
        for minute_offset in range(2)
    ]
    result = sketches.approx_failing_endpoints(
        metrics_table(*rows, window(300, None, errors=1))
    )

    counts_by_hour = {
        hour_start: counts for hour_start, *counts in collect_rows(result)
    }
    assert set(counts_by_hour) == {minute(60 * hour) for hour in monitored}
    for hour, urls in monitored.items():
        failing_24h = set().union(*(failing[hour - lag] for lag in range(24)))
        window_count, *estimates = counts_by_hour[minute(60 * hour)]
        assert window_count == 2 * len(urls)
        assert estimates == pytest.approx(
            [len(urls), len(failing[hour]), len(failing_24h)], rel=0.05
        )


@pytest.mark.usefixtures("several_merge_groups")
def test_frequent_error_sources_finds_heavy_hitters_in_long_tailed_data():
    heavy_hitters = {("a url with spaces ", 503): 3000, ("", 0): 400, ("b", -1): 270}
    counts = {
        **heavy_hitters,
        ("b", 404): 120,
        **{(f"rare-{n}", 500): 1 for n in range(9000)},
    }
    errors = [ping(None, *source) for source in Counter(counts).elements()]
    ignored = [ping(None, "b", 200), ping(None, "b", None), ping(None, None, 500)] * 500
    pings = pings_table(*errors, *ignored).repartition(5)

    rows = collect_rows(sketches.frequent_error_sources(pings, min_share=0.02))
    estimates = {(url, code): count for url, code, count, _ in rows}
    assert estimates == pytest.approx(heavy_hitters, abs=0.02 * len(errors) / 9)
    assert {total for *_, total in rows} == {len(errors)}


def test_frequent_error_sources_is_empty_without_errors():
    assert (
        collect_rows(sketches.frequent_error_sources(pings_table(ping(minute(0)))))
        == []
    )
