from random import Random

import pytest

from pinglake.operators import shared_outages
from pinglake.operators.shared_outages import shared_outage_groups
from tests.rows import metrics_table, collect_sorted_rows, window


@pytest.mark.parametrize(
    ("wide_above", "weeded", "task_rows"),
    [
        (20, False, 1000),
        (1000, False, 1000),
        (20, True, 1000),
        (1000, True, 3),
        (1, False, 50),
    ],
)
def test_groups_match_brute_force_pairwise_comparison(
    wide_above, weeded, task_rows, monkeypatch
):
    monkeypatch.setattr(shared_outages, "_has_many_coincidences", lambda _: weeded)
    monkeypatch.setattr(shared_outages, "task_rows", lambda _: task_rows)
    monkeypatch.setattr(shared_outages, "_SEGMENT_NODES", 128)
    rng = Random(5)
    # Outages 0 to 2 each affect a large part of the fleet; the rest affect only a few endpoints.
    outages = {
        f"url-{n:03}": {*rng.sample(range(3), n % 3), *rng.sample(range(3, 60), 2)}
        for n in range(150)
    }
    groups = shared_outage_groups(_outage_metrics_table(outages), wide_above=wide_above)
    assert collect_sorted_rows(groups) == _reference_outage_pairs(outages)


def test_materialized_rows_scale_linearly_with_fleet_size(monkeypatch):
    row_counts = []

    def track_row_counts(store_fn):
        return (
            lambda df: row_counts.append((stored_df := store_fn(df)).count())
            or stored_df
        )

    for name in ("stage", "materialize"):
        monkeypatch.setattr(
            shared_outages, name, track_row_counts(getattr(shared_outages, name))
        )

    def count_materialized_rows(n_urls):
        row_counts.clear()
        outages = {
            f"url-{n}": set(Random(n).sample(range(40), 10)) for n in range(n_urls)
        }
        shared_outage_groups(_outage_metrics_table(outages), wide_above=100)
        return sum(row_counts)

    assert count_materialized_rows(2000) < 2.1 * count_materialized_rows(1000)


def _outage_metrics_table(outages: dict[str, set[int]]):
    return metrics_table(
        *(
            window(7 * outage_id + elapsed, url, errors=1)
            for url, outage_ids in outages.items()
            for outage_id in outage_ids
            for elapsed in range(3)
        )
    )


def _reference_outage_pairs(outages: dict[str, set[int]]) -> list[tuple]:
    neighbors = {
        url: {
            other
            for other in outages
            if other != url and len(outage_ids & outages[other]) >= 2
        }
        for url, outage_ids in outages.items()
    }
    rows = []
    for url in outages:
        component = {url}
        while (
            frontier := set().union(*(neighbors[node] for node in component))
            - component
        ):
            component |= frontier
        rows.append((url, min(component), len(component), len(neighbors[url])))
    return rows
