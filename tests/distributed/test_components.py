from itertools import pairwise
from random import Random

from pinglake.distributed.components import connected_components
from tests.rows import collect_sorted_rows, table


def test_labels_long_chains_stars_and_cycles_with_min_node_id():
    chain_nodes = Random(6).sample(range(100), 100)
    star_edges = [(299, node) for node in range(200, 299)]
    cycle_edges = [(300, 301), (301, 302), (302, 300), (301, 300), (302, 302)]
    edges = table(
        "node bigint, other bigint",
        [*pairwise(chain_nodes), *star_edges, *cycle_edges, (400, 400)],
    )

    non_root_nodes = [*range(1, 100), *range(201, 300), 301, 302]
    expected = [(node, node - node % 100) for node in non_root_nodes]
    assert collect_sorted_rows(connected_components(edges)) == expected
