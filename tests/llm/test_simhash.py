import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from pinglake.llm import jobs
from pinglake.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    documents_table,
    sort_rows,
    edge_case_rows,
    generate_text,
    read_stored_rows,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    ("distance", "list_rows"), [(3, 1024), (3, 6), (0, 6), (6, 40)]
)
def test_fingerprint_edges_produce_same_components_as_brute_force(
    spark, distance, list_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits, max_flips):
        return value ^ sum(
            1 << bit for bit in rng.sample(range(n_bits), rng.randint(0, max_flips))
        )

    centres = [rng.getrandbits(64) for _ in range(120)]
    small_clusters = {
        flip_random_bits(centre, 64, 4) for centre in centres for _ in range(5)
    }
    dense_cluster = {flip_random_bits(centres[0], 24, 10) for _ in range(250)}
    fingerprints = [value - 2**63 for value in small_clusters | dense_cluster]

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = build_fingerprint_edges(fingerprints_df, distance, list_rows).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_pairs(fingerprints, distance)
    )


def test_edge_count_is_bounded_for_dense_fingerprint_cluster(spark):
    fingerprints = {(1 << a) | (1 << b) for a in range(60) for b in range(60)}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    assert (
        len(fingerprints) - 1
        <= build_fingerprint_edges(fingerprints_df, 3, 1024).count()
        < 10 * len(fingerprints)
    )


def test_job_matches_brute_force(spark, medium_fleet):
    rows = read_stored_rows(medium_fleet, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    similar_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    components = reference_connected_components(fingerprints, similar_pairs)
    assert len(set(components.values())) < len(fingerprints)
    assert sort_rows(jobs.simhash_groups(spark, medium_fleet).collect()) == sort_rows(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )


def test_edge_case_rows_are_fingerprinted_and_grouped_by_text(spark):
    rows = [
        *edge_case_rows(),
        (20, "WORD\x0b"),
        (21, "two words"),
        (None, "Two\r\nwords"),
        (22, "É é"),
    ]
    groups = near_duplicate_groups(documents_table(spark, rows)).collect()
    component_by_text = {"": 1, " \t\n": 1, "WORD\x0b": 4, "Two\r\nwords": 21}
    assert Counter(
        (g.doc_id, g.fingerprint % 2**64, g.component_id) for g in groups
    ) == Counter(
        (doc_id, reference_fingerprint(text), component_by_text.get(text, doc_id))
        for doc_id, text in rows
    )


def test_deduplication_keeps_one_row_per_group(spark, either_plan):
    original = generate_text(30, 4000)
    near_duplicates = [(100 + n, original + " more" * (n % 3)) for n in range(40)]
    input_df = documents_table(
        spark, [*edge_case_rows(), *near_duplicates, (4, generate_text(6, 30))]
    )
    deduplicated_df = drop_near_duplicates(input_df)
    dropped_rows = {(2, ""), (3, " \t\n"), (6, generate_text(6, 30))}
    assert deduplicated_df.columns == input_df.columns
    assert sort_rows(deduplicated_df["doc_id", "text"].collect()) == sort_rows(
        {*edge_case_rows(), near_duplicates[0], (4, generate_text(6, 30))}
        - dropped_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents_table(spark, [])).collect() == []
