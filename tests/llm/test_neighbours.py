import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from pinglake.llm import jobs
from pinglake.llm.neighbours import build_index, compute_recall, search
from tests.llm.corpus import read_stored_rows, table


def vectors_table(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def validate_and_compute_recall(results, points, query_ids):
    """Assert that scores are exact and ranks are ordered, then return recall@10."""
    hits, results = 0, sorted(results)
    assert [row[:2] for row in results] == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    for i, query_id in enumerate(query_ids):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = [(row.score, row.vec_id) for row in results[10 * i : 10 * i + 10]]
        ids = [vec_id for _, vec_id in neighbours]
        assert neighbours == sorted(set(neighbours))
        assert np.allclose(
            [score for score, _ in neighbours], distances[ids], rtol=1e-12, atol=0
        )
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


def test_job_recall_is_at_least_90_percent(spark, medium_fleet):
    rows = sorted(read_stored_rows(medium_fleet, "embeddings", "vec_id", "embedding"))
    points = np.array([embedding for _, embedding in rows])
    results = jobs.nearest_neighbours(spark, medium_fleet).collect()
    assert (
        validate_and_compute_recall(results, points, range(0, len(points), 100)) >= 0.9
    )


def test_recall_across_segments_and_query_blocks_with_duplicate_vectors(
    spark, cluster_plans
):
    points = np.random.default_rng(0).normal(size=(4400, 24)).astype(np.float32)
    points[::3] = points[0]
    vectors_df = vectors_table(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, segment_rows=1500)
    queries_df = vectors_df.filter("vec_id % 4 = 0")
    assert index.segments.count() == 3
    results = search(index, queries_df, rerank=16).collect()
    recall = validate_and_compute_recall(
        results, points.astype(np.float64), range(0, 4400, 4)
    )
    assert 0.9 <= recall < 1
    assert compute_recall(index, queries_df, rerank=16) == pytest.approx(recall)


def test_recall_inside_and_outside_near_duplicate_cluster(spark):
    points = np.random.default_rng(1).normal(size=(3000, 32)).astype(np.float32)
    points[::3] = points[1] + points[::3] / 1000
    vectors_df = vectors_table(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, n_pivots=64, depth=32)
    assert np.sum(np.linalg.norm(index.pivots - points[1], axis=1) < 1) <= 1
    for first_id in (0, 2):
        results = search(
            index, vectors_df.filter(f"vec_id % 30 = {first_id}")
        ).collect()
        assert (
            validate_and_compute_recall(
                results, points.astype(np.float64), range(first_id, 3000, 30)
            )
            >= 0.9
        )


def test_search_prunes_segments_of_other_clusters(spark):
    rng = np.random.default_rng(2)
    centres = 20 * rng.normal(size=(20, 16))
    points = (centres[np.arange(4000) % 20] + rng.normal(size=(4000, 16))).astype(
        np.float32
    )
    vectors_df = vectors_table(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, segment_rows=100)
    ids_by_segment = {
        row.segment: np.frombuffer(row.vec_ids, "i8")
        for row in index.segments.collect()
    }
    target_segments = [
        segment
        for segment, vec_ids in ids_by_segment.items()
        if (vec_ids % 20 == 0).any()
    ]
    assert (
        len(target_segments) <= 4
        and len(ids_by_segment) == 40
        and max(map(len, ids_by_segment.values())) < 130
    )

    masked_vectors = when(col("segment").isin(target_segments), col("vectors"))
    masked_segments_df = index.segments.withColumn("vectors", masked_vectors)
    results = search(
        replace(index, segments=masked_segments_df),
        vectors_df.filter("vec_id % 20 = 0"),
    ).collect()
    assert (
        validate_and_compute_recall(
            results, points.astype(np.float64), range(0, 4000, 20)
        )
        == 1
    )


@pytest.mark.parametrize("origin, segment_rows", [(1, 6), (1, 60), (10**7, 60)])
def test_segment_pruning_preserves_tied_neighbours(spark, origin, segment_rows):
    points = origin + np.random.default_rng(3).integers(0, 25, (900, 2)).astype(
        np.float64
    )
    vectors_df = vectors_table(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, n_pivots=32, depth=8, segment_rows=segment_rows)
    results = search(index, vectors_df.filter("vec_id % 9 = 0"), rerank=900).collect()
    assert validate_and_compute_recall(results, points, range(0, 900, 9)) == 1


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (3, [1, 2]),
        (2, [1, -2]),
        (2, [1, -2]),
        (1, [1, 0]),
        (1, [9, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 0, 0],
    ]
    vectors_df = vectors_table(
        spark, [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)]
    )
    results_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 or vec_id >= 10")
    )
    assert sorted(map(tuple, results_df.collect())) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_other_vectors(spark, rows):
    assert (
        search(
            build_index(vectors_table(spark, rows)), vectors_table(spark, [(0, [1.0])])
        ).collect()
        == []
    )
