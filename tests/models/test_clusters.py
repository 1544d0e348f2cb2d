import numpy as np
import pytest

from pinglake.models.clusters import cluster_endpoints
from pinglake.plans import learning
from tests.rows import (
    NAN,
    collect_column,
    metrics_table,
    collect_rows,
    collect_sorted_rows,
    window,
)


def test_endpoints_are_assigned_to_nearest_centroid(spark, medium_fleet):
    rows = np.array(
        collect_rows(learning.endpoint_clusters(spark, medium_fleet).drop("url"))
    )
    features = rows[:, :3]
    clusters = rows[:, 3].astype(int)
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters) == {0, 1, 2, 3}

    centroids = np.array(
        [scaled_features[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert list(squared_distances.argmin(axis=1)) == list(clusters)
    assert squared_distances.min(axis=1).sum() <= 0.6 * (scaled_features**2).sum()


def test_outliers_get_separate_clusters_in_imbalanced_data():
    majority = [window(0, f"usual-{i}", 100.0) for i in range(200)]
    outliers = [
        window(0, "down", 0.0, errors=60),
        window(0, "slow", 900.0),
        window(1, "slow", NAN),
    ]
    mixed = [window(0, "mixed", 400.0), window(1, "mixed", 400.0, errors=1)]
    assignments = collect_sorted_rows(
        cluster_endpoints(metrics_table(*majority, *outliers, *mixed, window(0, None)))
    )
    assert assignments[:3] == [
        ("down", 0.0, 1.0, 0.0, 0),
        ("mixed", 400.0, 0.5, 0.5, 2),
        ("slow", 900.0, 0.0, 1.0, 3),
    ]
    assert [row[1:] for row in assignments[3:]] == [(100.0, 0.0, 0.0, 1)] * len(
        majority
    )


def test_identical_endpoints_share_one_cluster():
    metrics_df = metrics_table(window(0, "a"), window(0, "b"))
    assert collect_column(cluster_endpoints(metrics_df), "cluster") == [0, 0]


def test_raises_when_every_attempt_has_empty_cluster(monkeypatch):
    monkeypatch.setattr("pyspark.ml.clustering.KMeansSummary.clusterSizes", [2, 0])
    with pytest.raises(RuntimeError, match="empty"):
        cluster_endpoints(
            metrics_table(window(0, "a"), window(0, "b", 900.0)), attempts=2
        )
