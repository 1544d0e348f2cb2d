"""Cluster endpoints by behaviour, so that thresholds can be tuned per cluster."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, get, lit

from pinglake.functions.columns import is_finite
from pinglake.functions.health import has_errors, is_slow
from pinglake.operators.minutes import drop_null_urls
from pinglake.workspace import materialize

_FEATURES = ("mean_ms", "down_share", "slow_share")
# The largest value Spark accepts. Every iteration lowers the cost, so k-means always converges.
_KMEANS_MAX_ITER = 2**31 - 1


def build_endpoint_features(metrics: DataFrame) -> DataFrame:
    """Return each url's mean latency and its fractions of down windows and slow windows."""
    is_slow_window = ~has_errors() & is_slow()
    return (
        drop_null_urls(metrics)
        .filter(is_finite("avg_latency"))
        .groupBy("url")
        .agg(
            avg("avg_latency").alias("mean_ms"),
            avg(has_errors().cast("int")).alias("down_share"),
            avg(is_slow_window.cast("int")).alias("slow_share"),
        )
    )


def cluster_endpoints(metrics: DataFrame, k: int = 4, attempts: int = 5) -> DataFrame:
    """Return `build_endpoint_features` with a k-means ``cluster``, numbered by ascending latency.

    The features are standardised first. A run that produces an empty cluster is retried with a
    different seed, and a ``RuntimeError`` is raised if all ``attempts`` fail.
    """
    endpoints = materialize(build_endpoint_features(metrics))
    k = endpoints.select(*_FEATURES).distinct().limit(k).count()
    if k < 2:
        return endpoints.withColumn("cluster", lit(0))

    vectors = endpoints.withColumn("raw", array_to_vector(array(*_FEATURES)))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        vectors
    )
    scaled = scaler.transform(vectors)
    model = _fit_kmeans_with_retries(scaled, k, attempts)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    cluster = get(cluster_ranks, "prediction").alias("cluster")
    return model.transform(scaled).select(*endpoints.columns, cluster)


def _fit_kmeans_with_retries(scaled: DataFrame, k: int, attempts: int) -> KMeansModel:
    for seed in range(attempts):
        model = KMeans(
            k=k, seed=seed, initSteps=k, maxIter=_KMEANS_MAX_ITER, tol=1e-4
        ).fit(scaled)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"Each of {attempts} runs of k-means left one of {k} clusters empty"
    )
