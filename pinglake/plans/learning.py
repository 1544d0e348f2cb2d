"""Models trained on the metrics lake. Predictive models hold out its last hours as a test set."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pinglake.models import anomalies, clusters, forecast, risk
from pinglake.sources.tables import read_table
from pinglake.sources.windows import read_metric_windows

TEST_FROM = datetime(2024, 4, 6, 21, tzinfo=UTC)


def latency_forecast(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Return one-step-ahead latency forecasts per endpoint alongside the actual values."""
    return forecast.forecast_latency(
        _load_metrics_with_history(spark, data_dir, test_from), test_from
    )


def outage_risk(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Return each available endpoint's five-minute outage probability and the actual outcome."""
    return risk.predict_outage_risk(
        _load_metrics_with_history(spark, data_dir, test_from), test_from
    )


def endpoint_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster endpoints by latency, downtime and slowness."""
    return clusters.cluster_endpoints(read_table(spark, data_dir, "metric_windows"), k)


def unusual_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's anomaly score and identify the contributing metric.

    Scores are relative to the baseline for the endpoint and time of day.
    """
    return anomalies.compute_anomaly_scores(
        read_table(spark, data_dir, "metric_windows")
    )


def _load_metrics_with_history(
    spark: SparkSession, data_dir: str, test_from: datetime
) -> DataFrame:
    """Load the metrics lake, raising ``ValueError`` if it has test data but no training data."""
    metrics = read_metric_windows(spark, data_dir)
    if (
        metrics.filter(col("start_time") < test_from).isEmpty()
        and not metrics.isEmpty()
    ):
        raise ValueError(
            f"No window is from before {test_from}; set test_from to a later time"
        )
    return metrics
