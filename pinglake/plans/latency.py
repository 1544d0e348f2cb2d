"""Jobs that analyze latency distributions and trends."""

from pyspark.sql import DataFrame, SparkSession

from pinglake.maintenance.rollups import update_latency_summaries
from pinglake.models import change_points, smoothing, trend
from pinglake.operators import latency, sketches
from pinglake.sources.tables import read_table
from pinglake.sources.windows import read_metric_windows
from pinglake.workspace import new_run_folder


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per endpoint and hour."""
    return latency.latency_percentiles(read_table(spark, data_dir, "pings"))


def latency_outliers(
    spark: SparkSession, data_dir: str, min_score: float = 10
) -> DataFrame:
    """Find pings that are high-latency outliers for their endpoint."""
    return latency.latency_outliers(read_table(spark, data_dir, "pings"), min_score)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-endpoint and fleet-wide latency percentiles in a single pass."""
    return sketches.approx_latency_percentiles(read_table(spark, data_dir, "pings"))


def latency_summary_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist hourly latency summaries and compute percentiles from them.

    The summaries remain available after the raw pings expire.
    """
    path = output or new_run_folder(spark, "latency-summaries")
    table = update_latency_summaries(read_table(spark, data_dir, "pings"), path)
    return sketches.summary_percentiles(table.read())


def smoothed_latency(
    spark: SparkSession, data_dir: str, alpha: float = 0.1
) -> DataFrame:
    """Compute exponentially smoothed latency per endpoint and minute."""
    return smoothing.smoothed_latency(read_metric_windows(spark, data_dir), alpha)


def latency_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each endpoint's latency history at sustained level shifts, e.g. after a release."""
    return change_points.detect_latency_change_points(
        read_metric_windows(spark, data_dir)
    )


def robust_latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each endpoint's latency drift per day to detect gradual degradation."""
    return trend.robust_latency_trend(read_table(spark, data_dir, "metric_windows"))
