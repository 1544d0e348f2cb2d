"""Exploratory jobs for the raw and metrics lakes: window metrics, health and summary statistics."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pinglake.functions.health import DOWN, SLOW
from pinglake.operators import health, metrics, recent, summaries
from pinglake.schemas import METRICS_SCHEMA
from pinglake.sources.tables import read_date_range, read_table


def preview_pings(
    spark: SparkSession, data_dir: str, n: int = recent.PREVIEW_PINGS
) -> DataFrame:
    """Return the earliest ``n`` pings in the raw lake."""
    return recent.preview_pings(read_table(spark, data_dir, "pings"), n)


def window_metrics(
    spark: SparkSession, data_dir: str, duration: str = metrics.WINDOW_LENGTH
) -> DataFrame:
    """Aggregate latency, traffic and errors per endpoint and window over the entire raw lake."""
    return metrics.window_metrics(read_table(spark, data_dir, "pings"), duration)


def union_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and recomputed windows. Recomputed windows have a null ``file_id``."""
    stored_df = read_table(spark, data_dir, "metric_windows")
    return metrics.union_metrics(stored_df, window_metrics(spark, data_dir))


def window_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored window with its uptime, status and display labels."""
    status_df = health.with_status(read_table(spark, data_dir, "metric_windows"))
    return health.with_uptime_delta(health.with_latency_label(status_df)).select(
        *METRICS_SCHEMA.names,
        "uptime_pct",
        "uptime_delta",
        "status",
        "latency_label",
        "delta_label"
    )


def window_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pings per second for every stored window."""
    windows = health.with_throughput(read_table(spark, data_dir, "metric_windows"))
    return windows.select(
        "start_time", "end_time", "url", "total_pings", "pings_per_sec"
    )


def filter_windows(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 4, 6, 12, tzinfo=UTC),
    end: datetime = datetime(2024, 4, 6, 23, tzinfo=UTC),
    statuses: Sequence[str] = (DOWN, SLOW),
) -> DataFrame:
    """Filter stored windows by time range and health status."""
    date_range = (timestamp.astimezone(UTC).date() for timestamp in (start, end))
    windows = read_date_range(spark, data_dir, "metric_windows", *date_range).select(
        *METRICS_SCHEMA.names
    )
    in_range_df = health.filter_time_range(windows, start, end)
    return health.filter_status(health.with_status(in_range_df), statuses)


def describe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles per metrics lake column."""
    return summaries.describe_metrics(read_table(spark, data_dir, "metric_windows"))


def overall_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall uptime as the unweighted mean across all stored windows."""
    return summaries.overall_uptime(read_table(spark, data_dir, "metric_windows"))


def latency_histogram(
    spark: SparkSession, data_dir: str, width_ms: int = 50
) -> DataFrame:
    """Count the stored windows in each mean latency bucket."""
    return summaries.latency_histogram(
        read_table(spark, data_dir, "metric_windows"), width_ms
    )
