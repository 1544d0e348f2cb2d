"""Fleet-wide status dashboards, chart data and service-level reports."""

from pyspark.sql import DataFrame, SparkSession

from pinglake.functions.times import MONITOR_ZONE
from pinglake.operators import fleet, planned_work, recent, releases
from pinglake.sources.tables import read_table
from pinglake.sources.windows import read_metric_windows


def qos_report_per_url(
    spark: SparkSession, data_dir: str, n: int = recent.REPORT_WINDOWS
) -> DataFrame:
    """Build the quality-of-service report: each endpoint's latest ``n`` windows with uptime."""
    return recent.qos_report(read_table(spark, data_dir, "metric_windows"), n, by="url")


def chart_series_per_url(
    spark: SparkSession, data_dir: str, n: int = recent.CHART_WINDOWS
) -> DataFrame:
    """Return the latency and uptime chart series for each endpoint."""
    series = recent.chart_series(
        read_table(spark, data_dir, "metric_windows"), n, by="url"
    )
    return series.select(
        "url",
        "position",
        "end_time",
        "avg_latency",
        "threshold_ms",
        "uptime_pct",
        "error_count",
    )


def current_health_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's latest window with its status and dashboard labels."""
    return recent.current_health(
        read_table(spark, data_dir, "metric_windows"), by="url"
    ).select(
        "url",
        "end_time",
        "updated",
        "avg_latency",
        "error_count",
        "uptime_pct",
        "status",
        "down_uptime",
        "latency_label",
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the latency history to four points per endpoint and hour, preserving spikes."""
    return fleet.downsample_latency(read_table(spark, data_dir, "metric_windows"))


def daily_uptime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uptime per endpoint and day, with daily, per-endpoint and fleet-wide totals."""
    return fleet.daily_uptime_report(read_table(spark, data_dir, "metric_windows"))


def uptime_outside_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily uptime, excluding scheduled maintenance on each endpoint or its host."""
    metrics = read_table(spark, data_dir, "metric_windows")
    periods = read_table(spark, data_dir, "maintenance_periods")
    return planned_work.uptime_outside_maintenance(metrics, periods)


def release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each endpoint's latency and errors per version with the previous version."""
    return releases.release_impact(
        read_table(spark, data_dir, "release_probes", spread=True)
    )


def worst_endpoints_daily(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` lowest-uptime endpoints per day and their share of the fleet's errors."""
    return fleet.worst_endpoints_daily(read_table(spark, data_dir, "metric_windows"), n)


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each endpoint's latency and uptime day over day to detect regressions."""
    return fleet.day_over_day_change(read_table(spark, data_dir, "metric_windows"))


def local_hour_profile(
    spark: SparkSession, data_dir: str, zone: str = MONITOR_ZONE
) -> DataFrame:
    """Aggregate latency and uptime by endpoint and local hour to find peak and unreliable hours."""
    return fleet.local_hour_profile(read_table(spark, data_dir, "metric_windows"), zone)


def host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up endpoint metrics by host to distinguish host outages from single-service failures."""
    return fleet.host_health(read_metric_windows(spark, data_dir))
