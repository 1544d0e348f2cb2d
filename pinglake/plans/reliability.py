"""Reliability jobs: outage timing and duration, failure modes and correlated outages."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pinglake.functions.health import ERROR_BUDGET
from pinglake.operators import (
    errors,
    objectives,
    outages,
    shared_outages,
    sketches,
    timelines,
)
from pinglake.operators.metrics import resized_window_metrics
from pinglake.sources.lakes import metrics_scan, write_parquet
from pinglake.sources.tables import read_table
from pinglake.sources.windows import read_metric_windows
from pinglake.workspace import new_run_folder


def fleet_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count down, slow and healthy endpoints per minute."""
    return timelines.fleet_status_timeline(read_metric_windows(spark, data_dir))


def displayed_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status shown on the dashboard and its staleness, per endpoint and minute."""
    return timelines.displayed_status_timeline(read_metric_windows(spark, data_dir))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's health status history with validity intervals."""
    return timelines.status_history(read_metric_windows(spark, data_dir))


def flapping_endpoints(
    spark: SparkSession, data_dir: str, min_switches: int = 4
) -> DataFrame:
    """Find the hours in which an endpoint flapped between up and down."""
    return timelines.flapping_endpoints(
        read_metric_windows(spark, data_dir), min_switches
    )


def monitoring_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals with no windows, which uptime metrics silently ignore."""
    return timelines.monitoring_gaps(read_metric_windows(spark, data_dir))


def window_change_timeline(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    change_at: datetime = datetime(2024, 4, 7, 0, 25, tzinfo=UTC),
    minutes_before: int = 1,
    minutes_after: int = 5,
) -> DataFrame:
    """Write a metrics lake whose window length changes, and derive outages and gaps from it."""
    pings = read_table(spark, data_dir, "pings")
    lake = output or new_run_folder(spark, "metrics")
    write_parquet(
        resized_window_metrics(pings, change_at, minutes_before, minutes_after), lake
    )
    return timelines.state_intervals(metrics_scan(spark, lake))


def rolling_uptime_burn(
    spark: SparkSession, data_dir: str, budget: float = ERROR_BUDGET
) -> DataFrame:
    """Compute rolling uptime and error budget burn rate per endpoint and minute."""
    return objectives.rolling_uptime_burn(read_metric_windows(spark, data_dir), budget)


def error_budget_report(
    spark: SparkSession, data_dir: str, budget: float = ERROR_BUDGET
) -> DataFrame:
    """Report each endpoint's monthly error budget consumption and when the budget was exhausted."""
    return objectives.error_budget_report(read_metric_windows(spark, data_dir), budget)


def paging_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    minutes: Sequence[int] = objectives.PAGING_DELAYS_MINUTES,
) -> DataFrame:
    """Backtest each downtime threshold in ``minutes``, reporting pages fired and outages missed."""
    return objectives.backtest_paging_rules(
        read_metric_windows(spark, data_dir), minutes
    )


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every outage with its start time, duration and end reason."""
    return outages.outage_episodes(read_metric_windows(spark, data_dir))


def reliability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outage frequency, time to recovery and time between failures per endpoint."""
    return outages.reliability_summary(read_metric_windows(spark, data_dir))


def latency_before_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare latency just before each outage with the preceding hour to find early warnings."""
    return outages.latency_before_outage(read_metric_windows(spark, data_dir))


def failure_streaks(
    spark: SparkSession, data_dir: str, min_failures: int = 3
) -> DataFrame:
    """Find runs of consecutive failed pings and their exact recovery timestamps."""
    return outages.failure_streaks(read_table(spark, data_dir, "pings"), min_failures)


def shared_outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group endpoints linked, directly or transitively, by repeated shared outages."""
    return shared_outages.shared_outage_groups(read_metric_windows(spark, data_dir))


def status_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each endpoint's pings by HTTP status category."""
    return errors.status_code_breakdown(read_table(spark, data_dir, "pings"))


def db_status_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors and latency by reported database status to assess its impact on downtime."""
    return errors.db_status_impact(read_table(spark, data_dir, "pings"))


def approx_failing_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of monitored and failing endpoints per hour and trailing day."""
    return sketches.approx_failing_endpoints(
        read_table(spark, data_dir, "metric_windows")
    )


def frequent_error_sources(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the most frequent (endpoint, status code) pairs among the fleet's errors."""
    return sketches.frequent_error_sources(read_table(spark, data_dir, "pings"), share)
