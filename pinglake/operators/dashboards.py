"""Datasets for the terminal report and the web dashboard, across all urls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pinglake.functions.display import format_metric
from pinglake.operators.health import with_latency_label, with_status
from pinglake.operators.recent import (
    REPORT_WINDOWS,
    chart_series,
    current_health,
    last_windows,
    round_for_display,
)
from pinglake.schemas import METRICS_SCHEMA


def health_report(metrics: DataFrame, n: int = REPORT_WINDOWS) -> DataFrame:
    """Return the last ``n`` windows, oldest first. Only the latest has a status, set before rounding."""
    classified = with_latency_label(with_status(last_windows(metrics, n)))
    is_latest = col("recency") == 1
    return round_for_display(classified).select(
        "position",
        "windows",
        "end_time",
        "url",
        "avg_latency",
        "total_pings",
        "error_count",
        "uptime_pct",
        *(
            when(is_latest, col(name)).alias(name)
            for name in ("status", "latency_label")
        ),
    )


def headline_kpis(metrics: DataFrame) -> DataFrame:
    """Return the latest window's time, latency, errors and uptime, formatted for dashboard tiles."""
    return current_health(metrics).select(
        "url",
        "updated",
        format_metric("avg_latency", 2, " ms").alias("latency_text"),
        "error_count",
        format_metric("uptime_pct", 1, " %").alias("uptime_text"),
        "delta_label",
    )


def dashboard_series(metrics: DataFrame, table_rows: int = REPORT_WINDOWS) -> DataFrame:
    """Return the data points for both charts, with a ``table_position`` for the latest ``table_rows``."""
    table_position = when(col("recency") <= table_rows, col("recency"))
    return chart_series(metrics).select(
        "position",
        *METRICS_SCHEMA.names,
        "uptime_pct",
        "threshold_ms",
        table_position.alias("table_position"),
    )
