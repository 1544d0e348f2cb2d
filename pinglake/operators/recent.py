"""Reports and chart series built from the latest metric windows.

Functions operate across all urls by default, or per url with ``by="url"``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    least,
    lit,
    when,
)

from pinglake.distributed.ranking import with_global_row_number, top_n_rows
from pinglake.functions.display import round_metric
from pinglake.functions.health import DOWN, SLOW_MS
from pinglake.functions.times import format_clock_time
from pinglake.operators.health import (
    with_latency_label,
    with_status,
    with_uptime,
    with_uptime_delta,
)
from pinglake.operators.metrics import COMPLETENESS_COLUMNS
from pinglake.schemas import METRICS_SCHEMA, PINGS_SCHEMA

# Default row limits for reports, charts and previews.
REPORT_WINDOWS = 10
CHART_WINDOWS = 60
PREVIEW_PINGS = 5

REPORT_COLUMNS = ("end_time", "avg_latency", "total_pings", "error_count", "uptime_pct")


def with_chronological_position(metrics: DataFrame) -> DataFrame:
    """Add a global row number, ``position``, ordering the windows from oldest to newest."""
    sort_order = [
        asc_nulls_last(name)
        for name in ("end_time", "url", *COMPLETENESS_COLUMNS, "start_time")
    ]
    return with_global_row_number(metrics.select(*METRICS_SCHEMA.names), sort_order)


def newest_first() -> list[Column]:
    """Return sort keys for latest end time first, breaking ties by url, then most complete row."""
    return [
        desc("end_time"),
        asc_nulls_last("url"),
        *map(desc_nulls_last, COMPLETENESS_COLUMNS),
    ]


def recent_windows(
    metrics: DataFrame, n: int = REPORT_WINDOWS, by: str | None = None
) -> DataFrame:
    """Return the top ``n`` windows by `newest_first`, with ``recency`` 1 for the latest."""
    return top_n_rows(metrics, newest_first(), n, _keys(by), name="recency")


def last_windows(
    metrics: DataFrame, n: int = REPORT_WINDOWS, by: str | None = None
) -> DataFrame:
    """Return `recent_windows` with their count (``windows``) and an oldest-first ``position``."""
    window_count = F.max("recency").over(Window.partitionBy(*_keys(by)))
    return (
        recent_windows(metrics, n, by)
        .withColumn("windows", window_count)
        .withColumn("position", col("windows") - col("recency") + 1)
        .sortWithinPartitions(*_keys(by), "position")
    )


def count_recent_windows(
    metrics: DataFrame, n: int = REPORT_WINDOWS, by: str | None = None
) -> DataFrame:
    """Count the ``windows`` a report would show, capped at ``n``."""
    return metrics.groupBy(*_keys(by)).agg(least(count("*"), lit(n)).alias("windows"))


def round_for_display(report: DataFrame) -> DataFrame:
    """Round latency and uptime to two decimals for display."""
    return report.withColumns(
        {name: round_metric(name) for name in ("avg_latency", "uptime_pct")}
    )


def qos_report(
    metrics: DataFrame, n: int = REPORT_WINDOWS, by: str | None = None
) -> DataFrame:
    """Build the quality-of-service report: the latest windows with uptime, rounded for display."""
    report = round_for_display(with_uptime(last_windows(metrics, n, by)))
    return report.select(*_keys(by), "position", "windows", *REPORT_COLUMNS)


def chart_series(
    metrics: DataFrame,
    n: int = CHART_WINDOWS,
    by: str | None = None,
    slow_ms: int = SLOW_MS,
) -> DataFrame:
    """Return the latest windows with the chart columns ``uptime_pct`` and ``threshold_ms``."""
    return with_uptime(last_windows(metrics, n, by)).withColumn(
        "threshold_ms", lit(slow_ms)
    )


def latency_series(
    metrics: DataFrame,
    n: int = CHART_WINDOWS,
    by: str | None = None,
    slow_ms: int = SLOW_MS,
) -> DataFrame:
    """Return the data points and threshold line for the latency chart."""
    series = chart_series(metrics, n, by, slow_ms)
    return series.select(
        *_keys(by), "position", "end_time", "avg_latency", "threshold_ms"
    )


def uptime_series(
    metrics: DataFrame, n: int = CHART_WINDOWS, by: str | None = None
) -> DataFrame:
    """Return the data points for the uptime chart."""
    series = chart_series(metrics, n, by)
    return series.select(
        *_keys(by), "position", "end_time", "uptime_pct", "error_count"
    )


def current_health(metrics: DataFrame, by: str | None = None) -> DataFrame:
    """Return the latest window, even if stale, with its status and display labels."""
    latest_status = with_status(recent_windows(metrics, 1, by).drop("recency"))
    down_uptime = when(col("status") == DOWN, round_metric("uptime_pct", 1))
    labelled_status = with_uptime_delta(with_latency_label(latest_status))
    return labelled_status.withColumns(
        {"updated": format_clock_time("end_time"), "down_uptime": down_uptime}
    )


def preview_pings(pings: DataFrame, n: int = PREVIEW_PINGS) -> DataFrame:
    """Return the ``n`` earliest pings, numbered by ``position``. The other columns break ties."""
    sort_order = [asc_nulls_last(name) for name in PINGS_SCHEMA.names]
    return top_n_rows(pings, sort_order, n, name="position").select(
        "position", *PINGS_SCHEMA.names
    )


def _keys(by: str | None) -> list[str]:
    return [by] if by else []
