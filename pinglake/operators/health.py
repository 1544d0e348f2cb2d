"""Row-level window classification and filtering. No shuffles; supports batch and streaming."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide, unix_seconds

from pinglake.functions.display import delta_label, latency_label
from pinglake.functions.health import (
    FULL_UPTIME_PCT,
    SLOW_MS,
    STATUSES,
    health_status,
    is_slow,
    uptime_pct,
)


def with_uptime(metrics: DataFrame) -> DataFrame:
    """Add ``uptime_pct``."""
    return metrics.withColumn("uptime_pct", uptime_pct())


def with_status(
    metrics: DataFrame, min_uptime: float = FULL_UPTIME_PCT, slow_ms: float = SLOW_MS
) -> DataFrame:
    """Add ``uptime_pct`` and ``status``: DOWN below ``min_uptime``, else SLOW above ``slow_ms``.

    Both thresholds are strict and apply to unrounded values, so by default one error is enough for
    DOWN and exactly 300 ms is still OK.
    """
    is_down = col("uptime_pct") < min_uptime
    return with_uptime(metrics).withColumn(
        "status", health_status(is_down, is_slow(slow_ms))
    )


def with_latency_label(metrics: DataFrame) -> DataFrame:
    """Add ``latency_label`` to windows that have a ``status``."""
    return metrics.withColumn("latency_label", latency_label())


def with_uptime_delta(metrics: DataFrame) -> DataFrame:
    """Add ``uptime_delta``, the difference from full uptime, and its formatted ``delta_label``."""
    delta = uptime_pct() - FULL_UPTIME_PCT
    return metrics.withColumn("uptime_delta", delta).withColumn(
        "delta_label", delta_label()
    )


def with_throughput(metrics: DataFrame) -> DataFrame:
    """Add ``pings_per_sec``, including failed pings."""
    seconds = unix_seconds("end_time") - unix_seconds("start_time")
    return metrics.withColumn("pings_per_sec", try_divide("total_pings", seconds))


def filter_time_range(metrics: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the windows that start between ``start`` (inclusive) and ``end`` (exclusive)."""
    return metrics.filter((col("start_time") >= start) & (col("start_time") < end))


def filter_status(metrics: DataFrame, statuses: Collection[str]) -> DataFrame:
    """Return the windows whose ``status`` is one of ``statuses``."""
    if unknown := set(statuses) - set(STATUSES):
        raise ValueError(
            f"Unknown health states {sorted(unknown)}; choose from {STATUSES}"
        )
    return metrics.filter(col("status").isin(*statuses))
