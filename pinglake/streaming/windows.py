"""Event-time windows over a stream of pings.

All URLs share one watermark: the maximum event time seen minus the allowed lateness. A window is
emitted once, when the watermark reaches its end, and its state is then evicted. Late pings are
included until that point and dropped afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from pinglake.functions.aggregates import merged_totals, ping_totals
from pinglake.operators.health import with_uptime
from pinglake.operators.metrics import (
    WINDOW_LENGTH,
    metrics_from_totals,
    flatten_window_bounds,
    window_metrics,
)

ALLOWED_LATENESS = "1 minute"


def apply_watermark(pings: DataFrame, delay: str = ALLOWED_LATENESS) -> DataFrame:
    """Set a watermark on ``timestamp`` with ``delay`` as the allowed lateness."""
    return pings.withWatermark("timestamp", delay)


def stream_window_metrics(
    pings: DataFrame, duration: str = WINDOW_LENGTH, delay: str = ALLOWED_LATENESS
) -> DataFrame:
    """Compute `window_metrics` on a watermarked stream, emitting each window once it closes."""
    return window_metrics(apply_watermark(pings, delay), duration)


def sliding_uptime(
    pings: DataFrame,
    duration: str = "5 minutes",
    slide: str = WINDOW_LENGTH,
    delay: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute sliding-window metrics and uptime. ``duration`` must be a multiple of ``slide``.

    Pings are pre-aggregated per slide interval, so only the totals are replicated across windows.
    """
    totals = (
        apply_watermark(pings, delay)
        .groupBy(window("timestamp", slide), "url")
        .agg(*ping_totals())
        .groupBy(window("window", duration, slide), "url")
        .agg(*merged_totals())
    )
    return with_uptime(metrics_from_totals(flatten_window_bounds(totals)))
