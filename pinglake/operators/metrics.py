"""Aggregate pings into windowed latency, traffic and error metrics; union and deduplicate them."""

import math
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, window

from pinglake.functions.aggregates import (
    avg_latency,
    error_count,
    latency_from_totals,
    ping_totals,
    total_pings,
)
from pinglake.functions.times import MINUTE
from pinglake.schemas import METRICS_SCHEMA

WINDOW_LENGTH = "1 minute"

WINDOW_KEY = ("start_time", "url")

# Among duplicate rows for a window, the one that sorts highest on these columns is the most complete.
COMPLETENESS_COLUMNS = ("total_pings", "error_count", "avg_latency")


def flatten_window_bounds(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with leading ``start_time`` and ``end_time`` columns."""
    bounds = col("window.start").alias("start_time"), col("window.end").alias(
        "end_time"
    )
    return df.select(*bounds, *(name for name in df.columns if name != "window"))


def window_metrics(pings: DataFrame, duration: str = WINDOW_LENGTH) -> DataFrame:
    """Compute mean latency, ping count and error count per url and non-empty tumbling window.

    Pings with a null timestamp are dropped.
    """
    grouped = pings.groupBy(window("timestamp", duration), "url")
    return flatten_window_bounds(
        grouped.agg(avg_latency(), total_pings(), error_count())
    )


def resized_window_metrics(
    pings: DataFrame, change_at: datetime, minutes_before: int, minutes_after: int
) -> DataFrame:
    """Compute `window_metrics` with one duration before ``change_at`` and another from then on."""
    if change_at.timestamp() % (math.lcm(minutes_before, minutes_after) * MINUTE):
        raise ValueError(
            f"Windows would overlap unless both lengths have a bound at {change_at}"
        )
    is_before_change = col("timestamp") < change_at
    return union_metrics(
        window_metrics(pings.filter(is_before_change), f"{minutes_before} minutes"),
        window_metrics(pings.filter(~is_before_change), f"{minutes_after} minutes"),
    )


def window_totals(pings: DataFrame, duration: str = WINDOW_LENGTH) -> DataFrame:
    """Compute `window_metrics` as additive totals that can be updated incrementally."""
    return flatten_window_bounds(
        pings.groupBy(window("timestamp", duration), "url").agg(*ping_totals())
    )


def metrics_from_totals(totals: DataFrame) -> DataFrame:
    """Convert the output of `window_totals` to window metrics."""
    return totals.select("*", latency_from_totals()).select(*METRICS_SCHEMA.names)


def union_metrics(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def completeness_struct() -> Column:
    """Build a struct of a window's non-key columns that sorts higher for more complete rows."""
    return struct(*COMPLETENESS_COLUMNS, "end_time")


def deduplicate_windows(metrics: DataFrame) -> DataFrame:
    """Keep the most complete row for each window, with the original row count in ``versions``."""
    return (
        metrics.groupBy(*WINDOW_KEY)
        .agg(F.max(completeness_struct()).alias("best"), count("*").alias("versions"))
        .select("*", "best.*")
        .select(*METRICS_SCHEMA.names, "versions")
    )
