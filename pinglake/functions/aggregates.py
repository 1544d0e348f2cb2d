"""Named aggregates over pings and windows. All use map-side aggregation, which mitigates skew."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from pinglake.functions.columns import ColumnOrName, is_finite
from pinglake.functions.health import is_error, uptime_pct
from pinglake.schemas import TOTALS_SCHEMA


def avg_latency(latency: ColumnOrName = "latency_ms") -> Column:
    """Average the non-null latencies. Failed connections count as 0, so outages lower the mean."""
    return avg(latency).alias("avg_latency")


def total_pings() -> Column:
    """Count pings, including duplicates."""
    return count("*").alias("total_pings")


def error_count(status_code: ColumnOrName = "status_code") -> Column:
    """Count pings with a status other than 200."""
    return count_if(is_error(status_code)).alias("error_count")


def ping_totals() -> list[Column]:
    """Return the `pinglake.schemas.TOTALS_SCHEMA` aggregates for a group of pings."""
    return [
        total_pings(),
        error_count(),
        F.sum("latency_ms").alias("latency_sum"),
        count("latency_ms").alias("latency_count"),
    ]


def merged_totals() -> list[Column]:
    """Sum the `ping_totals` of several groups."""
    return sum_columns(*TOTALS_SCHEMA.names)


def latency_totals(condition: Column | None = None) -> list[Column]:
    """Return ``latency_sum`` and ``latency_count`` for a group of windows, weighted by ping count.

    Only windows matching ``condition`` are included; by default, those with a finite latency.
    """
    weight = when(
        is_finite("avg_latency") if condition is None else condition, col("total_pings")
    )
    return [
        F.sum(weight * col("avg_latency")).alias("latency_sum"),
        F.sum(weight).alias("latency_count"),
    ]


def latency_from_totals() -> Column:
    """Compute the mean latency from ``latency_sum`` and ``latency_count``."""
    return try_divide("latency_sum", "latency_count").alias("avg_latency")


def mean_uptime_pct() -> Column:
    """Compute the unweighted mean uptime across windows, regardless of their ping counts."""
    return avg(uptime_pct()).alias("mean_uptime_pct")


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in names]


def sum_where(condition: Column, count_col: str) -> Column:
    """Sum ``count_col`` over the rows matching ``condition``, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, col(count_col))), lit(0))
