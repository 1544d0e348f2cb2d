"""Error, uptime and endpoint health definitions shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, try_divide, when

from pinglake.functions.columns import ColumnOrName, as_column, is_finite

# The only status code treated as success, and the sentinel for a connection failure.
SUCCESS_CODE = 200
NO_CONNECTION_CODE = 0

# A window is DOWN below the uptime threshold, or else SLOW above the mean latency threshold.
FULL_UPTIME_PCT = 100
SLOW_MS = 300

# Allowed error rate for a 99.9% SLO.
ERROR_BUDGET = 0.001

# Health statuses in order of increasing severity.
OK, SLOW, DOWN = STATUSES = ("OK", "SLOW", "DOWN")


def is_error(status_code: ColumnOrName = "status_code") -> Column:
    """Return whether the status is not 200. A null status yields null, not counted as an error."""
    return as_column(status_code) != SUCCESS_CODE


def has_response() -> Column:
    """Return whether a ping has a measured latency, excluding the zero of a failed connection."""
    return (col("status_code") != NO_CONNECTION_CODE) & is_finite("latency_ms")


def has_errors() -> Column:
    """Return whether a window has at least one failed ping."""
    return col("error_count") > 0


def has_reliable_latency() -> Column:
    """Return whether a window's mean latency is finite and not biased low by failed pings."""
    return (col("error_count") == 0) & is_finite("avg_latency")


def uptime_pct(
    ping_count: ColumnOrName = "total_pings", error_count: ColumnOrName = "error_count"
) -> Column:
    """Return the percentage of non-error pings, or null if there are no pings."""
    ping_count = as_column(ping_count)
    return try_divide(ping_count - as_column(error_count), ping_count) * 100


def burn_rate(
    ping_count: ColumnOrName, error_count: ColumnOrName, error_budget: float
) -> Column:
    """Return the error rate as a multiple of the error budget, or null if there are no pings."""
    return try_divide(error_count, ping_count) * (1 / error_budget)


def is_slow(slow_ms: float = SLOW_MS) -> Column:
    """Return whether mean latency exceeds the threshold. Excludes NaN, which Spark ranks highest."""
    return (col("avg_latency") > slow_ms) & ~isnan("avg_latency")


def health_status(down: Column, slow: Column) -> Column:
    """Return the most severe matching status, treating null conditions as false."""
    return when(down, DOWN).when(slow, SLOW).otherwise(OK)
