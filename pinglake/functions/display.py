"""Rounding and label formatting for dashboard metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, rint, when

from pinglake.functions.columns import ColumnOrName, as_column, is_finite
from pinglake.functions.health import DOWN, OK

# Shown in place of the latency when no ping in a down window received a response.
TIMEOUT_LABEL = "N/A (Timeout)"


def round_metric(value: ColumnOrName, decimals: int = 2) -> Column:
    """Round to ``decimals`` places by scaling, rounding half to even, and scaling back."""
    scale = 10**decimals
    return rint(as_column(value) * scale) / scale


def format_metric(value: ColumnOrName, decimals: int, unit: str = "") -> Column:
    """Format a value with exactly ``decimals`` places and a unit, or return null if not finite.

    Rounding uses the double's exact binary value, so 2.675 is formatted as ``2.67``.
    """
    return _format_with_unit(
        as_column(value), f"0.{'0' * decimals}" if decimals else "0", unit
    )


def latency_label(
    latency: ColumnOrName = "avg_latency", status: ColumnOrName = "status"
) -> Column:
    """Format a latency like ``150.5 ms``, or return the timeout label if down with zero latency."""
    timed_out = (as_column(status) == DOWN) & (as_column(latency) == 0)
    formatted_latency = _format_with_unit(round_metric(latency), "0.0#", " ms")
    return when(timed_out, TIMEOUT_LABEL).otherwise(formatted_latency)


def delta_label(uptime_delta: ColumnOrName = "uptime_delta") -> Column:
    """Format a negative uptime delta like ``-12.5%``; otherwise return ``OK``."""
    delta = as_column(uptime_delta)
    return when(delta < 0, format_metric(delta, 1, "%")).otherwise(OK)


def _format_with_unit(value: Column, pattern: str, unit: str) -> Column:
    formatted = call_function("format_number", value.cast("double"), lit(pattern))
    return when(is_finite(value), concat(formatted, lit(unit)))
