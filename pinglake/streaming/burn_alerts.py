"""Error budget burn rate alerts per endpoint, computed from a stream of pings.

Implements the multiwindow rule from Beyer et al., "The Site Reliability Workbook" (2018), chapter 5.
The long window suppresses transient spikes, and the short one resolves an alert soon after recovery.

The rule is evaluated at the end of every short window. One sliding window covers both the current
and previous evaluation, so transitions need no per-URL state and a hot URL costs one row per evaluation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, window

from pinglake.functions.aggregates import error_count, sum_where, total_pings
from pinglake.functions.health import ERROR_BUDGET, burn_rate
from pinglake.functions.times import MINUTE, period_number
from pinglake.operators.minutes import drop_null_urls
from pinglake.streaming.windows import ALLOWED_LATENESS, apply_watermark

# At this rate, one hour consumes 2% of a 30-day error budget.
MAX_BURN_RATE = 14.4


def burn_rate_alerts(
    pings: DataFrame,
    error_budget: float = ERROR_BUDGET,
    max_rate: float = MAX_BURN_RATE,
    short_minutes: int = 5,
    long_minutes: int = 60,
    delay: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Emit a ``firing`` row when both of a URL's burn rates rise above ``max_rate``.

    A second row ends the alert: ``resolved`` if either rate drops, or ``no_data`` if pings stop.
    """
    if long_minutes % short_minutes:
        raise ValueError(f"{long_minutes} minutes are no multiple of {short_minutes}")

    def compute_burn_rate(window_minutes: int, lag_minutes: int = 0) -> Column:
        in_window = col("age").between(lag_minutes, lag_minutes + window_minutes - 1)
        counts = sum_where(in_window, "total_pings"), sum_where(
            in_window, "error_count"
        )
        return burn_rate(*counts, error_budget)

    def exceeds_threshold(lag_minutes: int) -> Column:
        both_exceeded = (compute_burn_rate(short_minutes, lag_minutes) > max_rate) & (
            compute_burn_rate(long_minutes, lag_minutes) > max_rate
        )
        return both_exceeded.eqNullSafe(True)

    slide_duration = f"{short_minutes} minutes"
    window_duration = f"{long_minutes + short_minutes} minutes"
    state = (
        when(col("burning"), "firing")
        .when(col("short_rate").isNull(), "no_data")
        .otherwise("resolved")
    )
    return (
        apply_watermark(drop_null_urls(pings), delay)
        .groupBy(window("timestamp", slide_duration), "url")
        .agg(total_pings(), error_count())
        .select(
            window("window", window_duration, slide_duration).alias("span"),
            period_number("window.end", MINUTE).alias("counted_until"),
            "url",
            "total_pings",
            "error_count",
        )
        .withColumn("age", period_number("span.end", MINUTE) - col("counted_until"))
        .groupBy("span", "url")
        .agg(
            compute_burn_rate(short_minutes).alias("short_rate"),
            compute_burn_rate(long_minutes).alias("long_rate"),
            exceeds_threshold(lag_minutes=0).alias("burning"),
            exceeds_threshold(lag_minutes=short_minutes).alias("was_burning"),
        )
        .filter(col("burning") != col("was_burning"))
        .withColumns({"alert_at": col("span.end"), "state": state})
        .select("url", "alert_at", "state", "short_rate", "long_rate")
    )
