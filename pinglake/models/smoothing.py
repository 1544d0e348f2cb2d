"""Exponential smoothing of each endpoint's latency, as a stable baseline for charts and alerts.

The recurrence is linear, so a chunk of history maps its initial level to ``decay * level + gain``.
Each chunk (at most one day) computes these terms independently with a running sum, and only one row
per chunk is folded sequentially. History is never truncated, and the rounding error from a spike
decays along with the spike itself.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    first,
    floor,
    greatest,
    lead,
    least,
    row_number,
    struct,
)

from pinglake.functions.times import DAY, MINUTE
from pinglake.operators.minutes import error_free_latencies

# Limits the chunk length so that the decay factor cannot underflow a double.
_MIN_DECAY = 1e-100


def smoothed_latency(metrics: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Return each url's latency per minute and ``smoothed_ms``, its EWMA with factor ``alpha``.

    The level starts at the url's first latency and does not decay across gaps.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}")
    chunk_minutes = min(DAY // MINUTE, math.floor(math.log(_MIN_DECAY, 1 - alpha)))

    chunk_window = Window.partitionBy("url", "stretch").orderBy("start_time")
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Weight latencies relative to the end of a full chunk so that their sum cannot overflow.
    step = col("step")
    weight = F.pow(1 - alpha, chunk_minutes - step)
    terms = struct(
        F.pow(1 - alpha, step).alias("decay"),
        (F.sum(alpha * weight * col("latency_ms")).over(running_window) / weight).alias(
            "gain"
        ),
        first("latency_ms").over(running_window).alias("first"),
        F.min("latency_ms").over(running_window).alias("low"),
        F.max("latency_ms").over(running_window).alias("high"),
    )
    points = (
        error_free_latencies(metrics)
        .withColumn("stretch", floor(col("minute") / chunk_minutes))
        .withColumns(
            {
                "step": row_number().over(chunk_window),
                "is_last": lead("start_time").over(chunk_window).isNull(),
            }
        )
        .withColumn("terms", terms)
    )

    url_window = Window.partitionBy("url").orderBy("stretch")
    preceding_chunks = url_window.rowsBetween(Window.unboundedPreceding, -1)
    first_latency = first("terms.first").over(url_window)
    initial_states = points.filter("is_last").select(
        "url",
        "stretch",
        aggregate(
            collect_list("terms").over(preceding_chunks), first_latency, _update_level
        ).alias("level"),
        F.min("terms.low").over(preceding_chunks).alias("low"),
        F.max("terms.high").over(preceding_chunks).alias("high"),
    )
    # Clamp to the observed range, which a weighted mean can only leave through rounding error.
    low = least("low", "terms.low")
    high = greatest("high", "terms.high")
    smoothed = least(greatest(_update_level(col("level"), col("terms")), low), high)
    # An inner join would add a filter to one branch that reads the points, preventing shuffle reuse.
    return points.join(initial_states, ["url", "stretch"], "left").select(
        "url", "start_time", "latency_ms", smoothed.alias("smoothed_ms")
    )


def _update_level(level: Column, terms: Column) -> Column:
    return terms.decay * level + terms.gain
