"""Run-length encode endpoint health as *spells*: runs of consecutive minutes in the same state.

Each url and hour is packed into three bitmasks with one bit per minute. Masks are combined
map-side, so the shuffle carries one row per url and hour instead of sixty, and a hot url's windows
are never shuffled to a single task. Health rarely changes, so time-ordered jobs sort only a few
spells per hour.

A window's state applies to all of its minutes, and window lengths may vary. A window that is not
aligned to minute boundaries fails the job. Windows with a null url belong to no endpoint and are
dropped.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    greatest,
    least,
    lit,
    raise_error,
    sequence,
    timestamp_seconds,
    when,
)

from pinglake.functions.aggregates import sum_where
from pinglake.functions.bits import (
    bit_transitions,
    has_bit,
    next_set_bit,
    single_bit_mask,
    clear_bits,
)
from pinglake.functions.health import has_errors, health_status, is_slow
from pinglake.functions.times import (
    HOUR,
    MINUTE,
    add_minutes,
    floor_time,
    minutes_between,
    period_number,
)
from pinglake.operators.minutes import drop_null_urls

_MINUTES_PER_HOUR = HOUR // MINUTE


def hour_masks(metrics: DataFrame, *count_cols: str) -> DataFrame:
    """Build ``seen``, ``down`` and ``slow`` minute bitmasks per ``url`` and ``hour_start``.

    A minute covered by several windows takes the worst state, so it is never both down and slow.
    The columns in ``count_cols`` are summed into the hour in which each window starts.
    """
    start = col("start_time")
    end = col("end_time")
    hour = col("hour_start")
    is_minute_aligned = (start == floor_time(start, MINUTE)) & (
        end == floor_time(end, MINUTE)
    )
    last_minute = when(
        is_minute_aligned & (start < end), add_minutes(end, -1)
    ).otherwise(raise_error("Spells need windows that consist of whole minutes"))
    hours = sequence(period_number(start, HOUR), period_number(last_minute, HOUR))
    start_bit = greatest(minutes_between(hour, start), lit(0))
    window_mask = single_bit_mask(
        least(minutes_between(hour, end), lit(_MINUTES_PER_HOUR))
    ) - single_bit_mask(start_bit)
    seen, down, slow = (
        bit_or(when(condition, window_mask).otherwise(0))
        for condition in (lit(True), has_errors(), is_slow())
    )
    masks = seen.alias("seen"), down.alias("down"), clear_bits(slow, down).alias("slow")
    return (
        drop_null_urls(metrics)
        .withColumn("hour_start", explode(hours))
        .withColumn("hour_start", timestamp_seconds(hour * HOUR))
        .groupBy("url", hour)
        .agg(
            *masks, *(sum_where(start >= hour, name).alias(name) for name in count_cols)
        )
    )


def spells(metrics: DataFrame) -> DataFrame:
    """Return one row per spell with its ``start_time``, ``end_time``, ``minutes`` and ``status``.

    A spell ends at a state change, a gap between windows, or an hour boundary.
    """
    transitions = (
        bit_transitions("seen")
        .bitwiseOR(bit_transitions("down"))
        .bitwiseOR(bit_transitions("slow"))
    )
    start_bit = col("first")
    end_bit = next_set_bit("changes", "first")
    return (
        hour_masks(metrics)
        .withColumn("changes", transitions)
        .withColumn("first", explode(sequence(lit(0), lit(_MINUTES_PER_HOUR - 1))))
        .filter(has_bit("changes", start_bit) & has_bit("seen", start_bit))
        .select(
            "url",
            add_minutes("hour_start", start_bit).alias("start_time"),
            add_minutes("hour_start", end_bit).alias("end_time"),
            (end_bit - start_bit).cast("long").alias("minutes"),
            has_bit("down", start_bit).alias("down"),
            health_status(has_bit("down", start_bit), has_bit("slow", start_bit)).alias(
                "status"
            ),
        )
    )


def spell_order_window() -> WindowSpec:
    """Return a window spec partitioned by url and ordered by spell start time."""
    return Window.partitionBy("url").orderBy("start_time")
