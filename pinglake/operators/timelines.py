"""Health status timelines, per endpoint and fleet-wide."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from pinglake.functions.aggregates import sum_where, sum_columns
from pinglake.functions.columns import as_column
from pinglake.functions.health import STATUSES, has_errors
from pinglake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_minutes,
    floor_time,
    minutes_between,
)
from pinglake.operators.minutes import drop_null_urls
from pinglake.operators.spells import spell_order_window, spells

_UNBOUNDED_FRAME = Window.unboundedPreceding, Window.unboundedFollowing


def fleet_status_timeline(metrics: DataFrame) -> DataFrame:
    """Count reporting, down, slow and healthy endpoints per minute."""
    status_counts = (
        count_if(col("status") == name).alias(name.lower()) for name in STATUSES[::-1]
    )
    return (
        _explode_minutes(spells(metrics), "minutes")
        .groupBy(add_minutes("start_time", col("elapsed")).alias("start_time"))
        .agg(count("*").alias("endpoints"), *status_counts)
        .withColumn("down_pct", col("down") / col("endpoints") * 100)
    )


def displayed_status_timeline(metrics: DataFrame) -> DataFrame:
    """Return each url's displayed status and its age per minute, up to the lake's latest minute.

    The last known status is forward-filled until the next window, as on a status dashboard.
    """
    max_end_time = metrics.agg(F.max("end_time")).scalar()
    replaced_at = coalesce(lead("start_time").over(spell_order_window()), max_end_time)
    displayed = spells(metrics).withColumn(
        "shown_minutes", minutes_between("start_time", replaced_at)
    )
    elapsed = col("elapsed")
    return _explode_minutes(displayed, "shown_minutes").select(
        "url",
        add_minutes("start_time", elapsed).alias("start_time"),
        "status",
        greatest(elapsed - (col("minutes") - 1), lit(0)).alias("age_minutes"),
    )


def status_history(metrics: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of endpoint status. Monitoring gaps do not count as changes."""
    cumulative_minutes = F.sum("minutes").over(spell_order_window())
    total_minutes = F.sum("minutes").over(
        spell_order_window().rowsBetween(*_UNBOUNDED_FRAME)
    )
    remaining = col("remaining")
    return (
        spells(metrics)
        .withColumns(
            {
                "previous_status": lag("status").over(spell_order_window()),
                "remaining": total_minutes - cumulative_minutes + col("minutes"),
            }
        )
        .filter(~col("status").eqNullSafe(col("previous_status")))
        .select(
            "url",
            col("start_time").alias("valid_from"),
            lead("start_time").over(spell_order_window()).alias("valid_to"),
            "status",
            "previous_status",
            (remaining - lead(remaining, default=0).over(spell_order_window())).alias(
                "observed_minutes"
            ),
        )
    )


def flapping_endpoints(metrics: DataFrame, min_switches: int = 4) -> DataFrame:
    """Find hours in which a url switched between down and up at least ``min_switches`` times."""
    is_down = col("down")
    return (
        spells(metrics)
        .withColumn("switched", is_down != lag(is_down).over(spell_order_window()))
        .groupBy("url", floor_time("start_time", HOUR).alias("hour_start"))
        .agg(
            count_if("switched").alias("switches"),
            F.sum("minutes").alias("observed_minutes"),
            sum_where(is_down, "minutes").alias("down_minutes"),
        )
        .filter(col("switches") >= min_switches)
    )


def monitoring_gaps(metrics: DataFrame) -> DataFrame:
    """Find gaps between each url's windows, with its state before and after each gap."""
    next_start = lead("start_time").over(spell_order_window())
    gaps = spells(metrics).select(
        "url",
        col("end_time").alias("gap_start"),
        next_start.alias("gap_end"),
        minutes_between("end_time", next_start).alias("missing_minutes"),
        col("down").alias("down_before"),
        lead("down").over(spell_order_window()).alias("down_after"),
    )
    return gaps.filter(col("missing_minutes") > 0)


def state_intervals(metrics: DataFrame) -> DataFrame:
    """Merge each url's windows into contiguous ``up``, ``down`` and ``gap`` intervals.

    Window lengths may vary. When two windows with different bounds overlap, the later one's state
    applies from the end of the earlier one, so intervals cover the timeline without overlapping.
    """
    count_cols = ["windows", "total_pings", "error_count"]
    url_window = Window.partitionBy("url").orderBy("start_time", "end_time")
    prev_max_end = F.max("end_time").over(
        url_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    state = when(has_errors(), "down").otherwise("up")
    intervals = (
        drop_null_urls(metrics)
        .groupBy("url", "start_time", "end_time")
        .agg(count("*").alias("windows"), *sum_columns("total_pings", "error_count"))
        .withColumn("reached", prev_max_end)
        .withColumn(
            "state", when(~(col("end_time") <= prev_max_end).eqNullSafe(True), state)
        )
        .withColumn("state", last("state", ignorenulls=True).over(url_window))
        .withColumn("changes", col("state") != lag("state").over(url_window))
        .withColumn("follows_gap", col("start_time") > col("reached"))
        .withColumn(
            "stretch", count_if(col("changes") | col("follows_gap")).over(url_window)
        )
        .groupBy("url", "stretch", "state")
        .agg(
            F.min(when(col("follows_gap"), col("reached"))).alias("gap_start"),
            F.min(greatest("start_time", "reached")).alias("started_at"),
            F.max("end_time").alias("ended_at"),
            *sum_columns(*count_cols),
        )
    )

    def build_interval(*values: Column | str) -> Column:
        names = ["started_at", "ended_at", "state", *count_cols]
        return struct(
            *(as_column(v).alias(name) for v, name in zip(values, names, strict=True))
        )

    observed = build_interval("started_at", "ended_at", "state", *count_cols)
    gap = build_interval(
        "gap_start", "started_at", lit("gap"), *[lit(0).cast("long")] * len(count_cols)
    )
    minutes = minutes_between("started_at", "ended_at").alias("minutes")
    return (
        intervals.select("url", inline(array(gap, observed)))
        .dropna(subset="started_at")
        .select("url", "started_at", "ended_at", "state", minutes, *count_cols)
    )


def _explode_minutes(df: DataFrame, duration_col: str) -> DataFrame:
    """Explode each row into one row per minute of ``duration_col``, with ``elapsed`` from 0."""
    # Explode long gaps one day at a time to bound the size of each sequence.
    step = DAY // MINUTE
    chunk_start = col("_first")
    last_minute = col(duration_col) - 1
    return (
        df.withColumn("_first", explode(sequence(lit(0), last_minute, lit(step))))
        .withColumn(
            "elapsed",
            explode(sequence(chunk_start, least(chunk_start + step - 1, last_minute))),
        )
        .drop("_first")
    )
