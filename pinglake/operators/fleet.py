"""Service-level reports: windows rolled up by day, hour, endpoint and host."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    desc,
    first,
    get,
    grouping_id,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    unix_date,
    unix_micros,
)

from pinglake.distributed.joins import join_null_safe
from pinglake.distributed.ranking import top_n_rows
from pinglake.functions.aggregates import (
    latency_from_totals,
    latency_totals,
    mean_uptime_pct,
    sum_columns,
)
from pinglake.functions.bits import clear_bits
from pinglake.functions.columns import is_finite
from pinglake.functions.health import (
    has_errors,
    has_reliable_latency,
    is_slow,
    uptime_pct,
)
from pinglake.functions.times import (
    HOUR,
    MONITOR_ZONE,
    floor_time,
    local_hour,
    utc_date,
)
from pinglake.functions.urls import extract_host
from pinglake.operators.minutes import drop_null_urls
from pinglake.operators.spells import hour_masks

# Aggregation levels of the cube over date and url, indexed by Spark's grouping id.
_REPORT_LEVELS = ["day_url", "day", "url", "all"]


def daily_uptime_report(metrics: DataFrame) -> DataFrame:
    """Report uptime per endpoint and day, with day, url and fleet totals identified by ``level``.

    ``mean_uptime_pct`` weights windows equally and ``ping_uptime_pct`` weights pings equally. Higher
    levels roll up the daily sums, so the lake is scanned once and averages are never re-averaged.
    """
    totals = {
        "windows": count("*"),
        "down_windows": count_if(has_errors()),
        "slow_windows": count_if(~has_errors() & is_slow()),
        "uptime_sum": F.sum(uptime_pct()),
        "uptime_count": count(uptime_pct()),
        "pings": F.sum("total_pings"),
        "errors": F.sum("error_count"),
    }
    # Ensure a grand total row even when the lake is empty.
    zero_row = metrics.sparkSession.range(1).select(
        *(lit(0).alias(name) for name in totals)
    )
    return (
        metrics.groupBy(_event_date(), "url")
        .agg(*(total.alias(name) for name, total in totals.items()))
        .unionByName(zero_row, allowMissingColumns=True)
        .cube("event_date", "url")
        .agg(grouping_id().cast("int").alias("pooled"), *sum_columns(*totals))
        .select(
            get(lit(_REPORT_LEVELS), "pooled").alias("level"),
            "event_date",
            "url",
            "windows",
            "down_windows",
            "slow_windows",
            try_divide("uptime_sum", "uptime_count").alias("mean_uptime_pct"),
            uptime_pct("pings", "errors").alias("ping_uptime_pct"),
        )
        .filter((col("windows") > 0) | (col("level") == "all"))
    )


def worst_endpoints_daily(metrics: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's ``n`` failing endpoints with the lowest uptime, and their share of its errors."""
    failing_endpoints = (
        drop_null_urls(metrics)
        .groupBy(_event_date(), "url")
        .agg(*sum_columns("total_pings", "error_count"))
        .filter(has_errors())
        .withColumn("uptime_pct", uptime_pct())
    )
    errors_per_day = (
        drop_null_urls(metrics)
        .groupBy(_event_date())
        .agg(F.sum("error_count").alias("day_errors"))
    )
    sort_order = [asc_nulls_last("uptime_pct"), desc("error_count"), asc("url")]
    return (
        top_n_rows(failing_endpoints, sort_order, n, ["event_date"], name="position")
        .join(errors_per_day, "event_date")
        .select(
            "event_date",
            "position",
            "url",
            "total_pings",
            "error_count",
            "uptime_pct",
            try_divide("error_count", "day_errors").alias("error_share"),
        )
    )


def day_over_day_change(metrics: DataFrame) -> DataFrame:
    """Compare each endpoint's daily latency and uptime with the previous calendar day.

    Latency uses only error-free windows, so that an outage does not look like a speed-up.
    """
    previous_day = (
        Window.partitionBy("url").orderBy(unix_date("event_date")).rangeBetween(-1, -1)
    )
    return (
        drop_null_urls(metrics)
        .groupBy("url", _event_date())
        .agg(*latency_totals(has_reliable_latency()), mean_uptime_pct())
        .select("url", "event_date", latency_from_totals(), "mean_uptime_pct")
        .select(
            "*",
            first("avg_latency").over(previous_day).alias("previous_latency"),
            first("mean_uptime_pct").over(previous_day).alias("previous_uptime_pct"),
        )
        .withColumn("latency_ratio", try_divide("avg_latency", "previous_latency"))
    )


def local_hour_profile(metrics: DataFrame, zone: str = MONITOR_ZONE) -> DataFrame:
    """Aggregate each endpoint's latency and uptime by hour of day in ``zone``, across all days."""
    return (
        metrics.groupBy("url", local_hour("start_time", zone).alias("local_hour"))
        .agg(count("*").alias("windows"), *latency_totals(), mean_uptime_pct())
        .select(
            "url", "local_hour", "windows", latency_from_totals(), "mean_uptime_pct"
        )
    )


def host_health(metrics: DataFrame) -> DataFrame:
    """Compute uptime per host and count the minutes in which any, and all, of its urls were down."""
    host = extract_host().alias("host")
    urls = drop_null_urls(metrics).select("url").distinct()
    endpoint_counts = urls.groupBy(host).agg(count("*").alias("endpoints"))

    counts = sum_columns("total_pings", "error_count")
    seen_mask = bit_or("seen")
    any_up_mask = bit_or(clear_bits("seen", "down"))
    minute_masks = {
        "minutes": seen_mask,
        "any_down_minutes": bit_or("down"),
        "all_down_minutes": clear_bits(seen_mask, any_up_mask),
    }
    uptime = uptime_pct(F.sum("total_pings"), F.sum("error_count")).alias("uptime_pct")
    health = (
        hour_masks(metrics, "total_pings", "error_count")
        .groupBy(host, "hour_start")
        .agg(
            *counts,
            *(bit_count(mask).alias(name) for name, mask in minute_masks.items())
        )
        .groupBy("host")
        .agg(*counts, uptime, *sum_columns(*minute_masks))
    )
    return join_null_safe(endpoint_counts, health, ["host"])


def downsample_latency(metrics: DataFrame) -> DataFrame:
    """Return the first, last, minimum and maximum latency per url and hour (M4 downsampling).

    Plotting these four points preserves the shape of the series at that resolution, including spikes.
    """
    latency = col("avg_latency")
    start_time = col("start_time")
    negated_time = -unix_micros(start_time)
    return (
        drop_null_urls(metrics)
        .filter(is_finite(latency))
        .groupBy("url", floor_time(start_time, HOUR).alias("hour_start"))
        .agg(
            count("*").alias("windows"),
            max_by(latency, struct(negated_time, latency)).alias("first_ms"),
            max_by(latency, struct(start_time, latency)).alias("last_ms"),
            F.min(latency).alias("min_ms"),
            min_by(start_time, struct(latency, start_time)).alias("min_at"),
            F.max(latency).alias("max_ms"),
            max_by(start_time, struct(latency, negated_time)).alias("max_at"),
        )
    )


def _event_date() -> Column:
    return utc_date("start_time").alias("event_date")
