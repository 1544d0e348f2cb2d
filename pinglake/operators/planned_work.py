"""Uptime excluding the maintenance periods scheduled for an endpoint or its host.

Periods can overlap or be open-ended, so they are not joined directly to metric windows. They are
first reduced to the few spans that overlap each day on which a url has windows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    explode,
    flatten,
    lit,
    size,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from pinglake.distributed.joins import LookupTable
from pinglake.functions.aggregates import mean_uptime_pct
from pinglake.functions.columns import ascii_lower
from pinglake.functions.health import uptime_pct
from pinglake.functions.times import DAY, MINUTE, period_number, utc_date
from pinglake.functions.urls import extract_host
from pinglake.operators.minutes import drop_null_urls
from pinglake.workspace import stage

_UNBOUNDED_END = 2**63 - 1


def uptime_outside_maintenance(metrics: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute mean uptime per url and date, both including and excluding maintenance.

    A window is excluded if a period for its url or host overlaps the minute in which it starts.
    Host matching is ASCII case-insensitive. Empty or reversed periods are ignored.
    """
    keys = ["url", "event_date"]
    windows = drop_null_urls(metrics).withColumn("event_date", utc_date("start_time"))
    target_dates = stage(
        windows.select(*keys)
        .distinct()
        .select("*", _explode_targets(col("url"), extract_host()))
    )
    maintenance_spans = stage(
        LookupTable(
            stage(_daily_spans(periods, target_dates)), ["target", "event_date"]
        )
        .attach_to(target_dates)
        .groupBy(*keys)
        .agg(flatten(collect_list("spans")).alias("spans"))
    )

    def contains_start_minute(span: Column) -> Column:
        return period_number("start_time", MINUTE).between(span["first"], span["last"])

    in_maintenance = col("excused")
    return (
        LookupTable(maintenance_spans, keys)
        .attach_to(windows, "left")
        .withColumn("excused", exists("spans", contains_start_minute).eqNullSafe(True))
        .groupBy(*keys)
        .agg(
            count("*").alias("windows"),
            count_if(in_maintenance).alias("excused_windows"),
            mean_uptime_pct(),
            avg(when(~in_maintenance, uptime_pct())).alias("outside_uptime_pct"),
        )
    )


def _daily_spans(periods: DataFrame, target_dates: DataFrame) -> DataFrame:
    """Collect each target's minute ``spans`` that start on or carry over into each date."""
    keys = ["target", "event_date"]
    first_minute = col("first")
    last_minute = col("last")
    inclusive_end = timestamp_micros(unix_micros("ends_at") - 1)
    spans_by_start = (
        periods.filter(col("ends_at").isNull() | (col("starts_at") < col("ends_at")))
        .select(
            _explode_targets(col("url"), ascii_lower("host")),
            utc_date("starts_at").alias("event_date"),
            period_number("starts_at", MINUTE).alias("first"),
            coalesce(period_number(inclusive_end, MINUTE), lit(_UNBOUNDED_END)).alias(
                "last"
            ),
        )
        .groupBy(*keys, first_minute)
        .agg(F.max(last_minute).alias("last"))
    )
    target_window = Window.partitionBy("target").orderBy("event_date")
    max_prior_end = F.max("reach").over(
        target_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_span = struct(
        lit(-_UNBOUNDED_END).alias("first"), max_prior_end.alias("last")
    )
    day_start = unix_date("event_date").cast("long") * (DAY // MINUTE)
    return (
        spans_by_start.unionByName(target_dates.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            collect_set(struct(first_minute, last_minute)).alias("spans"),
            F.max(last_minute).alias("reach"),
        )
        .withColumn("spans", array_append("spans", carryover_span))
        .select(
            *keys,
            F.filter("spans", lambda span: span["last"] >= day_start).alias("spans")
        )
        .filter(size("spans") > 0)
    )


def _explode_targets(url: Column, host: Column) -> Column:
    """Explode url and host into ``target`` join keys, prefixed to avoid collisions. Skip nulls."""
    prefixed_keys = array(concat(lit("url "), url), concat(lit("host "), host))
    return explode(array_compact(prefixed_keys)).alias("target")
