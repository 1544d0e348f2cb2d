"""Score each window for anomalies against its endpoint's baseline for that time of day.

Three signals are compared with a profile per url and local hour: log-scaled latency, log-scaled
traffic and error rate. Latency is taken only from error-free windows, because failures distort it.

A profile is the median of that hour's statistics across days, so it captures daily seasonality but
is robust to a single bad day. The url's overall median profile is added as a prior with the weight
of one day, which stabilizes short histories.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    hypot,
    lit,
    log1p,
    median,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from pinglake.distributed.joins import LookupTable
from pinglake.functions.health import has_reliable_latency
from pinglake.functions.times import HOUR, MONITOR_ZONE, local_hour, period_number
from pinglake.schemas import METRICS_SCHEMA
from pinglake.workspace import materialize

# Minimum standard deviation per signal, so that jitter on a stable endpoint is not flagged.
_NOISE_FLOORS = {"latency": 0.05, "traffic": 0.1, "errors": 0.02}


def build_baseline_profiles(
    metrics: DataFrame, time_zone: str = MONITOR_ZONE
) -> DataFrame:
    """Return ``<signal>_mean`` and ``<signal>_std`` for each signal, per url and ``local_hour``.

    Windows are pre-aggregated, so the medians process only one row per url and calendar hour.
    """
    moments = (
        agg_func(signal).alias(f"{name}_{suffix}")
        for name, signal in _signal_columns().items()
        for suffix, agg_func in (("mean", avg), ("std", stddev_pop))
    )
    hourly_stats = materialize(
        _with_local_hour(metrics, time_zone)
        .groupBy("url", "local_hour", period_number("start_time", HOUR).alias("hour"))
        .agg(*moments)
        .drop("hour")
    )
    prior = _aggregate_median_profile(hourly_stats, "url").withColumn(
        "local_hour", explode("local_hours")
    )
    stats_with_prior = hourly_stats.unionByName(prior.drop("local_hours"))
    return _aggregate_median_profile(stats_with_prior, "url", "local_hour").drop(
        "local_hours"
    )


def score_windows(
    metrics: DataFrame, profiles: DataFrame, time_zone: str = MONITOR_ZONE
) -> DataFrame:
    """Return every window with each signal's z-score against its profile, as ``<signal>_z``.

    ``score`` is the Euclidean norm of the three z-scores, and ``cause`` names the signal with the
    largest magnitude. A signal that is missing from the window or its profile contributes 0.
    """
    z_scores = {
        f"{name}_z": (signal - col(f"{name}_mean")) / col(f"{name}_std")
        for name, signal in _signal_columns().items()
    }
    abs_z_scores = {name: zeroifnull(F.abs(f"{name}_z")) for name in _NOISE_FLOORS}
    max_abs_z = greatest(*abs_z_scores.values())
    causes = (
        when((abs_z == max_abs_z) & (abs_z > 0), name)
        for name, abs_z in abs_z_scores.items()
    )
    return (
        LookupTable(materialize(profiles), ["url", "local_hour"])
        .attach_to(_with_local_hour(metrics, time_zone), "left")
        .withColumns(z_scores)
        .select(
            *METRICS_SCHEMA.names,
            *z_scores,
            sqrt(sum(abs_z * abs_z for abs_z in abs_z_scores.values())).alias("score"),
            coalesce(*causes).alias("cause"),
        )
    )


def compute_anomaly_scores(
    metrics: DataFrame, time_zone: str = MONITOR_ZONE
) -> DataFrame:
    """Score a metrics history against baseline profiles built from the same data."""
    return score_windows(
        metrics, build_baseline_profiles(metrics, time_zone), time_zone
    )


def _signal_columns() -> dict[str, Column]:
    return {
        "latency": when(has_reliable_latency(), asinh("avg_latency")),
        "traffic": log1p("total_pings"),
        "errors": try_divide("error_count", "total_pings"),
    }


def _aggregate_median_profile(hourly_stats: DataFrame, *keys: str) -> DataFrame:
    """Return each group's median of means, the median spread around it, and its ``local_hours``."""
    medians = {}
    agg_exprs = [collect_set("local_hour").alias("local_hours")]
    for name, noise_floor in _NOISE_FLOORS.items():
        mean_col = f"{name}_mean"
        std_col = f"{name}_std"
        median_col = f"{name}_centre"
        medians[median_col] = median(mean_col).over(Window.partitionBy(*keys))
        spread = median(hypot(std_col, col(mean_col) - col(median_col)))
        agg_exprs += [
            F.max(median_col).alias(mean_col),
            greatest(spread, lit(noise_floor)).alias(std_col),
        ]
    return hourly_stats.withColumns(medians).groupBy(*keys).agg(*agg_exprs)


def _with_local_hour(metrics: DataFrame, time_zone: str) -> DataFrame:
    return metrics.withColumn("local_hour", local_hour("start_time", time_zone))
