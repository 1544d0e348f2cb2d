"""Summary statistics for an entire metrics lake."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    inline,
    lit,
    nanvl,
    stddev_samp,
    struct,
    try_multiply,
    when,
)

from pinglake.distributed.limits import task_rows
from pinglake.distributed.quantiles import quantiles_by_histogram, quantiles_by_sort
from pinglake.functions.columns import is_finite
from pinglake.functions.display import format_metric
from pinglake.functions.health import uptime_pct

_TIME_COLUMNS = ("start_time", "end_time")
_COUNT_COLUMNS = ("total_pings", "error_count")
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def overall_uptime(metrics: DataFrame) -> DataFrame:
    """Return one row with the window count and unweighted mean uptime, numeric and formatted."""
    overall = metrics.agg(
        count("*").alias("windows"), avg(uptime_pct()).alias("uptime_pct")
    )
    return overall.withColumn("uptime_text", format_metric("uptime_pct", 2, "%"))


def describe_metrics(metrics: DataFrame) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles.

    Nulls and NaNs are skipped. Timestamps are cast to epoch seconds and get a null ``std``.
    """
    columns = [*_TIME_COLUMNS, "avg_latency", *_COUNT_COLUMNS]
    numeric_df = metrics.select(
        *(nanvl(col(name).cast("double"), lit(None)).alias(name) for name in columns)
    )
    stats = numeric_df.agg(array(*map(_summary_stats, columns)).alias("all")).select(
        inline("all")
    )
    return stats.join(_compute_quartiles(numeric_df), "column_name", "left").select(
        "column_name", "value_count", "mean", "std", "minimum", *_QUARTILES, "maximum"
    )


def latency_histogram(metrics: DataFrame, width_ms: int = 50) -> DataFrame:
    """Count windows per mean-latency bucket. Null and non-finite latencies share a null bucket."""
    lower_bound = try_multiply(floor(col("avg_latency") / width_ms), lit(width_ms))
    bucket = when(is_finite("avg_latency"), lower_bound).alias("bucket_ms")
    return metrics.groupBy(bucket).agg(count("*").alias("windows"))


def _summary_stats(name: str) -> Column:
    return struct(
        lit(name).alias("column_name"),
        count(name).alias("value_count"),
        avg(name).alias("mean"),
        (lit(None) if name in _TIME_COLUMNS else stddev_samp(name)).alias("std"),
        F.min(name).alias("minimum"),
        F.max(name).alias("maximum"),
    )


def _compute_quartiles(numeric_df: DataFrame) -> DataFrame:
    def unpivot_columns(*columns: str, discrete: bool) -> DataFrame:
        values = numeric_df.unpivot([], list(columns), "column_name", "value").dropna(
            subset="value"
        )
        return values.withColumn("discrete", lit(discrete))

    # Timestamps and counts have low cardinality, so only latencies need a multi-pass search.
    discrete_values = unpivot_columns(*_TIME_COLUMNS, *_COUNT_COLUMNS, discrete=True)
    values = discrete_values.union(unpivot_columns("avg_latency", discrete=False))
    keys = ["column_name"]
    if numeric_df.count() <= task_rows(numeric_df.sparkSession):
        return quantiles_by_sort(values, keys, "value", _QUARTILES)
    return quantiles_by_histogram(
        values, keys, "value", _QUARTILES, discrete=col("discrete")
    )
