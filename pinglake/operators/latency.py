"""Exact latency statistics, excluding failed connections, whose zero latencies would bias the mean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from pinglake.distributed.joins import LookupTable
from pinglake.distributed.quantiles import exact_quantiles, median_and_mad
from pinglake.functions.aggregates import sum_columns
from pinglake.functions.health import SLOW_MS, has_response, has_reliable_latency
from pinglake.functions.times import HOUR, floor_time
from pinglake.operators.minutes import drop_null_urls
from pinglake.workspace import materialize

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Prevents floating-point error from pushing a score that equals the threshold over it.
_SCORE_MARGIN = 1e-6


def latency_percentiles(pings: DataFrame, slow_ms: float = SLOW_MS) -> DataFrame:
    """Compute latency mean, exact percentiles and maximum per url and hour for pings with a response."""
    responses = pings.filter(has_response() & col("timestamp").isNotNull())
    hourly = responses.withColumn("hour_start", floor_time("timestamp", HOUR))
    aggregates = [
        count("*").alias("answered"),
        avg("latency_ms").alias("mean_ms"),
        F.max("latency_ms").alias("max_ms"),
        count_if(col("latency_ms") > slow_ms).alias("slow_pings"),
    ]
    keys = ["url", "hour_start"]
    return exact_quantiles(hourly, keys, "latency_ms", PERCENTILES, aggregates).select(
        *keys, "answered", "mean_ms", *PERCENTILES, "max_ms", "slow_pings"
    )


def latency_outliers(pings: DataFrame, min_score: float = 10) -> DataFrame:
    """Return pings more than ``min_score`` median absolute deviations (MAD) above their url's median.

    Unlike the mean and standard deviation, the median and MAD are robust to the outliers themselves.
    A url with a MAD of 0 cannot be scored and produces no rows.
    """
    responses = (
        drop_null_urls(pings)
        .filter(has_response())
        .select("url", "timestamp", "latency_ms")
    )
    url_stats = median_and_mad(responses, ["url"], "latency_ms").withColumnsRenamed(
        {"median": "median_ms", "deviation": "mad_ms"}
    )
    return (
        LookupTable(materialize(url_stats), ["url"])
        .attach_to(responses)
        .withColumn("score", try_divide(col("latency_ms") - col("median_ms"), "mad_ms"))
        .filter(col("score") > min_score + _SCORE_MARGIN)
    )


def latency_baselines(metrics: DataFrame) -> DataFrame:
    """Compute each url's ping count and ``baseline_ms``, the lower median over error-free windows."""
    valid_windows = drop_null_urls(metrics).filter(
        has_reliable_latency() & (col("avg_latency") > 0)
    )
    quantiles = {"baseline_ms": 0.5}
    baselines = exact_quantiles(
        valid_windows, ["url"], "avg_latency", quantiles, interpolate=False
    )
    return baselines.join(
        metrics.groupBy("url").agg(*sum_columns("total_pings")), "url"
    )


def baseline_breaches(
    pings: DataFrame, baselines: DataFrame, factor: float = 4
) -> DataFrame:
    """Return responses slower than ``factor`` times their baseline. Supports batch and streaming."""
    responses = pings.filter(has_response()).select("url", "timestamp", "latency_ms")
    return (
        LookupTable(materialize(baselines), ["url"], traffic="total_pings")
        .attach_to(responses)
        .drop("total_pings")
        .filter(col("latency_ms") > factor * col("baseline_ms"))
        .withColumn("ratio", col("latency_ms") / col("baseline_ms"))
    )
