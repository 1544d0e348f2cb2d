"""Approximate aggregations with error bounds, using sketches that merge across tasks and time."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    log,
    map_from_entries,
    sequence,
    signum,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, LongType, MapType, StringType, TimestampType

from pinglake.functions.health import has_errors, has_response, is_error
from pinglake.functions.times import HOUR, add_seconds, floor_time
from pinglake.operators.latency import PERCENTILES
from pinglake.operators.minutes import drop_null_urls
from pinglake.schemas import build_schema

# ``bins`` maps each bin's representative latency to its ping count.
LATENCY_SUMMARIES_SCHEMA = build_schema(
    url=StringType(), hour_start=TimestampType(), bins=MapType(DoubleType(), LongType())
)

# The rank error of a KLL sketch is about this number divided by its size.
_KLL_SIZE_TIMES_ERROR = 3
# HyperLogLog with 2**14 registers has a standard error of 0.8%.
_HLL_BITS = 14
# The count error of a frequent-items sketch is at most 3.5 / counters of the total.
_COUNTERS_PER_SOURCE = 32
# Pre-merge sketches in groups of this many tasks, so no single task merges an entire scan.
_MERGE_FAN_IN = 1000


def approx_latency_percentiles(
    pings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate latency percentiles of answered pings per url and fleet-wide (null url).

    Uses KLL sketches (Karnin, Lang and Liberty, FOCS 2016). Each estimate is an observed latency
    whose normalized rank error is below ``rank_error`` with 99% confidence.
    """
    sketch_size = math.ceil(_KLL_SIZE_TIMES_ERROR / rank_error)
    merged_sketch = kll_merge_agg_double("sketch", sketch_size)
    estimates = (
        kll_sketch_get_quantile_double(merged_sketch, lit(fraction)).alias(name)
        for name, fraction in PERCENTILES.items()
    )
    return (
        drop_null_urls(pings)
        .filter(has_response())
        .groupBy("url", _merge_group())
        .agg(
            count("*").alias("answered"),
            kll_sketch_agg_double("latency_ms", sketch_size).alias("sketch"),
        )
        .rollup("url")
        .agg(F.sum("answered").alias("answered"), *estimates)
    )


def latency_summaries(pings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Build a latency histogram of answered pings per url and hour, with logarithmic bins.

    Implements DDSketch (Masson et al., VLDB 2019). Every latency is within ``relative_error`` of
    its bin's value. Sketch size is bounded by the latency range regardless of ping count: at 1%,
    about 115 bins per power of ten. Merging summaries adds no further error.
    """
    latency = col("latency_ms")
    gamma = (1 + relative_error) / (1 - relative_error)
    exponent = ceil(log(F.abs(latency)) / math.log(gamma))
    magnitude = F.pow(lit(gamma), col("exponent") - 1) * (1 + relative_error)
    bin_value = coalesce(col("sign") * magnitude, lit(0.0))
    return (
        pings.dropna(subset=["timestamp", "url"])
        .filter(has_response())
        .groupBy(
            "url",
            floor_time("timestamp", HOUR).alias("hour_start"),
            signum(latency).alias("sign"),
            exponent.alias("exponent"),
        )
        .count()
        .groupBy("url", "hour_start")
        .agg(map_from_entries(collect_list(struct(bin_value, "count"))).alias("bins"))
    )


def summary_percentiles(summaries: DataFrame) -> DataFrame:
    """Merge `latency_summaries` per url and per hour to estimate p50 and p95 latency."""
    group_keys = ["level", "url", "hour_start"]
    merged_bins = (
        summaries.select(
            "url", "hour_start", explode("bins").alias("latency_ms", "pings")
        )
        .groupingSets(
            [["url", "latency_ms"], ["hour_start", "latency_ms"]],
            "url",
            "hour_start",
            "latency_ms",
        )
        .agg(
            when(grouping("url") == 1, "hour").otherwise("url").alias("level"),
            F.sum("pings").alias("pings"),
        )
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("latency_ms")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("pings").over(cumulative_window) / F.sum("pings").over(
        full_window
    )
    estimates = (
        F.min(when(col("share") >= PERCENTILES[name], col("latency_ms"))).alias(name)
        for name in ("p50_ms", "p95_ms")
    )
    return (
        merged_bins.withColumn("share", cumulative_share)
        .groupBy(*group_keys)
        .agg(F.sum("pings").alias("answered"), *estimates)
    )


def approx_failing_endpoints(metrics: DataFrame) -> DataFrame:
    """Estimate hourly distinct counts of urls monitored, failing, and failing in the last 24h."""
    # Hash the urls because the sketch ignores empty strings.
    url_hash = xxhash64("url")
    hourly = (
        drop_null_urls(metrics)
        .groupBy(floor_time("start_time", HOUR).alias("hour"))
        .agg(
            count("*").alias("windows"),
            hll_sketch_estimate(hll_sketch_agg(url_hash, _HLL_BITS)).alias("endpoints"),
            hll_sketch_agg(when(has_errors(), url_hash), _HLL_BITS).alias("sketch"),
        )
        .withColumn("failing", hll_sketch_estimate("sketch"))
    )
    # Each hourly sketch feeds 24 rolling windows; the hourly counts apply only to their own hour.
    current_hour_aggs = (
        F.max(when(col("age") == 0, col(name))).alias(name)
        for name in ("windows", "endpoints", "failing")
    )
    return (
        hourly.withColumn("age", explode(sequence(lit(0), lit(23))))
        .groupBy(add_seconds("hour", col("age") * HOUR).alias("hour_start"))
        .agg(
            *current_hour_aggs,
            hll_sketch_estimate(hll_union_agg("sketch")).alias("failing_24h")
        )
        .filter(col("windows").isNotNull())
    )


def frequent_error_sources(pings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the (url, status code) pairs with the most errors, using a frequent-items sketch.

    Every pair with more than ``min_share`` of all errors is reported, and none with under half of
    that. A count is off by at most ``min_share / 9`` of all errors.
    """
    max_sources = math.ceil(1 / min_share)
    num_counters = lit(_COUNTERS_PER_SOURCE * max_sources)
    source_key = concat_ws(" ", "status_code", "url")
    sketch = call_function("approx_top_k_accumulate", source_key, num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    frequent_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * max_sources)
    )
    code_and_url = split("item", " ", 2)
    return (
        drop_null_urls(pings)
        .filter(is_error())
        .groupBy(_merge_group())
        .agg(sketch.alias("sketch"), count("*").alias("errors"))
        # Group by a constant, because a global aggregate would emit a row even for empty input.
        .groupBy(lit("fleet"))
        .agg(merged_sketch.alias("sketch"), F.sum("errors").alias("all_errors"))
        .select(inline(frequent_items), "all_errors")
        .filter(col("count") >= 0.75 * min_share * col("all_errors"))
        .select(
            code_and_url[1].alias("url"),
            code_and_url[0].cast("int").alias("status_code"),
            col("count").alias("errors"),
            "all_errors",
        )
    )


def _merge_group() -> Column:
    return floor(spark_partition_id() / _MERGE_FAN_IN).alias("merge_group")
