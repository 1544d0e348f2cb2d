"""Detect change points in each endpoint's mean latency using binary segmentation.

With cumulative sums, a split's gain (cost reduction) depends only on the split point and the
segment boundaries. A typical url is segmented in a single task. A skewed url is never collected in
memory: each pass scores every split of its pending segments with one join and one aggregation. The
gain must exceed a fixed fraction of the series' cost, which bounds the number of passes by the
inverse of that fraction.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    first,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import DoubleType, LongType, TimestampType

from pinglake.distributed.crowding import transform_by_key_size
from pinglake.distributed.in_task import apply_per_key
from pinglake.distributed.joins import LookupTable
from pinglake.functions.display import round_metric
from pinglake.functions.times import minutes_between
from pinglake.operators.minutes import (
    error_free_latencies,
    cumulative_window,
    timeline_window,
)
from pinglake.schemas import build_schema
from pinglake.workspace import materialize

_SEGMENTS_SCHEMA = build_schema(
    first_time=TimestampType(),
    last_time=TimestampType(),
    minutes=LongType(),
    mean_ms=DoubleType(),
)
# Round split scores to this many digits so that floating-point error in the sums cannot break ties.
_TIE_DIGITS = 10


def detect_latency_change_points(
    metrics: DataFrame,
    min_minutes: int = 30,
    min_share: float = 0.1,
    min_saving: float = 1,
) -> DataFrame:
    """Split each url's latency history into segments with a stable mean.

    A segment's cost is its sum of squared deviations. It is split at the earliest point with the
    highest gain, provided both sides keep at least ``min_minutes`` values and the gain exceeds the
    threshold: the larger of ``min_saving`` and ``min_share`` times the whole series' cost.
    """
    params = {
        "min_minutes": min_minutes,
        "min_share": min_share,
        "min_saving": min_saving,
    }

    def segment_small_keys(windows: DataFrame) -> DataFrame:
        series = error_free_latencies(windows).drop("minute")
        return apply_per_key(series, "url", _segment_series, _SEGMENTS_SCHEMA, **params)

    def segment_skewed_keys(windows: DataFrame) -> DataFrame:
        return _segment_distributed(error_free_latencies(windows), **params)

    # However many windows a url has, its series has at most one value per minute.
    max_length = least(
        F.count("*"), minutes_between(F.min("start_time"), F.max("start_time")) + 1
    )
    return transform_by_key_size(
        metrics,
        ["url"],
        small=segment_small_keys,
        crowded=segment_skewed_keys,
        size=max_length,
    )


def _segment_series(
    start_time: np.ndarray,
    latency_ms: np.ndarray,
    min_minutes: int,
    min_share: float,
    min_saving: float,
) -> Iterator[tuple]:
    order = np.argsort(start_time)
    times = start_time[order]
    series = latency_ms[order]
    threshold = max(series.var() * len(series) * min_share, min_saving)

    pending = [(0, len(series))]
    while pending:
        start, end = pending.pop()
        count = end - start
        mean = series[start:end].mean()
        left_counts = np.arange(min_minutes, count - min_minutes + 1)
        cusum = np.cumsum(series[start:end] - mean)[left_counts - 1]
        scores = np.round(
            cusum**2 * count / (left_counts * (count - left_counts)) / threshold,
            _TIE_DIGITS,
        )
        if scores.max(initial=0) > 1:
            split_index = start + int(left_counts[scores.argmax()])
            pending += [(start, split_index), (split_index, end)]
        else:
            yield times[start].item(), times[end - 1].item(), count, mean


def _segment_distributed(
    series: DataFrame, min_minutes: int, min_share: float, min_saving: float
) -> DataFrame:
    # Subtract each url's first latency to keep the cumulative sums small and precise.
    points = materialize(
        series.withColumn("origin", first("latency_ms").over(cumulative_window()))
        .withColumn("index", row_number().over(timeline_window()).cast("long"))
        .withColumn("next_time", lead("start_time").over(timeline_window()))
        .withColumn(
            "sum", F.sum(col("latency_ms") - col("origin")).over(cumulative_window())
        )
    )
    cost = var_pop("latency_ms") * F.count("*")
    segments = materialize(
        points.groupBy("url", "origin").agg(
            greatest(cost * min_share, lit(min_saving)).alias("bar"),
            F.min("start_time").alias("first_time"),
            F.max("start_time").alias("last_time"),
            lit(0).cast("long").alias("index_before"),
            lit(0.0).alias("sum_before"),
            F.count("*").alias("minutes"),
            max_by("sum", "index").alias("total"),
            lit(True).alias("untried"),
        )
    )

    is_pending = col("untried") & (col("minutes") >= 2 * min_minutes)
    while not (
        pending := LookupTable(segments.filter(is_pending).drop("origin"), ["url"])
    ).is_empty:
        splits = _find_best_splits(pending.attach_to(points), min_minutes)
        segments = materialize(_split_segments(segments, splits))

    mean = col("origin") + col("total") / col("minutes")
    return segments.withColumn("mean_ms", mean).select("url", *_SEGMENTS_SCHEMA.names)


def _find_best_splits(points: DataFrame, min_minutes: int) -> DataFrame:
    """Return the best qualifying split for each segment that has one."""
    count, total = col("minutes"), col("total")
    left_count = col("index") - col("index_before")
    left_total = col("sum") - col("sum_before")
    imbalance = left_total * count - total * left_count
    gain = try_divide(imbalance * imbalance / count, left_count * (count - left_count))
    score = round_metric(try_divide(gain, "bar"), _TIE_DIGITS)
    left_fields = left_count.alias("minutes"), left_total.alias("total")
    split = struct(*left_fields, "start_time", "next_time")
    return (
        points.filter(
            left_count.between(min_minutes, count - min_minutes) & (score > 1)
        )
        .groupBy("url", "index_before")
        .agg(max_by(split, struct(score, -left_count)).alias("cut"))
    )


def _split_segments(segments: DataFrame, splits: DataFrame) -> DataFrame:
    """Replace each segment that has a split with its two children, and mark the rest as final."""

    def segment_struct(**overrides: Column) -> Column:
        return struct(
            *(overrides.get(name, col(name)).alias(name) for name in segments.columns)
        )

    split = col("cut")
    left = segment_struct(
        last_time=split.start_time, minutes=split.minutes, total=split.total
    )
    right = segment_struct(
        first_time=split.next_time,
        index_before=col("index_before") + split.minutes,
        sum_before=col("sum_before") + split.total,
        minutes=col("minutes") - split.minutes,
        total=col("total") - split.total,
    )
    finalized = segment_struct(untried=lit(False))
    next_segments = when(split.isNull(), array(finalized)).otherwise(array(left, right))
    return segments.join(splits, ["url", "index_before"], "left").select(
        inline(next_segments)
    )
