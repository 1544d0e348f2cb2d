"""Exact quantiles for groups of any size.

Groups are counted first, and each small group is sorted in a single task. Large groups use
iterative histogram refinement: an initial histogram locates the bin containing each target rank,
and each later pass subdivides those bins and keeps the ones containing a target rank, until each
holds one distinct value. These passes shuffle only histograms, never the input rows.

Values must not be null or NaN. Quantile ``p`` is linearly interpolated at position ``p * (n - 1)``
of the sorted values. With ``interpolate=False``, the lower of the two adjacent values is used.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    exists,
    floor,
    get,
    lit,
    log1p,
    rint,
    signum,
    size,
    sort_array,
    transform,
    when,
    width_bucket,
)

from pinglake.distributed.crowding import transform_by_key_size
from pinglake.distributed.joins import LookupTable, join_null_safe
from pinglake.distributed.limits import task_rows
from pinglake.workspace import materialize, stage

# Initial bins have a relative width of 0.1%. Later passes split a bin into equal-width sub-bins.
_INITIAL_BIN_WIDTH = 0.001
_NUM_BINS = 4096
_MEDIAN = 0.5


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    aggregates: Sequence[Column] = (),
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per group with the ``aggregates`` and requested quantiles of ``value_col``."""

    def compute_by_sort(subset: DataFrame) -> DataFrame:
        return quantiles_by_sort(
            subset, keys, value_col, probabilities, aggregates, interpolate
        )

    def compute_by_histogram(subset: DataFrame) -> DataFrame:
        subset = stage(subset)
        quantiles = quantiles_by_histogram(
            subset, keys, value_col, probabilities, interpolate
        )
        if not aggregates:
            return quantiles
        return join_null_safe(subset.groupBy(*keys).agg(*aggregates), quantiles, keys)

    return transform_by_key_size(
        df.select(*keys, value_col),
        keys,
        small=compute_by_sort,
        crowded=compute_by_histogram,
    )


def median_and_mad(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``median`` and median absolute deviation (``deviation``)."""
    median = col("median")

    def compute_by_sort(subset: DataFrame) -> DataFrame:
        deviations = transform("_sorted", lambda x: F.abs(x - median))
        return (
            subset.groupBy(*keys)
            .agg(_collect_sorted(value_col).alias("_sorted"))
            .withColumn("median", _quantile_from_sorted("_sorted", _MEDIAN))
            .withColumn("_distances", sort_array(deviations))
            .select(
                *keys,
                median,
                _quantile_from_sorted("_distances", _MEDIAN).alias("deviation"),
            )
        )

    def compute_by_histogram(subset: DataFrame) -> DataFrame:
        subset = stage(subset)
        medians = materialize(
            quantiles_by_histogram(subset, keys, value_col, {"median": _MEDIAN})
        )
        with_median = LookupTable(medians, keys).attach_to(subset)
        deviations = with_median.withColumn(value_col, F.abs(col(value_col) - median))
        return quantiles_by_histogram(
            deviations, [*keys, "median"], value_col, {"deviation": _MEDIAN}
        )

    return transform_by_key_size(
        df.select(*keys, value_col),
        keys,
        small=compute_by_sort,
        crowded=compute_by_histogram,
    )


def quantiles_by_sort(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    aggregates: Sequence[Column] = (),
    interpolate: bool = True,
) -> DataFrame:
    """Compute `exact_quantiles` by sorting. Every group must be known to fit in a single task."""
    quantiles = {
        name: _quantile_from_sorted("_sorted", p, interpolate)
        for name, p in probabilities.items()
    }
    groups = df.groupBy(*keys).agg(
        *aggregates, _collect_sorted(value_col).alias("_sorted")
    )
    return groups.withColumns(quantiles).drop("_sorted")


def quantiles_by_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    interpolate: bool = True,
    discrete: Column | bool = False,
) -> DataFrame:
    """Compute exact quantiles by histogram refinement, for groups expected to be large.

    ``discrete`` flags groups known to have low cardinality. Their distinct values are counted in
    the first pass, and they are skipped in later passes.
    """
    df = df.withColumn("_value", col(value_col).cast("double"))
    discrete = lit(discrete)
    positions = {
        name: _position(col("_total"), p, interpolate)
        for name, p in probabilities.items()
    }
    ranks = array(
        *(round_fn(pos) for pos in positions.values() for round_fn in (floor, ceil))
    )
    has_target_rank = exists(ranks, _bin_contains_rank)
    is_unresolved = col("_low") < col("_high")

    bins = materialize(_build_initial_bins(df, keys, discrete).filter(has_target_rank))
    while not (pending := LookupTable(bins.filter(is_unresolved), keys)).is_empty:
        refined = _refine_bins(pending.attach_to(df.filter(~discrete)), keys).filter(
            has_target_rank
        )
        bins = materialize(bins.filter(~is_unresolved).unionByName(refined))

    def value_at(rank: Column) -> Column:
        return F.max(when(_bin_contains_rank(rank), col("_low")))

    quantiles = (
        _interpolate_between_ranks(value_at, pos).alias(name)
        for name, pos in positions.items()
    )
    return bins.groupBy(*keys, "_total").agg(*quantiles).drop("_total")


def _collect_sorted(value_col: str) -> Column:
    return sort_array(collect_list(col(value_col).cast("double")))


def _quantile_from_sorted(
    array_col: str, probability: float, interpolate: bool = True
) -> Column:
    position = _position(size(array_col), probability, interpolate)
    return _interpolate_between_ranks(
        lambda rank: get(array_col, rank.cast("int")), position
    )


def _position(count: Column, probability: float, interpolate: bool) -> Column:
    """Return the zero-based position of a quantile among ``count`` sorted values."""
    position = (count - 1) * float(probability)
    return position if interpolate else floor(position)


def _interpolate_between_ranks(
    value_at: Callable[[Column], Column], position: Column
) -> Column:
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    weight = position - floor(position)
    return when(lower == upper, lower).otherwise((1 - weight) * lower + weight * upper)


def _bin_contains_rank(rank: Column) -> Column:
    """Return whether a bin contains ``rank``. ``_below`` counts the values before the bin."""
    return (rank >= col("_below")) & (rank < col("_below") + col("_size"))


def _build_initial_bins(
    df: DataFrame, keys: Sequence[str], discrete: Column
) -> DataFrame:
    """Bin each group's ``_total`` values on a log scale, or by exact value if ``discrete``."""
    value = col("_value")
    log_bin = signum(value) * rint(log1p(F.abs(value)) / _INITIAL_BIN_WIDTH)
    group_window = Window.partitionBy(*keys)
    bins = _histogram(df, keys, _bin=when(discrete, value).otherwise(log_bin))
    return bins.withColumns(
        {
            "_total": F.sum("_size").over(group_window),
            "_below": F.sum("_size").over(group_window.orderBy("_low")) - col("_size"),
        }
    )


def _refine_bins(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each bin into sub-bins. ``df`` contains the input rows joined to their group's bins."""
    value = col("_value")
    low = col("_low")
    high = col("_high")
    fits_in_task = col("_size") <= task_rows(df.sparkSession)
    # Put each endpoint in its own bin to guarantee that the range shrinks on every pass.
    is_singleton_bin = fits_in_task | (value == low) | (value == high)
    bins = _histogram(
        df.filter(value.between(low, high)),
        [*keys, "_total", "_below"],
        _single=when(is_singleton_bin, value),
        _bin=width_bucket(value, low, high, lit(_NUM_BINS)),
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*keys, "_below").orderBy("_low")
    )
    return bins.withColumn("_below", col("_below") + cumulative_count - col("_size"))


def _histogram(df: DataFrame, keys: Sequence[str], **bins: Column) -> DataFrame:
    """Return each bin's row count (``_size``), minimum (``_low``) and maximum (``_high``)."""
    bounds = F.min("_value").alias("_low"), F.max("_value").alias("_high")
    bin_stats = (
        df.withColumns(bins)
        .groupBy(*keys, *bins)
        .agg(F.count("*").alias("_size"), *bounds)
    )
    return bin_stats.drop(*bins)
