"""Skew handling: separate keys that fit in one task from *hot* keys that must be distributed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from pinglake.distributed.joins import split_by_keys
from pinglake.distributed.limits import task_rows
from pinglake.workspace import materialize

DataFrameTransform = Callable[[DataFrame], DataFrame]


def transform_by_key_size(
    df: DataFrame,
    keys: Sequence[str],
    small: DataFrameTransform,
    crowded: DataFrameTransform,
    size: Column | None = None,
) -> DataFrame:
    """Apply ``crowded`` to rows with hot keys and ``small`` to the rest, then union the results.

    ``small`` only receives keys with at most `task_rows` rows, so it can process each in one task.
    If it pre-aggregates, pass as ``size`` an aggregate that bounds the remaining rows per key.
    """
    size = count("*") if size is None else size
    key_sizes = df.groupBy(*keys).agg(size.alias("_key_rows"))
    hot_keys = materialize(
        key_sizes.filter(col("_key_rows") > task_rows(df.sparkSession))
    )
    if hot_keys.isEmpty():
        return small(df)

    hot_df, small_df = split_by_keys(df, hot_keys.select(*keys))
    return small(small_df).unionByName(crowded(hot_df))
