"""Lag-style window operations that support keys too large to sort in a single task."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    last,
    lit,
    max_by,
    pmod,
    try_subtract,
    when,
)

from pinglake.distributed.joins import LookupTable
from pinglake.distributed.limits import get_max_sort_rows, task_rows
from pinglake.workspace import materialize


class BlockedRows(NamedTuple):
    """Rows with a ``_block`` column: the block's start position, or null for an unsplit key."""

    rows: DataFrame
    is_cut: bool
    # Whether any block is still oversized because all its rows have the same position.
    has_heaps: bool
    n_rows: int


def with_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    values: Mapping[str, Column],
    merge: Sequence[Column] = (),
) -> DataFrame:
    """Add a column per entry in ``values`` with its last non-null value in the key's earlier rows.

    ``position`` is an integer that orders rows within a key; negate it to look ahead. If positions
    are not unique, pass ``merge`` aggregates to reduce each position to one row first.

    Hot keys are split by position into blocks that are sorted independently. A lookup table with
    one row per block carries the last values across block boundaries. The number of sort tasks
    scales with the row count.
    """
    blocked_df, is_split, has_oversized_blocks, n_rows = split_into_blocks(
        df.withColumn("_position", position), keys
    )
    # Omit _block when it is constant, as it would prevent Spark from reusing the shuffle.
    value_cols = list(values)
    block_keys = [*keys, "_block"] if is_split else list(keys)
    # The merge and the sort share one shuffle, unless oversized blocks need pre-aggregation.
    reuse_shuffle = bool(merge) and not has_oversized_blocks

    def prepare_values(subset: DataFrame) -> DataFrame:
        if reuse_shuffle:
            subset = _repartition_by_block(subset, block_keys, n_rows)
        if merge:
            subset = subset.groupBy(*block_keys, "_position").agg(*merge)
        return subset.withColumns(dict(values))

    partitioned_df = (
        prepare_values(blocked_df)
        if reuse_shuffle
        else _repartition_by_block(prepare_values(blocked_df), block_keys, n_rows)
    )
    result = _fill_from_preceding_rows(
        partitioned_df, block_keys, "_position", value_cols
    )
    if is_split:
        carryover_cols = {name: f"_handed_{name}" for name in value_cols}
        carryover_df = _get_block_carryover(
            prepare_values(blocked_df.dropna(subset="_block")), keys, value_cols
        )
        result = (
            LookupTable(carryover_df.withColumnsRenamed(carryover_cols), block_keys)
            .attach_to(result, "left", balanced=True)
            .withColumns(
                {name: coalesce(name, carryover_cols[name]) for name in value_cols}
            )
            .drop(*carryover_cols.values())
        )
    return result.drop("_block", "_position")


def split_into_blocks(df: DataFrame, keys: Sequence[str]) -> BlockedRows:
    """Split large keys by ``_position`` into blocks within `task_rows` and `get_max_sort_rows`.

    Oversized blocks are split into ranges averaging half the row limit and then recounted, so only
    dense ranges are split further.
    """
    block_keys = [*keys, "_block"]
    max_rows = min(task_rows(df.sparkSession), get_max_sort_rows(df.sparkSession))
    position = col("_position")
    low = F.min("_position")
    high = F.max("_position")
    num_ranges = ceil(2 * count("*") / max_rows)
    width = greatest(ceil((high.cast("decimal(20, 0)") - low + 1) / num_ranges), lit(1))
    block_start = greatest(try_subtract(position, pmod(position, "_width")), "_low")
    is_oversized = col("_rows") > max_rows
    is_splittable = is_oversized & col("_width").isNotNull()

    df = df.withColumn("_block", lit(None).cast("long"))
    is_split = False
    while True:
        block_stats = materialize(
            df.groupBy(*block_keys).agg(
                count("*").alias("_rows"),
                low.alias("_low"),
                when(low < high, width.try_cast("long")).alias("_width"),
            )
        )
        n_rows, n_oversized, n_splittable = block_stats.agg(
            F.sum("_rows"), count_if(is_oversized), count_if(is_splittable)
        ).first()
        if not n_splittable:
            return BlockedRows(df, is_split, n_oversized > 0, n_rows or 0)
        joined = LookupTable(
            block_stats.filter(is_splittable).drop("_rows"), block_keys
        ).attach_to(df, "left")
        df = joined.withColumn("_block", coalesce(block_start, "_block")).drop(
            "_low", "_width"
        )
        is_split = True


def _repartition_by_block(
    df: DataFrame, block_keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by block, targeting half of `get_max_sort_rows` rows per task.

    By default, Spark sizes tasks by compressed bytes, which can put millions of rows in one task.
    """
    spark = df.sparkSession
    if n_rows <= get_max_sort_rows(spark):
        return df.repartition(*block_keys)
    num_tasks = max(
        math.ceil(2 * n_rows / get_max_sort_rows(spark)),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_tasks, *block_keys)


def _get_block_carryover(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return, for each block, the last non-null values from the key's preceding blocks."""

    def last_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), col("_position"))).alias(name)

    last_values = df.groupBy(*keys, "_block").agg(*map(last_non_null, value_cols))
    return materialize(
        _fill_from_preceding_rows(last_values, keys, "_block", value_cols)
    )


def _fill_from_preceding_rows(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_by: str,
    value_cols: Sequence[str],
) -> DataFrame:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in value_cols}
    )
