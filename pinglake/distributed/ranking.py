"""Top-N selection and global row numbering without a single-task sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from pinglake.workspace import materialize

_MAP_SIDE_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def top_n_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    n: int,
    keys: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows, overall or per key, with a 1-based row number in column ``name``.

    Each input partition is reduced to its top ``n`` first, so no task gets all rows of a hot key.
    """

    def keep_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(name, row_number).filter(col(name) <= n)

    if not keys:
        top_df = df.orderBy(*order_by).limit(n)
        return top_df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    if n >= int(df.sparkSession.conf.get(_MAP_SIDE_LIMIT_SETTING)):
        # Spark only applies the map-side limit automatically when n is below its threshold.
        with_partition_id = df.withColumn("_source", spark_partition_id())
        df = keep_top_n(with_partition_id, *keys, "_source").drop("_source")
    return keep_top_n(df, *keys)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Add consecutive 1-based row numbers, with output partitions in the same sort order.

    The input is range-sorted once and checkpointed. Each row number is the index within its
    partition plus the sizes of all earlier ones, so only one count per partition is collected.
    """
    # Break ties by source partition so that a long run of equal rows can span several ranges.
    with_partition_id = df.withColumn("_source", spark_partition_id())
    sorted_df = materialize(
        with_partition_id.orderBy(*order_by, "_source").drop("_source")
    )

    partition_sizes = dict(sorted_df.groupBy(spark_partition_id()).count().collect())
    offsets = [1]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))

    offset = from_json(lit(str(offsets)), "array<bigint>")[spark_partition_id()]
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return sorted_df.select((offset + row_index).alias(name), "*")
