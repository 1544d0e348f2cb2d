"""Deduplication for tables in which most rows are unique."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from pinglake.distributed.crowding import transform_by_key_size
from pinglake.distributed.limits import compute_num_tasks

# Use enough buckets that one only exceeds the task row limit when a single value dominates it.
_BUCKETS_PER_TASK = 16


def deduplicate_by_range(
    df: DataFrame, range_cols: Sequence[str], max_rows: float = math.inf
) -> DataFrame:
    """Deduplicate ``df`` into range partitions of about `task_rows` rows, or ``max_rows`` if fewer.

    A plain ``distinct`` holds a scan task's entire input in memory for map-side aggregation. That
    only helps for hot keys in ``range_cols``, so all other rows are shuffled first and deduplicated
    afterwards. ``df`` is scanned several times, so pass a stored or cached table.
    """
    num_tasks = compute_num_tasks(df, max_rows)
    other_cols = [name for name in df.columns if name not in range_cols]

    def shuffle_then_deduplicate(subset: DataFrame) -> DataFrame:
        return (
            subset.drop("_bucket").repartitionByRange(num_tasks, *range_cols).distinct()
        )

    def deduplicate_then_shuffle(subset: DataFrame) -> DataFrame:
        return (
            subset.drop("_bucket")
            .distinct()
            .repartitionByRange(*range_cols, *other_cols)
        )

    if num_tasks == 1:
        return shuffle_then_deduplicate(df)
    bucketed = df.withColumn(
        "_bucket", pmod(xxhash64(*range_cols), _BUCKETS_PER_TASK * num_tasks)
    )
    return transform_by_key_size(
        bucketed, ["_bucket"], shuffle_then_deduplicate, deduplicate_then_shuffle
    )
