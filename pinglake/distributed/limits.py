"""Size thresholds for choosing an execution strategy. They never affect results."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from pinglake.session import (
    SHUFFLE_PARTITIONS_SETTING,
    scoped_settings,
    get_shuffle_partitions,
)

TASK_ROWS_SETTING = "spark.pinglake.taskRows"
SORT_ROWS_SETTING = "spark.pinglake.sortRows"
BROADCAST_BYTES_SETTING = "spark.pinglake.broadcastBytes"

_SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"


def task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task. A key with more is a *hot* key."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(1_000_000)))


def get_max_sort_rows(spark: SparkSession) -> int:
    """Return the row limit for one merge or sort, where a task holds several copies of each row."""
    return int(spark.conf.get(SORT_ROWS_SETTING, str(250_000)))


def compute_num_tasks(df: DataFrame, max_rows: float = math.inf) -> int:
    """Count ``df`` and return the fewest tasks that stay within `task_rows` and ``max_rows``."""
    return max(1, math.ceil(df.count() / min(task_rows(df.sparkSession), max_rows)))


def scaled_parallelism(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily raise scan and shuffle parallelism to at least `compute_num_tasks` for ``df``.

    Spark still coalesces small shuffle partitions and never splits a Parquet row group.
    """
    spark = df.sparkSession
    num_tasks = compute_num_tasks(df)
    scan_tasks = (
        spark.conf.get(_SCAN_TASKS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    settings = {
        _SCAN_TASKS_SETTING: str(max(int(scan_tasks), num_tasks)),
        SHUFFLE_PARTITIONS_SETTING: str(max(get_shuffle_partitions(spark), num_tasks)),
    }
    return scoped_settings(spark, settings)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, of a table to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 * 1024 * 1024)))
