"""Export the metrics history for tools that read files sequentially."""

from pyspark.sql import DataFrame

from pinglake.operators.recent import with_chronological_position
from pinglake.session import (
    SHUFFLE_PARTITIONS_SETTING,
    scoped_settings,
    get_shuffle_partitions,
)
from pinglake.sources.lakes import read_parquet_or_empty, write_parquet

# Spark pads part numbers to five digits, so file names beyond this limit would sort out of order.
_MAX_FILES = 100_000


def export_history(metrics: DataFrame, path: str) -> DataFrame:
    """Number all windows, write them to files whose names sort by time, and read them back."""
    spark = metrics.sparkSession
    num_files = min(get_shuffle_partitions(spark), _MAX_FILES)
    with scoped_settings(spark, {SHUFFLE_PARTITIONS_SETTING: str(num_files)}):
        history = with_chronological_position(metrics)
    write_parquet(history, path)
    return read_parquet_or_empty(spark, path, history.schema)
