"""Read the metrics lake with normalized window end times, for time-series jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, least, when

from pinglake.distributed.joins import LookupTable
from pinglake.functions.times import add_minutes, utc_date
from pinglake.sources.tables import read_table
from pinglake.workspace import materialize


def read_metric_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``metric_windows`` table and apply `normalize_window_ends`."""
    return normalize_window_ends(read_table(spark, data_dir, "metric_windows"))


def normalize_window_ends(metrics: DataFrame) -> DataFrame:
    """Reset each window to one minute, unless its ``end_time`` is consistent across the lake.

    The processor uses the same window boundaries for all URLs, so an end time is valid if all
    windows with that start share it and no other window that day starts in between. Any other end
    time comes from a corrupt row, which must not extend one unhealthy minute over hours.
    """
    agreed_end = col("agreed_end")
    default_end = add_minutes("start_time", 1)
    day_window = Window.partitionBy(utc_date("start_time")).orderBy("start_time")
    next_start = lead("start_time").over(day_window)
    non_default_ends = materialize(
        metrics.groupBy("start_time")
        .agg(
            when(F.min("end_time") == F.max("end_time"), F.max("end_time")).alias(
                "agreed_end"
            )
        )
        .withColumn("is_clear", least(agreed_end, next_start) == agreed_end)
        .filter(
            col("is_clear")
            & (agreed_end > col("start_time"))
            & (agreed_end != default_end)
        )
        .drop("is_clear")
    )
    end_lookup = LookupTable(non_default_ends, ["start_time"])
    if end_lookup.is_empty:
        return metrics.withColumn("end_time", default_end)
    joined_df = end_lookup.attach_to(metrics, "left")
    return joined_df.withColumn("end_time", coalesce(agreed_end, default_end)).drop(
        "agreed_end"
    )
