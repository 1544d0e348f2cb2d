"""Per-minute aggregates for each endpoint, used by trailing sums and latency models.

Aggregating by minute uses a map-side combine, so a hot url's rows are never all shuffled to one
task. The output is bounded at 1,440 rows per url and day regardless of traffic, which makes it safe
to sort a url's minutes in a single partition afterwards.

Windows with a null url belong to no endpoint and are dropped.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, raise_error, when

from pinglake.functions.columns import ColumnOrName
from pinglake.functions.health import has_reliable_latency
from pinglake.functions.times import MINUTE, add_minutes, period_number


def drop_null_urls(df: DataFrame) -> DataFrame:
    """Drop rows with a null url."""
    return df.filter(col("url").isNotNull())


def aggregate_per_minute(metrics: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by ``url`` and ``start_time``, and add ``minute``, the minutes since the Unix epoch.

    Longer windows cannot be split into minutes, so any duration other than one minute fails the job.
    """
    start = when(col("end_time") == add_minutes("start_time", 1), col("start_time"))
    start = start.otherwise(raise_error("This job needs windows of one minute"))
    per_minute = (
        drop_null_urls(metrics)
        .groupBy("url", start.alias("start_time"))
        .agg(*aggregates)
    )
    return per_minute.withColumn("minute", period_number("start_time", MINUTE))


def error_free_latencies(metrics: DataFrame) -> DataFrame:
    """Compute each url's ``latency_ms`` per minute, using only error-free windows."""
    return aggregate_per_minute(
        metrics.filter(has_reliable_latency()), avg("avg_latency").alias("latency_ms")
    )


def timeline_window() -> WindowSpec:
    """Return a window spec partitioned by url and ordered by minute."""
    return Window.partitionBy("url").orderBy("minute")


def cumulative_window() -> WindowSpec:
    """Return a window spec over a url's minutes up to and including the current row."""
    return timeline_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_sum(column: ColumnOrName, minutes: int) -> Column:
    """Sum ``column`` over a url's last ``minutes`` of event time, including the current minute.

    Spark recomputes a sliding frame for every row. Subtracting two running sums has the same cost
    for any frame size, and is exact for counts.
    """
    expired_frame = timeline_window().rangeBetween(Window.unboundedPreceding, -minutes)
    return F.sum(column).over(cumulative_window()) - coalesce(
        F.sum(column).over(expired_frame), lit(0)
    )
