"""Tables that a stream upserts into on every micro-batch.

The table itself is the state, so results are published immediately and late rows are never dropped.
Each batch is first reduced to its changed keys, and only the affected partitions are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from pinglake.functions.aggregates import merged_totals
from pinglake.functions.times import HOUR, period_number
from pinglake.operators.health import with_status
from pinglake.operators.metrics import (
    WINDOW_KEY,
    WINDOW_LENGTH,
    metrics_from_totals,
    window_totals,
)
from pinglake.operators.recent import recent_windows
from pinglake.schemas import METRICS_SCHEMA, TOTALS_SCHEMA, build_schema
from pinglake.sources.versioned import VersionedTable
from pinglake.workspace import cached

# ``event_hour`` is the number of hours since the Unix epoch.
_WINDOW_TOTALS_SCHEMA = build_schema(
    TOTALS_SCHEMA,
    start_time=TimestampType(),
    end_time=TimestampType(),
    url=StringType(),
    event_hour=LongType(),
)


class LiveMetrics:
    """Window metrics that are published immediately and updated as late pings arrive.

    The table is partitioned by hour, so the cost of a batch does not grow with the history.
    """

    def __init__(
        self, spark: SparkSession, path: str, duration: str = WINDOW_LENGTH
    ) -> None:
        self.table = VersionedTable(
            spark, path, _WINDOW_TOTALS_SCHEMA, partition_by="event_hour"
        )
        self.duration = duration

    def apply(self, pings: DataFrame, batch_id: int) -> None:
        """Merge a batch of pings into the window totals, unless the batch is already committed."""
        hour = period_number("start_time", HOUR)
        with cached(
            window_totals(pings, self.duration).withColumn("event_hour", hour)
        ) as updates_df:

            def merge_updates(existing_df: DataFrame) -> DataFrame:
                grouped = existing_df.unionByName(updates_df).groupBy(
                    *WINDOW_KEY, "end_time", "event_hour"
                )
                return grouped.agg(*merged_totals()).hint("rebalance", "event_hour")

            self.table.rewrite(updates_df, merge_updates, batch_id)

    def read(self) -> DataFrame:
        """Read all windows as of the last batch, including open ones."""
        return metrics_from_totals(self.table.read())


class CurrentHealthTable:
    """The latest window per URL, hashed into a fixed number of ``buckets``. URLs never expire."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 8) -> None:
        schema = build_schema(METRICS_SCHEMA, bucket=IntegerType())
        self.table = VersionedTable(spark, path, schema, partition_by="bucket")
        self.buckets = buckets

    def apply(self, metrics: DataFrame, batch_id: int) -> None:
        """Upsert a batch by URL. An older window never replaces a newer one."""
        bucket = pmod(F.hash("url"), lit(self.buckets))
        latest_windows = _get_latest_windows(metrics.select(*METRICS_SCHEMA.names))
        with cached(latest_windows.withColumn("bucket", bucket)) as updates_df:

            def upsert_latest(existing_df: DataFrame) -> DataFrame:
                return _get_latest_windows(existing_df.unionByName(updates_df)).hint(
                    "rebalance", "bucket"
                )

            self.table.rewrite(updates_df, upsert_latest, batch_id)

    def read(self) -> DataFrame:
        """Return the latest window for each URL, with its uptime and status."""
        return with_status(self.table.read().drop("bucket"))


def _get_latest_windows(metrics: DataFrame) -> DataFrame:
    return recent_windows(metrics, 1, by="url").drop("recency")
