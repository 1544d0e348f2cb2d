"""Hourly rollups per endpoint, updated in place and retained after their source data expires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    lit,
    map_values,
    max_by,
    struct,
    try_divide,
)
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, TimestampType

from pinglake.functions.aggregates import (
    latency_from_totals,
    latency_totals,
    sum_columns,
)
from pinglake.functions.health import uptime_pct
from pinglake.functions.times import HOUR, floor_time, utc_date
from pinglake.operators.lake_audit import filter_readable_files, filter_windows_by_files
from pinglake.operators.metrics import union_metrics
from pinglake.operators.sketches import LATENCY_SUMMARIES_SCHEMA, latency_summaries
from pinglake.schemas import TOTALS_SCHEMA, build_schema
from pinglake.sources.lakes import rebalance_by_hour
from pinglake.sources.versioned import VersionedTable
from pinglake.workspace import materialize

_SUMS_SCHEMA = build_schema(
    TOTALS_SCHEMA, windows=LongType(), uptime_sum=DoubleType(), uptime_count=LongType()
)
_KEY_TYPES = {
    "url": StringType(),
    "hour_start": TimestampType(),
    "event_date": DateType(),
}
_LEDGER_SCHEMA = build_schema(file_id=LongType(), run=LongType())
# Maximum number of file IDs in an IN filter; larger sets use a join.
_MOST_NAMED_FILES = 10_000


def update_latency_summaries(pings: DataFrame, path: str) -> VersionedTable:
    """Upsert the `latency_summaries` of a raw lake, preserving hours that it no longer contains.

    A stored summary is replaced only by one with more pings, so a few late arrivals for an expired
    hour cannot overwrite it.
    """
    schema = build_schema(LATENCY_SUMMARIES_SCHEMA, event_date=DateType())
    table = VersionedTable(pings.sparkSession, path, schema, partition_by="event_date")
    updates = materialize(
        latency_summaries(pings).withColumn("event_date", utc_date("hour_start"))
    )
    sample_count = aggregate(
        map_values("bins"), lit(0).cast("long"), lambda acc, x: acc + x
    )
    most_complete_bins = max_by("bins", struct(sample_count, "is_stored")).alias("bins")

    def upsert(existing: DataFrame) -> DataFrame:
        combined = union_metrics(existing.withColumn("is_stored", lit(True)), updates)
        return rebalance_by_hour(
            combined.groupBy(*_KEY_TYPES).agg(most_complete_bins), "hour_start"
        )

    table.rewrite(updates, upsert)
    return table


class HourlyRollup:
    """A table of hourly sums under ``path``, with a ledger for exactly-once file processing.

    A run first records its files in the ledger and then merges them under the same run ID. If it
    fails in between, the next run finds the ledger ahead of the table and completes that merge.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.hours = VersionedTable(
            spark,
            f"{path}/hours",
            build_schema(_SUMS_SCHEMA, **_KEY_TYPES),
            "event_date",
        )
        self.ledger = VersionedTable(spark, f"{path}/ledger", _LEDGER_SCHEMA)

    def update(self, metrics: DataFrame, files: DataFrame) -> None:
        """Merge the windows from readable files in the listing that are not yet in the ledger."""
        self._merge_last_run(metrics)
        readable_files = filter_readable_files(files).select("file_id")
        new_files = materialize(
            readable_files.join(self.ledger.read(), "file_id", "left_anti")
        )
        if not new_files.isEmpty():
            run_id = self.ledger.current().batch_id + 1
            self.ledger.append(
                new_files.withColumn("run", lit(run_id).cast("long")), run_id
            )
            self._merge_last_run(metrics)

    def read(self) -> DataFrame:
        """Return window, ping and error counts, mean latency and mean uptime per url and hour."""
        return self.hours.read().select(
            "url",
            "hour_start",
            "windows",
            "total_pings",
            "error_count",
            latency_from_totals(),
            try_divide("uptime_sum", "uptime_count").alias("mean_uptime_pct"),
        )

    def _merge_last_run(self, metrics: DataFrame) -> None:
        run_id = self.ledger.current().batch_id
        if run_id <= self.hours.current().batch_id:
            return
        files = self.ledger.read().filter(col("run") == run_id)
        increments = materialize(
            _aggregate_hourly_windows(_filter_windows_by_file_ids(metrics, files))
        )

        def merge_increments(existing: DataFrame) -> DataFrame:
            merged = (
                existing.unionByName(increments)
                .groupBy(*_KEY_TYPES)
                .agg(*sum_columns(*_SUMS_SCHEMA.names))
            )
            return rebalance_by_hour(merged, "hour_start")

        self.hours.rewrite(increments, merge_increments, run_id)


def _filter_windows_by_file_ids(metrics: DataFrame, files: DataFrame) -> DataFrame:
    """Like `filter_windows_by_files`, but use an IN filter for small sets to enable file pruning."""
    file_ids = [file.file_id for file in files.take(_MOST_NAMED_FILES + 1)]
    if len(file_ids) > _MOST_NAMED_FILES:
        return filter_windows_by_files(metrics, files)
    return metrics.filter(col("file_id").isin(file_ids))


def _aggregate_hourly_windows(windows: DataFrame) -> DataFrame:
    return (
        windows.groupBy("url", floor_time("start_time", HOUR).alias("hour_start"))
        .agg(
            *sum_columns("total_pings", "error_count"),
            *latency_totals(),
            count("*").alias("windows"),
            F.sum(uptime_pct()).alias("uptime_sum"),
            count(uptime_pct()).alias("uptime_count"),
        )
        .withColumn("event_date", utc_date("hour_start"))
    )
