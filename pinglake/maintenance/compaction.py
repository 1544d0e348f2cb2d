"""Compact a lake's small files into a deduplicated table partitioned by event date.

Each run replaces the whole table atomically and adds files only for the dates that have changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import DateType, LongType

from pinglake.distributed.joins import join_null_safe
from pinglake.distributed.limits import scaled_parallelism
from pinglake.distributed.repeats import deduplicate_by_range
from pinglake.operators.metrics import deduplicate_windows
from pinglake.schemas import METRICS_SCHEMA, PINGS_SCHEMA, build_schema
from pinglake.sources.lakes import rebalance_by_hour, with_event_date
from pinglake.sources.versioned import VersionedTable

COMPACT_METRICS = build_schema(
    METRICS_SCHEMA, versions=LongType(), event_date=DateType()
)
DATED_PINGS = build_schema(PINGS_SCHEMA, event_date=DateType())


def compact_metrics(metrics: DataFrame, path: str) -> VersionedTable:
    """Write deduplicated metrics, keeping the most complete row per window."""
    table = VersionedTable(
        metrics.sparkSession, path, COMPACT_METRICS, partition_by="event_date"
    )
    compacted = rebalance_by_hour(deduplicate_windows(metrics), "start_time")
    table.overwrite(with_event_date(compacted, "start_time"))
    return table


def compact_pings(pings: DataFrame, path: str) -> VersionedTable:
    """Write deduplicated pings. Rows with a null timestamp may be distinct events, so all are kept."""
    pings = pings.select(*PINGS_SCHEMA.names)
    has_timestamp = col("timestamp").isNotNull()
    deduplicated = deduplicate_by_range(
        pings.filter(has_timestamp), ["timestamp", "url"]
    )
    compacted = deduplicated.unionByName(
        rebalance_by_hour(pings.filter(~has_timestamp), "timestamp")
    )
    table = VersionedTable(
        pings.sparkSession, path, DATED_PINGS, partition_by="event_date"
    )
    # A wide shuffle buffers each scan task's output, so large tasks would spill.
    with scaled_parallelism(pings):
        table.overwrite(with_event_date(compacted, "timestamp"))
    return table


def compaction_summary(pings: DataFrame, compacted: DataFrame) -> DataFrame:
    """Return row counts before and after `compact_pings`, and the time range, per date and url."""
    keys = ["event_date", "url"]
    before = (
        with_event_date(pings, "timestamp")
        .groupBy(*keys)
        .agg(count("*").alias("rows_before"))
    )
    after = compacted.groupBy(*keys).agg(
        count("*").alias("rows_after"),
        F.min("timestamp").alias("first_ping"),
        F.max("timestamp").alias("last_ping"),
    )
    return join_null_safe(before, after, keys, "left")
