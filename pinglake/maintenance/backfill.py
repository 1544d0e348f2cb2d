"""Backfill a stale metrics history with windows recomputed from the raw lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DateType, StringType

from pinglake.distributed.joins import join_null_safe, split_by_keys
from pinglake.operators.metrics import (
    WINDOW_KEY,
    deduplicate_windows,
    completeness_struct,
    window_metrics,
)
from pinglake.schemas import METRICS_SCHEMA, build_schema
from pinglake.sources.lakes import rebalance_by_hour, with_event_date
from pinglake.sources.versioned import VersionedTable
from pinglake.workspace import materialize

# ``action`` records whether a window's metrics were kept as stored, inserted or updated.
METRICS_HISTORY = build_schema(
    METRICS_SCHEMA, action=StringType(), event_date=DateType()
)


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the metrics history table, which has one row per url and window."""
    return VersionedTable(spark, path, METRICS_HISTORY, partition_by="event_date")


def initialize_history(history: VersionedTable, metrics: DataFrame) -> None:
    """Initialize the history from a metrics lake, keeping the most complete row per window."""
    deduplicated = deduplicate_windows(metrics).withColumn("action", lit("kept"))
    history.overwrite(_prepare_date_partitions(deduplicated))


def backfill_history(history: VersionedTable, pings: DataFrame) -> None:
    """Upsert recomputed windows: insert missing ones and update those stored with fewer pings.

    A stored window with at least as many pings is kept, since raw pings may have expired. This also
    makes the merge idempotent. Only date partitions with pings are rewritten, and within them only
    the windows in minutes with pings are shuffled.
    """
    recomputed = materialize(window_metrics(pings))
    affected_minutes = materialize(recomputed.select("start_time").distinct())

    def upsert(existing: DataFrame) -> DataFrame:
        affected, unaffected = split_by_keys(existing, affected_minutes)
        return unaffected.unionByName(
            _prepare_date_partitions(_merge(affected, recomputed))
        )

    history.rewrite(with_event_date(affected_minutes, "start_time"), upsert)


def _merge(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
    old, new = col("old"), col("new")
    joined = join_null_safe(
        existing.select(*WINDOW_KEY, completeness_struct().alias("old"), "action"),
        recomputed.select(*WINDOW_KEY, completeness_struct().alias("new")),
        WINDOW_KEY,
        "full",
    )
    change_type = when(old.isNull(), "inserted").when(
        new.total_pings > old.total_pings, "updated"
    )
    return joined.withColumn(
        "winner", when(change_type.isNull(), old).otherwise(new)
    ).select(*WINDOW_KEY, "winner.*", coalesce(change_type, "action").alias("action"))


def _prepare_date_partitions(windows: DataFrame) -> DataFrame:
    return with_event_date(rebalance_by_hour(windows, "start_time"), "start_time")
