"""Jobs that compact, backfill, roll up, expire and export the lakes. Inputs are never modified."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pinglake.maintenance import backfill, compaction, export, retention
from pinglake.maintenance.rollups import HourlyRollup
from pinglake.operators.lake_audit import filter_readable_files, filter_windows_by_files
from pinglake.sources.tables import read_metrics_with_files, read_table
from pinglake.sources.versioned import VersionedTable, list_stale_folders
from pinglake.workspace import new_run_folder

_log = logging.getLogger(__name__)


def chronological_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the metrics history as numbered rows, in files whose names sort chronologically."""
    metrics = read_table(spark, data_dir, "metric_windows")
    return export.export_history(metrics, output or new_run_folder(spark, "export"))


def compact_metrics_lake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the metrics lake's readable files into date partitions, deduplicating windows."""
    metrics, files = read_metrics_with_files(spark, data_dir)
    readable_df = filter_windows_by_files(metrics, filter_readable_files(files))
    path = output or new_run_folder(spark, "compact-metrics")
    return _vacuum_table(compaction.compact_metrics(readable_df, path)).read()


def compact_raw_lake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the raw lake into deduplicated date partitions and report before/after row counts."""
    pings = read_table(spark, data_dir, "pings")
    table = compaction.compact_pings(
        pings, output or new_run_folder(spark, "compact-pings")
    )
    return compaction.compaction_summary(pings, _vacuum_table(table).read())


def backfill_metrics_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill a lagging metrics history by upserting windows recomputed from the raw lake."""
    history = backfill.history_table(spark, output or new_run_folder(spark, "history"))
    if not history.exists():
        backfill.initialize_history(
            history, read_table(spark, data_dir, "metric_windows")
        )
    backfill.backfill_history(history, read_table(spark, data_dir, "pings"))
    return _vacuum_table(history).read().drop("event_date")


def expire_raw_pings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = datetime(2024, 4, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Replace pings before ``cutoff`` with hourly aggregates in a working copy of the raw lake."""
    root = output or new_run_folder(spark, "retention")
    lake = retention.hourly_partitioned_lake(spark, f"{root}/raw")
    archive = retention.archive_table(spark, f"{root}/archive")
    if not lake.exists():
        retention.append_pings(lake, read_table(spark, data_dir, "pings"))
    retention.expire_pings(lake, archive, cutoff)
    return retention.read_hourly_history(_vacuum_table(lake), archive)


def incremental_hourly_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_at: datetime = datetime(2024, 4, 6, 21, 35, tzinfo=UTC),
) -> DataFrame:
    """Build an hourly rollup from files modified before ``first_run_at``, then merge the rest."""
    rollup = HourlyRollup(spark, output or new_run_folder(spark, "hourly"))
    metrics, files = read_metrics_with_files(spark, data_dir)
    rollup.update(metrics, files.filter(col("modified_at") < first_run_at))
    rollup.update(metrics, files)
    return rollup.read()


def _vacuum_table(table: VersionedTable) -> VersionedTable:
    """Purge this run's own superseded data and warn about stale folders left by earlier runs."""
    table.purge()
    if stale_folders := list_stale_folders(table.spark, table.path):
        _log.warning(
            "'pinglake stale %s' lists %d folders that can go",
            table.path,
            len(stale_folders),
        )
    return table
