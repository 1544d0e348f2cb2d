"""Lake audits: file contents, data quality and reconciliation of the raw and metrics lakes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    when,
    xxhash64,
)

from pinglake.distributed.joins import LookupTable, join_null_safe
from pinglake.distributed.ranking import with_global_row_number
from pinglake.functions.aggregates import sum_columns
from pinglake.functions.times import minutes_between
from pinglake.functions.urls import canonical_url
from pinglake.operators.metrics import union_metrics, window_metrics
from pinglake.operators.minutes import drop_null_urls
from pinglake.schemas import PINGS_SCHEMA, FILE_STATE_WHOLE
from pinglake.workspace import materialize, stage


def filter_readable_files(files: DataFrame) -> DataFrame:
    """Return the readable files in a listing."""
    return files.filter(col("file_state") == FILE_STATE_WHOLE)


def filter_windows_by_files(metrics: DataFrame, files: DataFrame) -> DataFrame:
    """Return the windows stored in the listed files."""
    return metrics.join(files, "file_id", "left_semi")


def audit_lake_files(files: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rank files from newest to oldest, with content statistics and lag behind the latest window.

    Dashboards read only the newest files, so they stall when those are empty, corrupt or stale.
    """
    file_stats = metrics.groupBy("file_id").agg(
        lit(FILE_STATE_WHOLE).alias("file_state"),
        count("*").alias("row_count"),
        count_distinct("url").alias("endpoints"),
        F.min("end_time").alias("oldest_end"),
        F.max("end_time").alias("newest_end"),
    )
    files_with_stats = files.join(file_stats, ["file_id", "file_state"], "left")
    ranked = with_global_row_number(
        files_with_stats, [desc("modified_at"), asc("file_id")], name="recency"
    )
    latest_end = ranked.agg(F.max("newest_end")).scalar()
    return ranked.fillna(0, ["row_count", "endpoints"]).select(
        "file_id",
        "file_state",
        "recency",
        "row_count",
        "endpoints",
        "oldest_end",
        "newest_end",
        minutes_between("newest_end", latest_end).alias("minutes_behind"),
    )


def raw_lake_quality(pings: DataFrame) -> DataFrame:
    """Count nulls, negative latencies, duplicates and timestamps with conflicting rows per url."""
    quality_checks = {
        "null_timestamp": col("timestamp").isNull(),
        "null_status": col("status_code").isNull(),
        "null_latency": col("latency_ms").isNull(),
        "null_db_status": col("db_status").isNull(),
        "negative_latency": col("latency_ms") < 0,
    }
    profile = pings.groupBy("url").agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ),
    )
    has_conflict = col("timestamp").isNotNull() & (col("variants") > 1)
    duplicate_stats = (
        _find_duplicate_candidates(pings)
        .groupBy(*PINGS_SCHEMA.names)
        .agg(count("*").alias("copies"))
        .groupBy("url", "timestamp")
        .agg(
            F.sum(col("copies") - 1).alias("repeated_rows"),
            count("*").alias("variants"),
        )
        .groupBy("url")
        .agg(
            *sum_columns("repeated_rows"),
            count_if(has_conflict).alias("conflicting_instants"),
        )
    )
    return join_null_safe(profile, duplicate_stats, ["url"], "left").fillna(0)


def reconcile_lakes(pings: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compare both lakes' counts for each url and minute in either, with the result in ``verdict``.

    The two writers consume the topic independently, so they can start at different offsets, and only
    the raw lake accepts late pings. Duplicate windows are compared using their most complete row.
    """
    counts = struct(
        col("total_pings").alias("pings"), col("error_count").alias("errors")
    )
    raw, stored = col("raw"), col("stored")
    match_status = (
        when(stored.isNull(), "raw_only")
        .when(raw.isNull(), "metrics_only")
        .when(raw == stored, "match")
        .otherwise("differs")
    )
    combined = union_metrics(
        window_metrics(pings).select("url", "start_time", counts.alias("raw")),
        metrics.select("url", "start_time", counts.alias("stored")),
    )
    return (
        combined.groupBy("url", "start_time")
        .agg(
            F.max(raw).alias("raw"),
            F.max(stored).alias("stored"),
            count(stored).alias("rows"),
        )
        .select(
            "url",
            "start_time",
            raw.pings.alias("raw_pings"),
            raw.errors.alias("raw_errors"),
            col("rows").alias("stored_rows"),
            stored.pings.alias("stored_pings"),
            stored.errors.alias("stored_errors"),
            match_status.alias("verdict"),
        )
    )


def find_url_aliases(metrics: DataFrame) -> DataFrame:
    """Find urls that share a `canonical_url`, with the time each was first and last seen.

    Urls are matched exactly everywhere else, so each alias has its own history and status.
    """
    urls = stage(
        drop_null_urls(metrics)
        .groupBy("url")
        .agg(
            count("*").alias("windows"),
            F.min("start_time").alias("first_seen"),
            F.max("end_time").alias("last_seen"),
        )
        .withColumn("canonical_url", canonical_url())
    )
    alias_counts = urls.groupBy("canonical_url").agg(count("*").alias("spellings"))
    return (
        LookupTable(alias_counts.filter(col("spellings") > 1), ["canonical_url"])
        .attach_to(urls)
        .select(
            "canonical_url", "spellings", "url", "windows", "first_seen", "last_seen"
        )
    )


def _find_duplicate_candidates(pings: DataFrame) -> DataFrame:
    """Return pings that share a url and timestamp, plus rare false positives from hash collisions.

    Most pings have a unique key, and shuffling only the hashes is enough to rule them out.
    """
    hashed = pings.withColumn("instant", xxhash64("url", "timestamp"))
    duplicate_hashes = (
        hashed.groupBy("instant").count().filter(col("count") > 1).drop("count")
    )
    return (
        LookupTable(materialize(duplicate_hashes), ["instant"])
        .attach_to(hashed)
        .drop("instant")
    )
