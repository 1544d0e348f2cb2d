"""Raw lake retention: old pings are archived as hourly aggregates before they are deleted."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from pinglake.distributed.limits import scaled_parallelism
from pinglake.functions.aggregates import (
    latency_from_totals,
    merged_totals,
    ping_totals,
)
from pinglake.functions.times import HOUR, floor_time, period_number
from pinglake.operators.metrics import union_metrics
from pinglake.schemas import PINGS_SCHEMA, TOTALS_SCHEMA, build_schema
from pinglake.sources.lakes import with_event_date
from pinglake.sources.versioned import VersionedTable
from pinglake.sources.versions import WRITE_ID
from pinglake.workspace import materialize

# ``source`` is the ID of the raw lake write that contained the pings.
HOURLY_ARCHIVE_SCHEMA = build_schema(
    TOTALS_SCHEMA,
    url=StringType(),
    hour_start=TimestampType(),
    source=StringType(),
    event_date=DateType(),
)


def hourly_partitioned_lake(spark: SparkSession, path: str) -> VersionedTable:
    """Return a raw lake partitioned by hour, so expiry drops partitions without rewriting rows."""
    return VersionedTable(
        spark, path, build_schema(PINGS_SCHEMA, event_hour=LongType()), "event_hour"
    )


def with_event_hour(df: DataFrame, timestamp_col: str = "timestamp") -> DataFrame:
    """Add ``event_hour``, the number of whole hours from the Unix epoch to ``timestamp_col``."""
    return df.withColumn("event_hour", period_number(timestamp_col, HOUR))


def append_pings(lake: VersionedTable, pings: DataFrame) -> None:
    """Append stored pings to an `hourly_partitioned_lake` without a shuffle.

    A task that spans many hours sorts its entire input, so tasks are sized by rows, not by bytes.
    """
    with scaled_parallelism(pings):
        lake.append(with_event_hour(pings))


def archive_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of hourly totals for expired pings."""
    return VersionedTable(spark, path, HOURLY_ARCHIVE_SCHEMA, partition_by="event_date")


def expire_pings(
    lake: VersionedTable, archive: VersionedTable, cutoff: datetime
) -> None:
    """Archive and then delete pings older than ``cutoff``, which must be a whole UTC hour.

    Totals are keyed by source write ID. If the job fails between the two steps, a retry recomputes
    and deduplicates the same totals, whereas late-arriving pings for an archived hour have a new
    write ID and are added. Pings with a null timestamp never expire.
    """
    if cutoff.timestamp() % HOUR:
        raise ValueError(f"The cutoff must be a whole UTC hour, not {cutoff}")
    is_expired = col("event_hour") < int(cutoff.timestamp()) // HOUR
    expired_pings = (
        lake.read(with_write_id=True)
        .filter(is_expired)
        .withColumnRenamed(WRITE_ID, "source")
    )
    totals = materialize(
        with_event_date(_aggregate_hourly_pings(expired_pings, "source"), "hour_start")
    )

    archive.rewrite(
        totals,
        lambda existing: existing.unionByName(totals).dropDuplicates(
            ["url", "hour_start", "source"]
        ),
    )
    lake.rewrite(with_event_hour(totals, "hour_start"), lambda pings: pings.limit(0))
    lake.purge()


def read_hourly_history(lake: VersionedTable, archive: VersionedTable) -> DataFrame:
    """Return pings, errors and latency per url, hour and ``tier`` (``archived`` or ``raw``)."""
    tiers = union_metrics(
        archive.read().withColumn("tier", lit("archived")),
        _aggregate_hourly_pings(lake.read()).withColumn("tier", lit("raw")),
    )
    keys = ["url", "hour_start", "tier"]
    totals = tiers.groupBy(*keys).agg(*merged_totals())
    return totals.select(*keys, "total_pings", "error_count", latency_from_totals())


def _aggregate_hourly_pings(pings: DataFrame, *keys: str) -> DataFrame:
    hour = floor_time("timestamp", HOUR).alias("hour_start")
    return pings.groupBy("url", hour, *keys).agg(*ping_totals())
