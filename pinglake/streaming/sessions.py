"""Session-based alerts for error bursts and for inactivity after a URL's last ping.

Both sessionize pings by URL. A session closes when the maximum event time across all URLs is far
enough past its end, so it needs no further ping from its own URL. Its state is then evicted.

Spark watermarks have millisecond precision and start at the Unix epoch, but a session can end at
any microsecond of any year. The few open sessions are therefore stored in a state table and merged
with each micro-batch.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import LongType, StringType, TimestampType

from pinglake.functions.aggregates import sum_columns
from pinglake.functions.health import NO_CONNECTION_CODE, is_error
from pinglake.schemas import build_schema
from pinglake.sources.lakes import read_parquet_or_empty, write_parquet_if_absent
from pinglake.sources.versioned import VersionedTable
from pinglake.workspace import cached

_SESSIONS_SCHEMA = build_schema(
    url=StringType(),
    first=TimestampType(),
    last=TimestampType(),
    pings=LongType(),
    no_connection=LongType(),
)
_ONE_MICROSECOND = timedelta(microseconds=1)
_DELAY = timedelta(minutes=1)


class Sessions:
    """Group each URL's pings that are at most ``gap`` apart into sessions stored under ``path``.

    A session is emitted once any ping is at least ``close_after`` later than its last ping. A late
    ping is dropped if a session ending at its timestamp would already have been emitted.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta, close_after: timedelta
    ) -> None:
        self.open_sessions = VersionedTable(spark, f"{path}/open", _SESSIONS_SCHEMA)
        self._spark = spark
        self._closed = f"{path}/closed"
        self._gap_micros = gap // _ONE_MICROSECOND
        self._wait_micros = close_after // _ONE_MICROSECOND

    def apply(self, pings: DataFrame, batch_id: int) -> None:
        """Append newly closed sessions, then evict them from state. Idempotent per ``batch_id``."""
        stored_sessions = self.open_sessions.read()
        on_time_pings = pings.dropna(subset="url").filter(
            self._is_open("timestamp", after=stored_sessions)
        )
        partial_sessions = _build_partial_sessions(
            on_time_pings, self._gap_micros
        ).unionByName(stored_sessions)
        with cached(_merge_sessions(partial_sessions, self._gap_micros)) as sessions:
            is_open = self._is_open("last", after=sessions)
            write_parquet_if_absent(
                sessions.filter(~is_open), f"{self._closed}/batch={batch_id}"
            )
            self.open_sessions.overwrite(sessions.filter(is_open), batch_id)

    def read(self) -> DataFrame:
        """Return all closed sessions."""
        return read_parquet_or_empty(self._spark, self._closed, _SESSIONS_SCHEMA)

    def _is_open(self, timestamp_col: str, after: DataFrame) -> Column:
        (max_event_micros,) = after.agg(F.max(unix_micros("last"))).first()
        micros = unix_micros(timestamp_col)
        return (
            micros.isNotNull()
            if max_event_micros is None
            else micros > max_event_micros - self._wait_micros
        )


class ErrorBursts(Sessions):
    """Emit one row per closed burst: a sequence of a URL's errors at most ``gap`` apart.

    Successful pings are ignored: they neither end a burst nor advance event time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: timedelta = timedelta(minutes=2),
        delay: timedelta = _DELAY,
    ) -> None:
        super().__init__(spark, path, gap, gap + delay)

    def apply(self, pings: DataFrame, batch_id: int) -> None:
        super().apply(pings.filter(is_error()), batch_id)

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .toDF("url", "first_error", "last_error", "errors", "no_connection")
        )


class SilenceAlerts(Sessions):
    """Emit one alert each time a URL has no pings for longer than ``timeout`` in event time.

    A hung service or a failed monitor produces no errors, so it would otherwise go undetected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        timeout: timedelta = timedelta(minutes=3),
        delay: timedelta = _DELAY,
    ) -> None:
        # Add one microsecond because a ping exactly at the deadline is still on time.
        super().__init__(spark, path, timeout, timeout + delay + _ONE_MICROSECOND)

    def read(self) -> DataFrame:
        alert_at = timestamp_micros(unix_micros("last") + self._gap_micros)
        return (
            super()
            .read()
            .select("url", "last", alert_at)
            .toDF("url", "last_ping", "alert_at")
        )


def _build_partial_sessions(pings: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate pings map-side by URL and by time buckets too short to span a session gap."""
    micros = unix_micros("timestamp")
    return (
        pings.groupBy("url", micros - pmod(micros, lit(gap_micros + 1)))
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            count("*").alias("pings"),
            count_if(col("status_code") == NO_CONNECTION_CODE).alias("no_connection"),
        )
        .select(*_SESSIONS_SCHEMA.names)
    )


def _merge_sessions(partial_sessions: DataFrame, gap_micros: int) -> DataFrame:
    url_window = Window.partitionBy("url").orderBy("first")
    max_previous_end = F.max("last").over(
        url_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "starts", unix_micros("first") - unix_micros(max_previous_end) > gap_micros
        )
        .withColumn("session", count_if("starts").over(url_window))
        .groupBy("url", "session")
        .agg(F.min("first"), F.max("last"), *sum_columns("pings", "no_connection"))
        .drop("session")
        .toDF(*_SESSIONS_SCHEMA.names)
    )
