"""Incrementally update live tables from the lakes of a running processor."""

from collections.abc import Callable, Mapping
from types import MappingProxyType
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pinglake.session import scoped_settings
from pinglake.sources.tables import stream_table
from pinglake.streaming.deduplication import SMALL_SCAN_TASKS, DeduplicatedMetrics
from pinglake.streaming.live_tables import CurrentHealthTable, LiveMetrics
from pinglake.streaming.sessions import ErrorBursts, SilenceAlerts
from pinglake.streaming.sinks import (
    DEFAULT_TRIGGER,
    Trigger,
    await_writers,
    start_foreach_batch_sink,
)
from pinglake.streaming.status_alerts import StatusAlerts


class LiveTable(Protocol):
    """A table updated from the micro-batches of a stream."""

    def apply(self, batch: DataFrame, batch_id: int, /) -> None:
        """Apply one micro-batch. Replaying a batch is a no-op."""

    def read(self) -> DataFrame:
        """Read the table as of the last batch."""


class LiveTableSpec(NamedTuple):
    """A live table definition: its source ``lake`` in a data folder, factory and scan settings."""

    lake: str
    open_table: Callable[[SparkSession, str], LiveTable]
    scan_settings: Mapping[str, str] = MappingProxyType({})

    def table(self, spark: SparkSession, root: str) -> LiveTable:
        """Open the table under ``root``. It can be read while a stream updates it."""
        return self.open_table(spark, f"{root}/table")

    def start(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str,
        trigger: Trigger = DEFAULT_TRIGGER,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start streaming from the lake, resuming from the checkpoint under ``root``."""
        stream = stream_table(
            spark, data_dir, self.lake, files_per_batch=files_per_batch
        )
        return self.start_on(stream, root, trigger)

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str,
        trigger: Trigger = DEFAULT_TRIGGER,
        files_per_batch: int | None = None,
    ) -> None:
        """Call `start` and await termination. Spark rereads the scan settings for each batch."""
        with scoped_settings(spark, self.scan_settings):
            await_writers(self.start(spark, data_dir, root, trigger, files_per_batch))

    def start_on(
        self, stream: DataFrame, root: str, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Like `start`, but consume any stream that has the lake's columns."""
        table = self.table(stream.sparkSession, root)
        return start_foreach_batch_sink(
            stream, table.apply, f"{root}/checkpoint", trigger
        )


LIVE_METRICS = LiveTableSpec("pings", LiveMetrics)
DEDUPLICATED_METRICS = LiveTableSpec("pings", DeduplicatedMetrics, SMALL_SCAN_TASKS)
ERROR_BURSTS = LiveTableSpec("pings", ErrorBursts)
SILENCE_ALERTS = LiveTableSpec("pings", SilenceAlerts)
CURRENT_HEALTH = LiveTableSpec("metric_windows", CurrentHealthTable)
STATUS_ALERTS = LiveTableSpec("metric_windows", StatusAlerts)

LIVE_TABLE_SPECS = {
    "metrics": LIVE_METRICS,
    "deduplicated": DEDUPLICATED_METRICS,
    "bursts": ERROR_BURSTS,
    "silences": SILENCE_ALERTS,
    "health": CURRENT_HEALTH,
    "alerts": STATUS_ALERTS,
}
