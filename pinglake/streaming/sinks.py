"""Start and stop streaming queries. Each query resumes from its own checkpoint."""

from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pinglake.schemas import METRICS_SCHEMA, PINGS_SCHEMA
from pinglake.session import (
    PARQUET_SETTINGS,
    is_single_machine,
    get_local_mode_defaults,
    scoped_settings,
    filter_unset_settings,
)
from pinglake.sources.filesystem import FileSystem
from pinglake.sources.lakes import with_event_date

# Arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "30 seconds"}``.
Trigger = Mapping[str, str | bool]

# Run indefinitely, starting each micro-batch as soon as the previous one finishes.
DEFAULT_TRIGGER: Trigger = MappingProxyType({"processingTime": "0 seconds"})
# Process all available data, write any finalized output, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})

_STREAM_SETTINGS = {
    **PARQUET_SETTINGS,
    # Emit closed windows without waiting for more input rows.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Merge session windows before the shuffle to avoid sending all of a URL's rows to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a cluster, store state on disk so that open windows from a large backlog cannot fill the heap.
_CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On local disk, Hadoop already writes checksums, and the default file manager spawns several
# processes per rename. Avoiding both overheads cuts the file I/O of a batch commit to a third.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
_POLL_SECONDS = 0.05


def start_parquet_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    event_time_col: str | None = None,
) -> StreamingQuery:
    """Append each row exactly once, partitioned by ``event_date`` if ``event_time_col`` is set."""
    writer = df.writeStream
    if event_time_col:
        writer = with_event_date(df, event_time_col).writeStream.partitionBy(
            "event_date"
        )
    writer = writer.format("parquet").option("path", path)
    return _start_query(df.sparkSession, writer, checkpoint, trigger)


def start_raw_sink(
    pings: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    by_date: bool = False,
) -> StreamingQuery:
    """Append every ping to a raw lake, including malformed and late pings."""
    event_time_col = "timestamp" if by_date else None
    return start_parquet_sink(
        pings.select(*PINGS_SCHEMA.names), path, checkpoint, trigger, event_time_col
    )


def start_metrics_sink(
    metrics: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    by_date: bool = False,
) -> StreamingQuery:
    """Append every closed window to a metrics lake."""
    event_time_col = "start_time" if by_date else None
    return start_parquet_sink(
        metrics.select(*METRICS_SCHEMA.names), path, checkpoint, trigger, event_time_col
    )


def start_foreach_batch_sink(
    df: DataFrame,
    apply: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Call ``apply`` with each micro-batch and its ID. A restart may replay the last batch."""
    return _start_query(
        df.sparkSession, df.writeStream.foreachBatch(apply), checkpoint, trigger
    )


def await_writers(*queries: StreamingQuery, wait_for_all: bool = True) -> None:
    """Wait for all queries to terminate (any one if not ``wait_for_all``), then stop the rest.

    If a query fails, stop the others immediately and raise its exception.
    """
    all_or_any = all if wait_for_all else any
    try:
        while not all_or_any(
            [query.awaitTermination(_POLL_SECONDS) for query in queries]
        ):
            pass
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    defaults = filter_unset_settings(spark, _stream_defaults(spark, checkpoint))
    with scoped_settings(spark, _STREAM_SETTINGS | defaults):
        return writer.trigger(**trigger).start(
            outputMode="append", checkpointLocation=checkpoint
        )


def _stream_defaults(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    if not is_single_machine(spark):
        return _CLUSTER_DEFAULTS
    on_local_disk = FileSystem(spark, checkpoint).is_mounted
    return get_local_mode_defaults(spark) | (
        _LOCAL_DISK_DEFAULTS if on_local_disk else {}
    )
