"""Replay captured tables through the streaming jobs, one delivery (batch of records) at a time.

A replay reproduces a live job's output using the actual arrival order, including stops and
restarts. Replays always start from scratch, so ``output`` must be a new directory.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from pinglake.distributed.joins import join_null_safe
from pinglake.functions.times import MINUTE, floor_time, period_number
from pinglake.operators.recent import REPORT_COLUMNS
from pinglake.operators.wire import decode_pings
from pinglake.schemas import METRICS_SCHEMA
from pinglake.sources.lakes import metrics_scan, read_raw_lake, read_parquet_or_empty
from pinglake.sources.tables import read_table
from pinglake.sources.topics import EARLIEST, LATEST
from pinglake.streaming.followers import CURRENT_HEALTH, LIVE_METRICS, STATUS_ALERTS
from pinglake.streaming.processor import Processor
from pinglake.streaming.replay import Replay, assign_delivery_number
from pinglake.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    await_writers,
    start_parquet_sink,
)
from pinglake.streaming.windows import ALLOWED_LATENESS
from pinglake.workspace import new_run_folder

_HALF_HOUR = 30 * MINUTE


def stream_processor_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_at: datetime = datetime(2024, 4, 7, 3, tzinfo=UTC),
) -> DataFrame:
    """Stop the processor at ``stop_at``, restart it, and compare its raw and metrics lakes.

    Late pings for windows closed by the first run are written only to the raw lake.
    """
    replay = _replay_topic(
        spark, data_dir, assign_delivery_number("received_at", [stop_at]), output
    )
    processor = Processor(replay.root)
    for delivery in (0, 1):
        replay.deliver(delivery)
        processor.run(spark, replay.topic, EARLIEST, AVAILABLE_NOW_TRIGGER)

    raw_counts = (
        read_raw_lake(spark, processor.raw_lake)
        .groupBy(floor_time("timestamp", MINUTE).alias("start_time"), "url")
        .agg(count("*").alias("raw_rows"))
    )
    metrics = metrics_scan(spark, processor.metrics_lake)
    return join_null_safe(raw_counts, metrics, ["start_time", "url"], "left").select(
        *raw_counts.columns, "total_pings", "error_count", "avg_latency"
    )


def stream_bounded_lateness(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period_s: int = _HALF_HOUR,
    delay: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Build the metrics lake in actual arrival order, dropping late pings for closed windows."""
    replay = _replay_topic(
        spark, data_dir, period_number("received_at", period_s), output
    )
    processor = Processor(replay.root, lateness=delay)
    replay.feed(processor.start_metrics(replay.subscribe()))
    return metrics_scan(spark, processor.metrics_lake)


def stream_from_latest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    starting: str = LATEST,
    attach_at: datetime = datetime(2024, 4, 7, 2, 45, tzinfo=UTC),
    stop_at: datetime = datetime(2024, 4, 7, 3, 15, tzinfo=UTC),
) -> DataFrame:
    """Return the pings read by a consumer that subscribes to a live topic, stops and restarts.

    By default it skips the backlog before ``attach_at``. Messages that arrive while it is
    stopped are read on restart.
    """
    replay = _replay_topic(
        spark,
        data_dir,
        assign_delivery_number("received_at", [attach_at, stop_at]),
        output,
    )
    backlog_delivery, live_delivery, downtime_delivery = range(3)
    table_path = f"{replay.root}/table"
    checkpoint_path = f"{replay.root}/checkpoint"

    def read_ping_stream() -> DataFrame:
        return decode_pings(
            replay.subscribe(starting), keep=["partition_id", "record_offset"]
        )

    replay.deliver(backlog_delivery)
    replay.feed(
        start_parquet_sink(read_ping_stream(), table_path, checkpoint_path),
        [live_delivery],
    )
    replay.deliver(downtime_delivery)
    pings = read_ping_stream()
    await_writers(
        start_parquet_sink(pings, table_path, checkpoint_path, AVAILABLE_NOW_TRIGGER)
    )
    return read_parquet_or_empty(spark, table_path, pings.schema)


def stream_metrics_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period_s: int = _HALF_HOUR,
) -> DataFrame:
    """Publish window metrics immediately and upsert them as late pings arrive."""
    replay = _replay_topic(
        spark, data_dir, period_number("received_at", period_s), output
    )
    replay.feed(LIVE_METRICS.start_on(decode_pings(replay.subscribe()), replay.root))
    return LIVE_METRICS.table(spark, replay.root).read()


def stream_current_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cuts: Sequence[datetime] = (datetime(2024, 4, 6, 22, tzinfo=UTC),),
) -> DataFrame:
    """Stream the metrics lake and maintain a table of each endpoint's current health."""
    replay = _replay_metrics(spark, data_dir, cuts, output)
    replay.feed(CURRENT_HEALTH.start_on(replay.subscribe(), replay.root))
    return (
        CURRENT_HEALTH.table(spark, replay.root)
        .read()
        .select("url", *REPORT_COLUMNS, "status")
    )


def stream_status_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cuts: Sequence[datetime] = (
        datetime(2024, 4, 6, 12, tzinfo=UTC),
        datetime(2024, 4, 6, 22, tzinfo=UTC),
    ),
) -> DataFrame:
    """Emit an alert for each endpoint status change, restarting the query at the last cutoff."""
    replay = _replay_metrics(spark, data_dir, cuts, output)
    before_stop = range(len(cuts))
    after_restart = [len(cuts)]
    for deliveries in (before_stop, after_restart):
        replay.feed(STATUS_ALERTS.start_on(replay.subscribe(), replay.root), deliveries)
    return STATUS_ALERTS.table(spark, replay.root).read()


def _replay_topic(
    spark: SparkSession, data_dir: str, delivery: Column, output: str | None
) -> Replay:
    messages = read_table(spark, data_dir, "ping_messages", spread=True)
    return Replay(messages, delivery, output or new_run_folder(spark, "topic-replay"))


def _replay_metrics(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime], output: str | None
) -> Replay:
    metrics = read_table(spark, data_dir, "metric_windows").select(
        *METRICS_SCHEMA.names
    )
    output_dir = output or new_run_folder(spark, "metrics-replay")
    return Replay(metrics, assign_delivery_number("start_time", cuts), output_dir)
