"""Streaming jobs that process all available rows of a table in the data directory, then stop.

When rerun with the same ``output``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from pinglake.functions.health import ERROR_BUDGET
from pinglake.operators.latency import baseline_breaches, latency_baselines
from pinglake.sources.lakes import metrics_scan, read_raw_lake, read_parquet_or_empty
from pinglake.sources.tables import read_table, stream_table
from pinglake.streaming import windows
from pinglake.streaming.burn_alerts import MAX_BURN_RATE, burn_rate_alerts
from pinglake.streaming.followers import (
    DEDUPLICATED_METRICS,
    ERROR_BURSTS,
    SILENCE_ALERTS,
    LiveTableSpec,
)
from pinglake.streaming.processor import Processor
from pinglake.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    await_writers,
    start_parquet_sink,
)
from pinglake.workspace import new_run_folder


def stream_raw_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all topic messages to a raw lake, including malformed and late messages."""
    processor = Processor(output or new_run_folder(spark, "processor"))
    messages = stream_table(spark, data_dir, "ping_messages", spread=True)
    await_writers(processor.start_raw(messages, AVAILABLE_NOW_TRIGGER))
    return read_raw_lake(spark, processor.raw_lake)


def stream_window_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the topic into one-minute windows and append closed windows to a metrics lake."""
    processor = Processor(output or new_run_folder(spark, "processor"))
    return _populate_metrics_lake(spark, data_dir, processor)


def stream_guarded_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None, max_lead_s: int = 5
) -> DataFrame:
    """Aggregate pings into one-minute windows, correcting for clock skew.

    This prevents a monitor whose clock runs ahead from distorting windows or closing them early.
    """
    processor = Processor(
        output or new_run_folder(spark, "processor"), max_lead_s=max_lead_s
    )
    return _populate_metrics_lake(spark, data_dir, processor)


def stream_five_minute_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    duration: str = "5 minutes",
    delay: str = windows.ALLOWED_LATENESS,
) -> DataFrame:
    """Aggregate the raw lake into longer windows, suited to infrequently probed endpoints."""
    pings = stream_table(spark, data_dir, "pings")
    return _drain_stream_to_table(
        windows.stream_window_metrics(pings, duration, delay), output
    )


def stream_dedup_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate pings redelivered by retries, then aggregate into one-minute windows."""
    return _refresh_live_table(spark, data_dir, DEDUPLICATED_METRICS, output)


def stream_sliding_uptime(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute smoothed live uptime over five-minute windows that slide every minute."""
    return _drain_stream_to_table(
        windows.sliding_uptime(stream_table(spark, data_dir, "pings")), output
    )


def stream_error_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each of an endpoint's error bursts once it has ended."""
    return _refresh_live_table(spark, data_dir, ERROR_BURSTS, output)


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert whenever an endpoint has no pings for more than three minutes."""
    return _refresh_live_table(spark, data_dir, SILENCE_ALERTS, output)


def stream_burn_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: float = ERROR_BUDGET,
    max_rate: float = MAX_BURN_RATE,
) -> DataFrame:
    """Alert when an endpoint's error budget burn rate starts or stops exceeding ``max_rate``."""
    pings = stream_table(spark, data_dir, "pings")
    return _drain_stream_to_table(burn_rate_alerts(pings, budget, max_rate), output)


def stream_baseline_breaches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag live pings whose latency exceeds four times their endpoint's baseline."""
    baselines = latency_baselines(read_table(spark, data_dir, "metric_windows"))
    return _drain_stream_to_table(
        baseline_breaches(stream_table(spark, data_dir, "pings"), baselines), output
    )


def _populate_metrics_lake(
    spark: SparkSession, data_dir: str, processor: Processor
) -> DataFrame:
    messages = stream_table(spark, data_dir, "ping_messages", spread=True)
    await_writers(processor.start_metrics(messages, AVAILABLE_NOW_TRIGGER))
    return metrics_scan(spark, processor.metrics_lake)


def _refresh_live_table(
    spark: SparkSession, data_dir: str, follower: LiveTableSpec, output: str | None
) -> DataFrame:
    """Refresh a live table from its source lake and return its contents."""
    output_dir = output or new_run_folder(spark, "follower")
    follower.run(spark, data_dir, output_dir, AVAILABLE_NOW_TRIGGER)
    return follower.table(spark, output_dir).read()


def _drain_stream_to_table(stream: DataFrame, output: str | None) -> DataFrame:
    """Process all available input, append the results to a Parquet table and return the table."""
    spark = stream.sparkSession
    output_dir = output or new_run_folder(spark, "stream")
    await_writers(
        start_parquet_sink(
            stream,
            f"{output_dir}/table",
            f"{output_dir}/checkpoint",
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return read_parquet_or_empty(spark, f"{output_dir}/table", stream.schema)
