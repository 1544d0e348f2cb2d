"""Audit jobs for the monitoring system itself: the monitors, the topic and the lakes."""

from pyspark.sql import DataFrame, SparkSession

from pinglake.operators import lake_audit, monitors, topic_audit
from pinglake.sources.tables import read_metrics_with_files, read_table


def true_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much uptime is overstated when timeouts and non-JSON responses yield no ping."""
    return monitors.true_availability(
        read_table(spark, data_dir, "probes", spread=True)
    )


def health_body_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the component states in each endpoint's health responses and when they occurred."""
    return monitors.health_body_states(read_table(spark, data_dir, "probes"))


def probe_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each monitor run probed at its configured interval."""
    probes = read_table(spark, data_dir, "probes")
    return monitors.probe_cadence(probes, read_table(spark, data_dir, "monitor_starts"))


def monitor_disagreement(
    spark: SparkSession, data_dir: str, quorum: int = 3
) -> DataFrame:
    """Find monitors that report failures when most other monitors of the same endpoint do not."""
    return monitors.monitor_disagreement(read_table(spark, data_dir, "probes"), quorum)


def silent_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all monitored endpoints, flagging those whose displayed status is stale or missing."""
    monitor_starts = read_table(spark, data_dir, "monitor_starts")
    return monitors.silent_endpoints(
        monitor_starts, read_table(spark, data_dir, "metric_windows")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsets missing from the topic, which the processor silently skips."""
    return topic_audit.topic_offset_gaps(read_table(spark, data_dir, "ping_messages"))


def wire_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the topic's messages and when it first appeared."""
    return topic_audit.wire_schema_drift(
        read_table(spark, data_dir, "ping_messages", spread=True)
    )


def clock_skew(spark: SparkSession, data_dir: str, delay_s: int = 60) -> DataFrame:
    """Report clock skew per url. Event times ahead of the broker can close all windows early."""
    messages = read_table(spark, data_dir, "ping_messages", spread=True)
    return topic_audit.clock_skew(messages, delay_s)


def lateness_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the worst-case dropped pings for each candidate watermark delay."""
    return topic_audit.lateness_by_delay(
        read_table(spark, data_dir, "ping_messages", spread=True)
    )


def outage_detection_delay(
    spark: SparkSession, data_dir: str, delay_s: int = 60
) -> DataFrame:
    """Measure each outage's detection delay and flag outages missed because of late data."""
    messages = read_table(spark, data_dir, "ping_messages", spread=True)
    return topic_audit.outage_detection_delay(messages, delay_s)


def lake_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file in the metrics lake to help diagnose a stale dashboard."""
    metrics, files = read_metrics_with_files(spark, data_dir)
    return lake_audit.audit_lake_files(files, metrics)


def raw_lake_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, duplicates and invalid values in each endpoint's raw pings."""
    return lake_audit.raw_lake_quality(read_table(spark, data_dir, "pings"))


def reconcile_lakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between the metrics lake and the raw lake."""
    pings = read_table(spark, data_dir, "pings")
    return lake_audit.reconcile_lakes(
        pings, read_table(spark, data_dir, "metric_windows")
    )


def url_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find endpoints whose history is split because monitors use different variants of the url."""
    return lake_audit.find_url_aliases(read_table(spark, data_dir, "metric_windows"))
