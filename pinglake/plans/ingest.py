"""Ingestion jobs that publish pings to the topic and consume them from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, octet_length, rint, struct

from pinglake.maintenance import quarantine
from pinglake.operators import wire
from pinglake.operators.health import with_status
from pinglake.operators.probes import probes_to_pings
from pinglake.sources.lakes import metrics_scan
from pinglake.sources.tables import read_table
from pinglake.sources.topics import EARLIEST, FolderTopic, open_topic
from pinglake.streaming.processor import Processor
from pinglake.streaming.publisher import publish_pings
from pinglake.streaming.sinks import AVAILABLE_NOW_TRIGGER
from pinglake.workspace import new_run_folder


def publish_probe_pings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a ping for every usable probe to the topic ``output``, and read the topic back."""
    pings = probes_to_pings(read_table(spark, data_dir, "probes", spread=True))
    return _publish_and_read_back(pings, output).drop("value")


def republish_raw_lake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the raw lake to the topic ``output``, to replay history through a new processor."""
    return _publish_and_read_back(
        read_table(spark, data_dir, "pings", spread=True), output
    )


def decode_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic record into a typed ping, keeping its partition and offset."""
    messages = read_table(spark, data_dir, "ping_messages", spread=True)
    return wire.decode_pings(messages, keep=["partition_id", "record_offset"])


def quarantine_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid pings and rejected messages to separate tables, and return the rejected rows."""
    messages = read_table(spark, data_dir, "ping_messages", spread=True)
    tables = quarantine.quarantine_messages(
        messages, output or new_run_folder(spark, "quarantine")
    )
    value_bytes = octet_length("value").cast("long")
    return tables.rejected.withColumn("value_bytes", value_bytes).drop("value")


def probes_to_current_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run probes through the topic into both lakes and return each URL's latest closed window."""
    processor = Processor(output or new_run_folder(spark, "end-to-end"))
    topic = FolderTopic(f"{processor.root}/topic")
    publish_pings(
        probes_to_pings(read_table(spark, data_dir, "probes", spread=True)), topic
    )
    processor.run(spark, topic, EARLIEST, AVAILABLE_NOW_TRIGGER)

    metrics_struct = struct("end_time", "avg_latency", "total_pings", "error_count")
    # Probe latencies are multiples of 0.01 ms, and so is their sum. Recovering that exact sum keeps
    # floating-point error from pushing a mean of exactly 300 ms over the threshold.
    scale_factor = col("total_pings") * 100
    return with_status(
        metrics_scan(spark, processor.metrics_lake)
        .groupBy("url")
        .agg(
            count("*").alias("windows"),
            max_by(metrics_struct, "end_time").alias("latest"),
        )
        .select("url", "windows", "latest.*")
        .withColumn(
            "avg_latency", rint(col("avg_latency") * scale_factor) / scale_factor
        )
    )


def _publish_and_read_back(pings: DataFrame, topic_address: str | None) -> DataFrame:
    spark = pings.sparkSession
    topic = open_topic(topic_address or new_run_folder(spark, "topic"))
    publish_pings(pings, topic)
    return wire.parse_published_fields(topic.read(spark))
