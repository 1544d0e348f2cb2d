"""The ping topic, backed by either Kafka or a folder.

Both implementations publish a DataFrame with a binary ``value`` column and return rows matching
`pinglake.schemas.MESSAGES_SCHEMA`.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import LongType, StructType

from pinglake.schemas import MESSAGES_SCHEMA, build_schema
from pinglake.sources.filesystem import FileSystem, make_staging_path
from pinglake.sources.lakes import read_parquet_or_empty, write_parquet
from pinglake.sources.tables import batch_limit_options

EARLIEST, LATEST = START_POSITIONS = ("earliest", "latest")

# Partition column holding the sequence number of each delivery (published batch) in a folder.
DELIVERY = "delivery"

_KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    """An append-only log of messages."""

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def subscribe(
        self, spark: SparkSession, checkpoint: str, starting_offsets: str = LATEST
    ) -> DataFrame:
        """Read the topic as a stream.

        ``starting_offsets`` applies only to the first run: ``latest`` skips the backlog and
        ``earliest`` reads it. Later runs resume from ``checkpoint``.
        """


def open_topic(address: str, batch_size: int | None = None) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name`` or at a folder path.

    ``batch_size`` limits each micro-batch, in records for Kafka and in files for a folder.
    """
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address, files_per_batch=batch_size)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}servers/topic, got {address!r}")
    return KafkaTopic(servers, name, records_per_batch=batch_size)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. The session requires Spark's ``spark-sql-kafka-0-10`` connector.

    By default, a stream continues if unread records have expired.
    ``records_per_task`` splits a hot partition's backlog across tasks. ``records_per_batch``
    splits a stream's backlog into micro-batches, which limits the number of open windows.
    """

    servers: str
    name: str
    fail_on_data_loss: bool = False
    records_per_task: int = 1_000_000
    records_per_batch: int | None = None

    def publish(self, messages: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages.select("value").write.format("kafka").options(**options).save()

    def read(self, spark: SparkSession) -> DataFrame:
        options = self.read_options(EARLIEST)
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def subscribe(
        self, spark: SparkSession, checkpoint: str, starting_offsets: str = LATEST
    ) -> DataFrame:
        # The connector automatically saves the initial offsets in each query's checkpoint.
        options = self.read_options(starting_offsets)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the connector options for reading this topic."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": _validate_starting_offsets(starting_offsets),
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "maxRecordsPerPartition": str(self.records_per_task),
        }
        if self.records_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return options


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to `pinglake.schemas.MESSAGES_SCHEMA`."""
    return records.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("received_at"),
        "value",
    )


class FolderTopic(Topic):
    """A topic stored as a folder of numbered Parquet deliveries. Supports one publisher at a time.

    Like a broker, it adds a ``received_at`` timestamp if the column is missing. Other omitted
    ``schema`` columns are read as null. Deliveries that expire before being read are skipped.
    """

    def __init__(
        self,
        path: str,
        schema: StructType = MESSAGES_SCHEMA,
        files_per_batch: int | None = None,
    ) -> None:
        self.path = path
        self.schema = schema
        self.files_per_batch = files_per_batch

    def publish(self, messages: DataFrame) -> None:
        if "received_at" in self.schema.names and "received_at" not in messages.columns:
            messages = messages.withColumn("received_at", current_timestamp())
        staging_path = make_staging_path(f"{self.path}/{DELIVERY}")
        write_parquet(messages, staging_path)
        self.publish_folder(messages.sparkSession, staging_path)

    def publish_folder(self, spark: SparkSession, folder: str) -> None:
        """Move a Parquet folder on the same file system into the topic as the next delivery."""
        fs = FileSystem(spark, self.path)
        fs.make_folder(self.path)
        fs.move(folder, f"{self.path}/{DELIVERY}={self._next_delivery(fs)}")

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet_or_empty(spark, self.path, self.schema)

    def subscribe(
        self, spark: SparkSession, checkpoint: str, starting_offsets: str = LATEST
    ) -> DataFrame:
        FileSystem(spark, self.path).make_folder(self.path)
        first_delivery = self._first_delivery(
            spark, f"{checkpoint}/first-delivery", starting_offsets
        )
        reader = spark.readStream.schema(
            build_schema(self.schema, **{DELIVERY: LongType()})
        )
        reader = reader.options(
            ignoreMissingFiles=True, **batch_limit_options(self.files_per_batch)
        )
        deliveries = reader.parquet(self.path)
        return deliveries.filter(col(DELIVERY) >= first_delivery).drop(DELIVERY)

    def _first_delivery(
        self, spark: SparkSession, offset_file: str, starting_offsets: str
    ) -> int:
        """Return the subscriber's starting delivery number, resolved and saved on its first run."""
        checkpoint_fs = FileSystem(spark, offset_file)
        if not checkpoint_fs.exists(offset_file):
            skip_backlog = _validate_starting_offsets(starting_offsets) == LATEST
            first_delivery = (
                self._next_delivery(FileSystem(spark, self.path)) if skip_backlog else 0
            )
            checkpoint_fs.create_text(offset_file, str(first_delivery))
        return int(checkpoint_fs.read_text(offset_file))

    def _next_delivery(self, fs: FileSystem) -> int:
        return max(list_delivery_numbers(fs, self.path), default=-1) + 1


def list_delivery_numbers(fs: FileSystem, folder: str) -> list[int]:
    """List the delivery numbers in a folder, in ascending order."""
    prefix = f"{DELIVERY}="
    return sorted(int(name.removeprefix(prefix)) for name in fs.names(folder, prefix))


def _validate_starting_offsets(starting_offsets: str) -> str:
    if starting_offsets not in START_POSITIONS:
        raise ValueError(
            f"The start position must be one of {START_POSITIONS}, not {starting_offsets!r}"
        )
    return starting_offsets
