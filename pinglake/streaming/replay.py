"""Replay a captured table as a stream, preserving its original delivery batches."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from pinglake.sources.filesystem import FileSystem
from pinglake.sources.lakes import write_parquet
from pinglake.sources.topics import (
    DELIVERY,
    EARLIEST,
    FolderTopic,
    list_delivery_numbers,
)


def assign_delivery_number(timestamp_col: str, cutoffs: Sequence[datetime]) -> Column:
    """Bucket timestamps into deliveries: 0 before the first cutoff, 1 until the second, etc."""
    return sum(
        ((col(timestamp_col) >= cutoff).cast("int") for cutoff in cutoffs), lit(0)
    )


class Replay:
    """Replay a table, one delivery at a time, to a ``topic`` under the new directory ``root``.

    ``delivery_number`` assigns each row to a delivery and must not be null. The table is read and
    written once regardless of the number of deliveries; publishing only renames a directory.
    """

    def __init__(self, df: DataFrame, delivery_number: Column, root: str) -> None:
        self.root = root
        self.topic = FolderTopic(f"{root}/topic", df.schema)
        self._spark = df.sparkSession
        self._waiting = f"{root}/undelivered"
        write_parquet(
            df.withColumn(DELIVERY, delivery_number), self._waiting, [DELIVERY]
        )
        self._numbers = list_delivery_numbers(
            FileSystem(self._spark, root), self._waiting
        )

    def subscribe(self, starting_offsets: str = EARLIEST) -> DataFrame:
        """Read the topic as a stream. ``starting_offsets`` applies only on first subscription."""
        return self.topic.subscribe(
            self._spark, f"{self.root}/position", starting_offsets
        )

    def deliver(self, delivery_number: int) -> None:
        """Publish one delivery to the topic. No-op if it has no pending rows."""
        if delivery_number in self._numbers:
            self.topic.publish_folder(
                self._spark, f"{self._waiting}/{DELIVERY}={delivery_number}"
            )
            self._numbers.remove(delivery_number)

    def feed(
        self, query: StreamingQuery, delivery_numbers: Iterable[int] | None = None
    ) -> None:
        """Publish the given deliveries (default: all pending), then stop the running query.

        Each delivery is one micro-batch. Any output it finalizes is written before the next one.
        """
        try:
            for delivery_number in list(
                self._numbers if delivery_numbers is None else delivery_numbers
            ):
                self.deliver(delivery_number)
                query.processAllAvailable()
        finally:
            query.stop()
