"""The stream processor that ingests the ping topic into the raw lake and the metrics lake."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pinglake.operators.metrics import WINDOW_LENGTH
from pinglake.operators.wire import correct_fast_clocks, decode_pings
from pinglake.sources.tables import table_path
from pinglake.sources.topics import LATEST, Topic
from pinglake.streaming.sinks import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    await_writers,
    start_metrics_sink,
    start_raw_sink,
)
from pinglake.streaming.windows import ALLOWED_LATENESS, stream_window_metrics


@dataclass(frozen=True)
class Processor:
    """Runs two streaming queries under one ``root``, each with its own lake and checkpoint.

    Each query reads the topic independently. This costs a second read, but gives both lakes
    exactly-once writes across restarts. ``by_date`` partitions both lakes by event date.
    ``max_lead_s`` applies `correct_fast_clocks` to the metrics; the raw lake keeps the original values.

    The lakes are the ``pings`` and ``metric_windows`` tables, so ``root`` is a data folder that the
    built-in jobs can read while the processor runs.
    """

    root: str
    window: str = WINDOW_LENGTH
    lateness: str = ALLOWED_LATENESS
    by_date: bool = False
    max_lead_s: int | None = None

    @property
    def raw_lake(self) -> str:
        """The output path for decoded pings."""
        return table_path(self.root, "pings")

    @property
    def metrics_lake(self) -> str:
        """The output path for closed windows."""
        return table_path(self.root, "metric_windows")

    def start_raw(
        self, messages: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the query that decodes every message and writes it to the raw lake."""
        pings = decode_pings(messages)
        return start_raw_sink(
            pings, self.raw_lake, self._checkpoint("raw"), trigger, self.by_date
        )

    def start_metrics(
        self, messages: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the query that writes each window to the metrics lake once it closes."""
        if self.max_lead_s is None:
            pings = decode_pings(messages)
        else:
            pings = correct_fast_clocks(
                decode_pings(messages, ["received_at"]), self.max_lead_s
            )
        metrics = stream_window_metrics(pings, self.window, self.lateness)
        checkpoint = self._checkpoint("metrics")
        return start_metrics_sink(
            metrics, self.metrics_lake, checkpoint, trigger, self.by_date
        )

    def start(
        self, messages: DataFrame, trigger: Trigger = DEFAULT_TRIGGER
    ) -> tuple[StreamingQuery, StreamingQuery]:
        """Start both queries, stopping the raw query if the metrics query fails to start."""
        raw_query = self.start_raw(messages, trigger)
        try:
            return raw_query, self.start_metrics(messages, trigger)
        except Exception:
            raw_query.stop()
            raise

    def run(
        self,
        spark: SparkSession,
        topic: Topic,
        starting_offsets: str = LATEST,
        trigger: Trigger = DEFAULT_TRIGGER,
    ) -> None:
        """Process a topic until either query terminates or fails.

        With `AVAILABLE_NOW_TRIGGER`, wait for both queries to process the available data.
        """
        messages = topic.subscribe(spark, self._checkpoint("topic"), starting_offsets)
        await_writers(
            *self.start(messages, trigger),
            wait_for_all=trigger == AVAILABLE_NOW_TRIGGER,
        )

    def _checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"
