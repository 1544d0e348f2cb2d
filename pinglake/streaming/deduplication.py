"""Window metrics over deduplicated pings, so that a retried ping is counted once.

A streaming ``dropDuplicates`` would shuffle every copy of a ping to one task, drop late pings whose
window is still open, and load an entire backlog into the state store only to evict it again.
Instead, pings in the windows that a batch closes go through a batch ``distinct``, and only pings in
open windows are kept as state. A large backlog is first range-partitioned by time based on its size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.distributed.limits import get_max_sort_rows, compute_num_tasks
from pinglake.distributed.repeats import deduplicate_by_range
from pinglake.functions.times import MINUTE, period_number
from pinglake.operators.metrics import window_metrics
from pinglake.schemas import PINGS_SCHEMA
from pinglake.sources.lakes import metrics_scan, write_parquet_if_absent
from pinglake.sources.versioned import VersionedTable
from pinglake.workspace import cached

# A wide shuffle buffers each scan task's output, and a batch cannot be counted before it is split
# into tasks. So cap a task at the bytes of about a million pings, or the default number of tiny files.
SMALL_SCAN_TASKS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
}


class DeduplicatedMetrics:
    """Stores closed one-minute windows and the deduplicated pings of open ones under ``path``.

    Pings are duplicates if all five columns match. As in the metrics lake, a window closes once the
    latest event time is ``lateness_minutes`` past its end, and pings arriving later are dropped.
    """

    def __init__(
        self, spark: SparkSession, path: str, lateness_minutes: int = 1
    ) -> None:
        self.open_pings = VersionedTable(spark, f"{path}/open-pings", PINGS_SCHEMA)
        self.lateness_minutes = lateness_minutes
        self._spark = spark
        self._windows = f"{path}/windows"

    def apply(self, pings: DataFrame, batch_id: int) -> None:
        """Append the windows that a batch closes and evict their pings. A replay is a no-op."""
        buffered_pings = self.open_pings.read()
        on_time_pings = pings.filter(self._is_open_after(buffered_pings))
        with cached(buffered_pings.unionByName(on_time_pings)) as combined_pings:
            is_open = self._is_open_after(combined_pings)
            if compute_num_tasks(combined_pings, get_max_sort_rows(self._spark)) > 1:
                closed_pings = combined_pings.filter(~is_open)
                open_pings = combined_pings.filter(is_open)
                self._store(
                    self._distinct(closed_pings), self._distinct(open_pings), batch_id
                )
            else:
                with cached(combined_pings.distinct()) as distinct_pings:
                    self._store(
                        distinct_pings.filter(~is_open),
                        distinct_pings.filter(is_open),
                        batch_id,
                    )

    def read(self) -> DataFrame:
        """Read all closed windows."""
        return metrics_scan(self._spark, self._windows)

    def _store(
        self, closed_pings: DataFrame, open_pings: DataFrame, batch_id: int
    ) -> None:
        write_parquet_if_absent(
            window_metrics(closed_pings), f"{self._windows}/batch={batch_id}"
        )
        self.open_pings.overwrite(open_pings, batch_id)

    def _distinct(self, pings: DataFrame) -> DataFrame:
        """Deduplicate pings by time range, which also lets a task aggregate most windows locally."""
        return deduplicate_by_range(
            pings, ["timestamp", "url"], get_max_sort_rows(self._spark)
        )

    def _is_open_after(self, seen_pings: DataFrame) -> Column:
        """Return a predicate for pings whose window is open at the watermark of ``seen_pings``."""
        minute = period_number("timestamp", MINUTE)
        (latest_minute,) = seen_pings.agg(F.max(minute)).first()
        return (
            minute.isNotNull()
            if latest_minute is None
            else minute >= latest_minute - self.lateness_minutes
        )
