"""Alerts for health status transitions in a stream of windowed metrics.

Per-URL state is stored in a table instead of a per-key stateful operator. This lets each batch be
pre-aggregated map-side into spells (runs of the same status), so a hot URL's rows are never all
shuffled to one task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StringType, TimestampType

from pinglake.functions.health import OK
from pinglake.operators.spells import spell_order_window, spells
from pinglake.schemas import build_schema
from pinglake.sources.lakes import read_parquet_or_empty, write_parquet_if_absent
from pinglake.sources.versioned import VersionedTable
from pinglake.sources.windows import normalize_window_ends
from pinglake.workspace import cached

ALERTS_SCHEMA = build_schema(
    url=StringType(),
    start_time=TimestampType(),
    status=StringType(),
    previous_status=StringType(),
    previous_since=TimestampType(),
)
# Per-URL state: the end time and status of the latest window, and the time of the latest alert.
_STATE_SCHEMA = build_schema(
    url=StringType(),
    seen_until=TimestampType(),
    last_status=StringType(),
    since=TimestampType(),
)


class StatusAlerts:
    """Maintain status change alerts and per-URL state under ``path``.

    Every URL starts as OK, and gaps in the data do not change its status. Alerts are never
    retracted, so a window is ignored if an earlier batch already advanced its URL to that minute.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.states = VersionedTable(spark, f"{path}/states", _STATE_SCHEMA)
        self._spark = spark
        self._alerts = f"{path}/alerts"

    def apply(self, metrics: DataFrame, batch_id: int) -> None:
        """Append the batch's alerts, then update the state table. Idempotent per ``batch_id``."""
        states = self.states.read()
        with cached(metrics), cached(_find_transitions(states, metrics)) as transitions:
            alerts = (
                transitions.filter("changed")
                .select(*ALERTS_SCHEMA.names)
                .hint("rebalance")
            )
            write_parquet_if_absent(alerts, f"{self._alerts}/batch={batch_id}")
            self.states.overwrite(_update_states(states, transitions), batch_id)

    def read(self) -> DataFrame:
        """Return all alerts, each with its new status, previous status and previous alert time."""
        return read_parquet_or_empty(self._spark, self._alerts, ALERTS_SCHEMA)


def _find_transitions(states: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each new spell with its URL's previous state and a ``changed`` status flag."""
    previous_status = coalesce(
        lag("status").over(spell_order_window()), "last_status", lit(OK)
    )
    preceding_window = spell_order_window().rowsBetween(Window.unboundedPreceding, -1)
    last_alert_time = F.max(when(col("changed"), col("start_time"))).over(
        preceding_window
    )
    return (
        states.join(spells(normalize_window_ends(metrics)), "url", "right")
        .withColumn("start_time", greatest("start_time", "seen_until"))
        .filter(col("start_time") < col("end_time"))
        .withColumn("previous_status", previous_status)
        .withColumn("changed", col("status") != col("previous_status"))
        .withColumn("previous_since", coalesce(last_alert_time, "since"))
    )


def _update_states(states: DataFrame, transitions: DataFrame) -> DataFrame:
    since = when(col("changed"), col("start_time")).otherwise(col("previous_since"))
    state_updates = transitions.select("url", "end_time", "status", since).toDF(
        *_STATE_SCHEMA.names
    )
    latest_state = max_by(struct(*_STATE_SCHEMA.names), "seen_until").alias("state")
    return (
        states.unionByName(state_updates)
        .groupBy("url")
        .agg(latest_state)
        .select("state.*")
    )
