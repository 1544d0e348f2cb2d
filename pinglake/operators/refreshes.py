"""Replay dashboard refreshes over a data lake's history to reconstruct what was displayed."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    inline,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from pinglake.distributed.ranking import with_global_row_number
from pinglake.distributed.sequences import with_previous_non_null
from pinglake.operators.health import with_status
from pinglake.operators.recent import newest_first


class Dashboard(NamedTuple):
    """Settings for a dashboard that reads the latest ``files`` at each multiple of ``every_s`` seconds.

    In ``strict`` mode, a refresh that finds a corrupt file or no rows is discarded and the previous
    display is kept. Otherwise corrupt files are skipped, and an empty result clears the display.
    """

    name: str
    every_s: int
    files: int
    strict: bool


def refresh_history(inventory: DataFrame, dashboards: Sequence[Dashboard]) -> DataFrame:
    """Return the ``outcome``, displayed window and lag of each refresh that found a new file.

    ``inventory`` is the output of `pinglake.sources.inventory.lake_inventory`. Files are numbered
    in arrival order, so each refresh maps to a range of row numbers that an equi-join can look up.
    """
    files_with_status = with_status(inventory).select(
        "*", struct("url", "end_time", "status").alias("newest")
    )
    numbered_files = with_global_row_number(
        files_with_status, [col("modified_ms"), desc("path")], "arrival"
    )
    dashboard_configs = (
        struct(*(lit(value).alias(name) for name, value in dashboard._asdict().items()))
        for dashboard in dashboards
    )
    refresh_keys = ["name", "strict", "second"]
    interval_s = col("every_s")
    refresh_files = (
        numbered_files.select(
            "arrival", "modified_ms", inline(array(*dashboard_configs))
        )
        .withColumn(
            "second", ceil(col("modified_ms") / (1000 * interval_s)) * interval_s
        )
        .groupBy(*refresh_keys, "files")
        .agg(
            sequence(F.max("arrival") - col("files") + 1, F.max("arrival")).alias(
                "arrivals"
            )
        )
        .select(*refresh_keys, explode("arrivals").alias("arrival"))
        .join(numbered_files, "arrival")
    )

    refresh_window = Window.partitionBy(*refresh_keys).orderBy(*newest_first())
    outcome = (
        when(col("strict") & ~bool_and("whole"), "unreadable")
        .when(count("end_time") == 0, "empty")
        .otherwise("shown")
    )
    refreshes = (
        refresh_files.withColumn("newest", first("newest").over(refresh_window))
        .groupBy(*refresh_keys, "newest")
        .agg(outcome.alias("outcome"))
    )

    new_display = when(col("outcome") == "shown", col("newest"))
    return (
        with_previous_non_null(
            refreshes, ["name"], col("second"), {"kept": new_display}
        )
        .withColumn("display", coalesce(new_display, when(col("strict"), col("kept"))))
        .select(
            col("name").alias("dashboard"),
            timestamp_seconds("second").alias("refresh_at"),
            "outcome",
            "display.*",
            (col("second") - unix_seconds("display.end_time")).alias("lag_s"),
        )
    )
