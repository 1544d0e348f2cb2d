"""Dashboard jobs that read a live metrics lake directly, where files may be partially written.

A dashboard refresh reads only the newest files. A missing or empty directory yields no rows.
"""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from pinglake.operators.dashboards import dashboard_series, headline_kpis, health_report
from pinglake.operators.refreshes import Dashboard, refresh_history
from pinglake.schemas import METRICS_SCHEMA
from pinglake.sources.inventory import lake_inventory
from pinglake.sources.lakes import (
    is_corrupt_file_error,
    empty_dataframe,
    recent_files_scan,
    tolerant_scan,
)
from pinglake.workspace import materialize

# Number of most recent files read per refresh.
TERMINAL_FILES = 20
WEB_FILES = 50
# Refresh intervals, in seconds.
TERMINAL_REFRESH_S = 5
WEB_REFRESH_S = 2

_log = logging.getLogger(__name__)


def terminal_health_report(
    spark: SparkSession, lake: str, files: int = TERMINAL_FILES
) -> DataFrame:
    """Return the last ten windows and current status, or no rows if a recent file is unreadable.

    Skipping the refresh is safer than showing a stale window's status as the current one.
    """
    try:
        return materialize(health_report(recent_files_scan(spark, lake, files)))
    except (OSError, Py4JJavaError, PySparkException) as error:
        if not is_corrupt_file_error(error):
            raise
        _log.warning(
            "Skipping a refresh, because a recent file of %s is unreadable", lake
        )
        return health_report(empty_dataframe(spark, METRICS_SCHEMA))


def web_dashboard_kpis(
    spark: SparkSession, lake: str, files: int = WEB_FILES
) -> DataFrame:
    """Return the headline KPIs for the latest window. Unreadable files are skipped."""
    return headline_kpis(recent_files_scan(spark, lake, files, skip_damaged=True))


def web_dashboard_series(
    spark: SparkSession, lake: str, files: int = WEB_FILES
) -> DataFrame:
    """Return the data for both charts and the recent rows table. Unreadable files are skipped."""
    return dashboard_series(recent_files_scan(spark, lake, files, skip_damaged=True))


def dashboard_refresh_history(
    spark: SparkSession,
    lake: str,
    terminal_every_s: int = TERMINAL_REFRESH_S,
    terminal_files: int = TERMINAL_FILES,
    web_every_s: int = WEB_REFRESH_S,
    web_files: int = WEB_FILES,
) -> DataFrame:
    """Reconstruct both dashboards' contents and staleness at each refresh as files arrived."""
    terminal = Dashboard("terminal", terminal_every_s, terminal_files, strict=True)
    web = Dashboard("web", web_every_s, web_files, strict=False)
    return refresh_history(lake_inventory(spark, lake), [terminal, web])


def tolerant_lake_scan(spark: SparkSession, lake: str) -> DataFrame:
    """Read all windows in the lake with their source files. Unreadable files are skipped."""
    return tolerant_scan(spark, lake)
