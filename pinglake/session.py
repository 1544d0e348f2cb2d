"""Spark session defaults, and settings scoped to one write or stream."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

PARQUET_SETTINGS = {
    # Spark's default INT96 timestamps have no statistics, so time filters cannot prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Tasks that write to fewer partitions than this limit avoid sorting their rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Static settings that cannot change after the session starts.
_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings let streams and repeated jobs share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Applied unless set by the cluster or the caller. They do not affect query results.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **PARQUET_SETTINGS,
}


def build_session(
    app_name: str = "pinglake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for pinglake jobs. ``settings`` override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, default in filter_unset_settings(
        spark, _SQL_DEFAULTS | get_local_mode_defaults(spark)
    ).items():
        spark.conf.set(name, default)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def get_local_mode_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core in local mode, or none on a cluster.

    This matters for streaming queries, which never coalesce small partitions.
    """
    num_cores = str(spark.sparkContext.defaultParallelism)
    return {SHUFFLE_PARTITIONS_SETTING: num_cores} if is_single_machine(spark) else {}


def filter_unset_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the SQL settings in ``defaults`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings. Streams started in the block retain them after it exits."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
