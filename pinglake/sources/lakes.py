"""Read and write plain Parquet folders: the raw lake, the metrics lake and job outputs."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructType

from pinglake.functions.times import HOUR, period_number, utc_date
from pinglake.schemas import METRICS_SCHEMA, PINGS_SCHEMA, build_schema
from pinglake.session import PARQUET_SETTINGS, scoped_settings
from pinglake.sources.filesystem import (
    File,
    FileSystem,
    make_staging_path,
    get_latest_files,
)
from pinglake.sources.versions import WRITE_ID, read_current_version

_IGNORE_UNREADABLE_OPTIONS = {
    "ignoreCorruptFiles": "true",
    "ignoreMissingFiles": "true",
}
# The error class that Spark reports when a scan fails to read a file.
_FAILED_READ_ERROR_CLASS = "FAILED_READ_FILE"


class EmptyFileError(OSError):
    """Raised when a required lake file is still zero bytes long."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet folder, failing if the path already exists."""
    with scoped_settings(df.sparkSession, PARQUET_SETTINGS):
        df.write.parquet(path, partitionBy=list(partition_by))


def write_parquet_if_absent(df: DataFrame, path: str) -> None:
    """Write a Parquet folder atomically, unless it already exists."""
    fs = FileSystem(df.sparkSession, path)
    if not fs.exists(path):
        staging_path = make_staging_path(path)
        write_parquet(df, staging_path)
        fs.move(staging_path, path)


def with_event_date(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add ``event_date``, the UTC date of ``timestamp_col``."""
    return df.withColumn("event_date", utc_date(timestamp_col))


def rebalance_by_hour(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Rebalance rows by hour so that a date-partitioned write produces fewer, larger files.

    Spark coalesces small partitions and splits skewed ones. Rows read directly from a lake are
    already roughly ordered by time and do not need rebalancing.
    """
    hourly_df = df.withColumn("_hour", period_number(timestamp_col, HOUR))
    return hourly_df.hint("rebalance", "_hour").drop("_hour")


def resolve_data_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the current data folders of a versioned table, or the path itself if unversioned."""
    version = read_current_version(FileSystem(spark, path), path)
    return (
        [f"{path}/{folder}" for folder in version.folders] if version.number else [path]
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read the ``schema`` columns and partition columns of a file, folder or versioned table.

    For a folder written by a stream, the sink's commit log excludes uncommitted files.
    """
    data_paths = resolve_data_paths(spark, path)
    if data_paths != [path]:
        schema = build_schema(schema, **{WRITE_ID: StringType()})
        options = options | {"basePath": path}
    return spark.read.schema(schema).options(**options).parquet(*data_paths)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the ``schema`` columns with `read_parquet`, returning no rows if the path is missing."""
    if not FileSystem(spark, path).exists(path):
        return empty_dataframe(spark, schema)
    return read_parquet(spark, path, schema).select(*schema.names)


def list_lake_files(spark: SparkSession, path: str) -> Iterator[File]:
    """Yield every Parquet file in a lake, including incomplete ones."""
    fs = FileSystem(spark, path)
    for folder in resolve_data_paths(spark, path):
        yield from fs.files(folder, ".parquet")


def read_raw_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read all pings from a raw lake."""
    return read_parquet_or_empty(spark, path, PINGS_SCHEMA)


def metrics_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read all windows from a metrics lake."""
    return read_parquet_or_empty(spark, path, METRICS_SCHEMA)


def tolerant_scan(
    spark: SparkSession, path: str, origin: str = "file_name"
) -> DataFrame:
    """Read windows from a metrics lake's readable files, adding ``file_name`` or ``file_path``.

    Empty, partially written and missing files are skipped. A missing folder returns no rows.
    """
    if not FileSystem(spark, path).exists(path):
        return empty_dataframe(
            spark, build_schema(METRICS_SCHEMA, **{origin: StringType()})
        )
    windows = read_parquet(spark, path, METRICS_SCHEMA, **_IGNORE_UNREADABLE_OPTIONS)
    return windows.select(*METRICS_SCHEMA.names, f"_metadata.{origin}")


def recent_files_scan(
    spark: SparkSession, path: str, n: int = 20, skip_damaged: bool = False
) -> DataFrame:
    """Read windows from the ``n`` most recently modified files of a metrics lake.

    Ties are broken by file name. Corrupt files and files with no rows count toward ``n``.
    Unless ``skip_damaged`` is set, a corrupt file raises an error recognized by
    `is_corrupt_file_error`, either here or when the DataFrame is evaluated.
    """
    recent_files = get_latest_files(list_lake_files(spark, path), n)
    if not skip_damaged and (
        empty_paths := [file.path for file in recent_files if file.size == 0]
    ):
        raise EmptyFileError(empty_paths[0])
    if not recent_files:
        return empty_dataframe(spark, METRICS_SCHEMA)
    reader = spark.read.schema(METRICS_SCHEMA).options(
        **(_IGNORE_UNREADABLE_OPTIONS if skip_damaged else {})
    )
    return reader.parquet(*(file.path for file in recent_files))


def is_corrupt_file_error(error: Exception) -> bool:
    """Return whether an error was caused by an unreadable file rather than the job or cluster."""
    return isinstance(error, EmptyFileError) or _FAILED_READ_ERROR_CLASS in str(error)
