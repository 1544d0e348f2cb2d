"""Read the tables in a data folder, each stored as a ``<name>.parquet`` file or folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from pinglake import schemas
from pinglake.sources.filesystem import FileSystem
from pinglake.sources.lakes import resolve_data_paths, read_parquet

TABLES = {
    "probes": schemas.PROBES_SCHEMA,
    "release_probes": schemas.PROBES_SCHEMA,
    "maintenance_periods": schemas.MAINTENANCE_PERIODS_SCHEMA,
    "monitor_starts": schemas.MONITOR_STARTS_SCHEMA,
    "ping_messages": schemas.MESSAGES_SCHEMA,
    "pings": schemas.PINGS_SCHEMA,
    "metric_windows": schemas.METRICS_WITH_FILE_ID_SCHEMA,
    "metric_files": schemas.METRIC_FILES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a full table with its declared schema.

    Set ``spread`` for expensive per-row work such as parsing; see `repartition_if_small`.
    """
    schema = TABLES[name]
    df = read_parquet(spark, table_path(data_dir, name), schema).to(schema)
    return repartition_if_small(df) if spread else df


def read_date_range(
    spark: SparkSession, data_dir: str, name: str, start_date: date, end_date: date
) -> DataFrame:
    """Read a table pruned to an inclusive UTC date range, or in full if not partitioned by date."""
    df = read_parquet(spark, table_path(data_dir, name), TABLES[name])
    if "event_date" in df.columns:
        df = df.filter(col("event_date").between(start_date, end_date))
    return df.to(TABLES[name])


def read_metrics_with_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the metrics lake's windows with their ``file_id``, and its file listing.

    The processor does not write a ``metric_files`` table. Without one, the listing is built from
    the lake's committed files, which are all complete, using file name hashes as IDs.
    """
    listing_path, lake_path = (
        table_path(data_dir, name) for name in ("metric_files", "metric_windows")
    )
    if FileSystem(spark, listing_path).exists(listing_path):
        files = read_table(spark, data_dir, "metric_files")
        return read_table(spark, data_dir, "metric_windows"), files

    file_id = xxhash64("_metadata.file_name").alias("file_id")
    windows = read_parquet(spark, lake_path, schemas.METRICS_SCHEMA)
    files = spark.read.format("binaryFile").load(resolve_data_paths(spark, lake_path))
    file_metadata = files.select(
        file_id, "modificationTime", lit(schemas.FILE_STATE_WHOLE)
    )
    return (
        windows.select(*schemas.METRICS_SCHEMA.names, file_id),
        file_metadata.toDF(*schemas.METRIC_FILES_SCHEMA.names),
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive.

    ``files_per_batch`` splits a backlog into micro-batches, oldest files first. This limits the
    number of open windows, but a ping in a later batch may arrive after its window has closed.
    """
    path = table_path(data_dir, name)
    schema = TABLES[name]
    if resolve_data_paths(spark, path) != [path]:
        raise ValueError(
            f"{path} is rewritten in place, so a stream would see its rows repeatedly"
        )
    if FileSystem(spark, path).is_file(path):
        # The file stream source accepts a single file only through a glob pattern.
        path = table_path(data_dir, f"{{{name}}}")
    # Disable partition discovery, or the first date folder would add a column and fail the stream.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    stream = (
        reader.options(**batch_limit_options(files_per_batch)).parquet(path).to(schema)
    )
    return (
        repartition_if_small(stream, sized_as=read_table(spark, data_dir, name))
        if spread
        else stream
    )


def batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    """Return the options that limit a file stream's micro-batch size, if a limit is given."""
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}


def repartition_if_small(df: DataFrame, sized_as: DataFrame | None = None) -> DataFrame:
    """Repartition a scan that would use at most half the cores. Larger scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if sized_as is None else sized_as).rdd.getNumPartitions()
    return df.repartition(num_cores) if 2 * num_partitions <= num_cores else df
