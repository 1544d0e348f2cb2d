"""Build a file-level inventory of a metrics lake."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substring,
    url_decode,
)

from pinglake.operators.recent import recent_windows
from pinglake.sources.filesystem import File
from pinglake.sources.lakes import list_lake_files, tolerant_scan
from pinglake.workspace import stage

# A complete Parquet file starts and ends with these magic bytes, with a footer between them.
_PARQUET_MAGIC = b"PAR1"


def lake_inventory(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return each file's ``path``, ``modified_ms``, ``whole`` flag and latest window, if any.

    A file that yields rows is complete. Only the rest are reread to check the trailing magic bytes.
    """
    file_listing = pa.Table.from_pylist(
        [file._asdict() for file in list_lake_files(spark, lake_path)],
        pa.schema(
            zip(File._fields, (pa.string(), pa.int64(), pa.int64()), strict=True)
        ),
    )
    latest_windows = recent_windows(
        tolerant_scan(spark, lake_path, "file_path"), 1, by="file_path"
    )
    files = stage(
        spark.createDataFrame(file_listing)
        .join(
            latest_windows,
            _strip_scheme_and_authority(col("path"))
            == _strip_scheme_and_authority(_decode_uri("file_path")),
            "left",
        )
        .drop("file_path", "recency")
    )

    has_rows = col("end_time").isNotNull()
    unverified_files = (
        files.filter(~has_rows & (col("size") > 2 * len(_PARQUET_MAGIC)))
        .select("path")
        .collect()
    )
    reader = spark.read.format("binaryFile").option("ignoreMissingFiles", True)
    complete_files = (
        reader.load([path for (path,) in unverified_files])
        .filter(
            substring("content", -len(_PARQUET_MAGIC), len(_PARQUET_MAGIC))
            == _PARQUET_MAGIC
        )
        .select(_strip_scheme_and_authority(col("path")).alias("finished"))
    )
    return stage(
        files.join(
            complete_files,
            _strip_scheme_and_authority(col("path")) == col("finished"),
            "left",
        )
        .withColumn("whole", has_rows | col("finished").isNotNull())
        .drop("finished")
    )


def _strip_scheme_and_authority(path: Column) -> Column:
    """Strip the URI scheme and authority, which file listings and scans format differently."""
    return regexp_replace(path, r"\A[\w+.-]+:(//[^/]*)?", "")


def _decode_uri(uri_col: str) -> Column:
    return url_decode(replace(uri_col, lit("+"), lit("%2B")))
