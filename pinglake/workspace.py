"""Store intermediate data in the cluster's shared directory so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pinglake.session import is_single_machine
from pinglake.sources.filesystem import FileSystem
from pinglake.sources.lakes import write_parquet

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    If none is configured, use a new temporary directory on a single machine and raise otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pinglake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for one run's outputs."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, preserving partitioning and row order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet staging table and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the optimizer
    accurate size statistics, which suits large intermediates and iterative self-joins. It is
    written to its own directory, which is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_run_folder(spark, "stage")
    write_parquet(rows, path)
    fs = FileSystem(spark, path)
    fs.hadoop.deleteOnExit(fs.hadoop_path(path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
