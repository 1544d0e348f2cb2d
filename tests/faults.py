"""Fault injection helpers that simulate job interruption and executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def stopped_at(owner: object, method: str) -> Iterator[None]:
    """Simulate a crash when ``method`` is called, and assert that it interrupts the block."""
    with patch.object(owner, method, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        yield


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[Mock]:
    """Discard all cached blocks and shuffle outputs after every checkpoint and Parquet write."""
    simulate_executor_loss = Mock(side_effect=lambda: _discard_executor_data(spark))

    def with_executor_loss(func: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            result = func(*args, **kwargs)
            simulate_executor_loss()
            return result

        return wrapper

    with (
        patch.object(DataFrame, "checkpoint", with_executor_loss(DataFrame.checkpoint)),
        patch.object(
            DataFrameWriter, "parquet", with_executor_loss(DataFrameWriter.parquet)
        ),
    ):
        yield simulate_executor_loss


def _discard_executor_data(spark: SparkSession) -> None:
    jsc = spark.sparkContext._jsc
    block_manager = jsc.env().blockManager()
    map_output_tracker = jsc.env().mapOutputTracker()
    for rdd_id in jsc.getPersistentRDDs():
        block_manager.master().removeRdd(rdd_id, True)
    map_output_tracker.removeOutputsOnHost(block_manager.blockManagerId().host())
