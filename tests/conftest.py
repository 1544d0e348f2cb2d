"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from pinglake.distributed.limits import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from pinglake.session import build_session, scoped_settings
from pinglake.sources.tables import TABLES, table_path
from tests.messy_fleet import write_messy_fleet
from tests.rows import arrow_table


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a small local session with an unusual time zone to expose zone-dependent results."""
    session = build_session(
        "pinglake-tests",
        {
            "spark.master": "local[2]",
            "spark.driver.memory": "2g",
            # Test inputs are too small to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "FATAL",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "2",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_fleet() -> str:
    """Return the path to the smallest captured fleet dataset."""
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_fleet() -> str:
    """Return the path to a dataset with enough history to evaluate models and estimates."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def messy_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset with many nulls, duplicates, ties and malformed records."""
    data_dir = str(tmp_path_factory.mktemp("messy-fleet"))
    write_messy_fleet(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset of empty tables."""
    data_dir = str(tmp_path_factory.mktemp("empty-fleet"))
    for name, schema in TABLES.items():
        pq.write_table(arrow_table(schema, []), table_path(data_dir, name))
    return data_dir


@pytest.fixture
def cluster_plans(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so small inputs use the plans for hot keys and large lookups."""
    with scoped_settings(spark, {TASK_ROWS_SETTING: "8", BROADCAST_BYTES_SETTING: "0"}):
        yield


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Use more shuffle partitions and disable AQE coalescing to expose skew on small inputs."""
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, shuffle_settings):
        yield


@pytest.fixture(params=["small plans", "cluster plans"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default size thresholds and with `cluster_plans`."""
    if request.param == "cluster plans":
        request.getfixturevalue("cluster_plans")


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
