from pathlib import Path
from unittest.mock import Mock

import pytest

from pinglake.session import scoped_settings
from pinglake.workspace import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    get_checkpoint_dir,
    stage,
)


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_SETTING))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before) == 1
    assert all(
        file.startswith(checkpoint_dir.as_uri())
        for file in stage(materialized_df).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(mock_spark)


def test_scoped_settings_restores_config_after_exception(spark):
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.files.maxPartitionBytes": "1",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), scoped_settings(spark, settings):
        assert spark.conf.getAll == original_conf | settings
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
