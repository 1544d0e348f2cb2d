from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from py4j.protocol import CALL_COMMAND_NAME
from pyspark.errors import AnalysisException

from pinglake.schemas import METRICS_SCHEMA
from pinglake.sources import lakes
from tests.effort import recorded_tasks
from tests.lake_folder import write_file
from tests.rows import metrics_table, collect_rows, collect_sorted_rows, window


@pytest.mark.parametrize(
    "read", [lakes.metrics_scan, lakes.tolerant_scan, lakes.recent_files_scan]
)
@pytest.mark.parametrize("folder", ["", "missing"])
def test_empty_or_missing_lake_returns_empty_dataframe_with_schema(
    spark, tmp_path, read, folder
):
    windows = read(spark, str(tmp_path / folder))
    assert windows.columns[: len(METRICS_SCHEMA)] == METRICS_SCHEMA.names
    assert collect_rows(windows) == []


def test_tolerant_scan_skips_corrupt_files_and_keeps_duplicates(spark, tmp_path):
    for name, size_fraction in {
        "first": 1,
        "copy": 1,
        "torn": 0.5,
        "stub": 0.001,
        "empty": 0,
    }.items():
        write_file(tmp_path, f"{name}.parquet", 0, window(0), kept=size_fraction)
    assert collect_sorted_rows(lakes.tolerant_scan(spark, str(tmp_path))) == [
        (*window(0), "copy.parquet"),
        (*window(0), "first.parquet"),
    ]


def test_recent_files_are_selected_by_modification_time_then_name(spark, tmp_path):
    file_ages = {
        "a.parquet": 9,
        "b.parquet": 5,
        "c.parquet": 5,
        "event_date=2024-04-06/d.parquet": 1,
    }
    ignored_files = ["_draft/e.parquet", ".f.parquet", "notes.txt"]
    for name, age in (file_ages | dict.fromkeys(ignored_files, 0)).items():
        write_file(tmp_path, name, age, window(0, name))
    recent_df = lakes.recent_files_scan(spark, str(tmp_path), n=2)
    assert collect_sorted_rows(recent_df) == [
        window(0, name) for name in list(file_ages)[1::2]
    ]


def test_empty_and_corrupt_files_count_toward_recent_file_limit(spark, tmp_path):
    write_file(tmp_path, "old.parquet", 9, window(0))
    write_file(tmp_path, "rowless.parquet", 3)
    write_file(tmp_path, "torn.parquet", 2, window(1), kept=0.5)
    write_file(tmp_path, "empty.parquet", 1, kept=0)
    assert collect_rows(lakes.recent_files_scan(spark, str(tmp_path), 3, True)) == []
    assert collect_rows(lakes.recent_files_scan(spark, str(tmp_path), 4, True)) == [
        window(0)
    ]


def test_existing_directory_is_not_overwritten(spark, tmp_path):
    path = str(tmp_path / "lake")
    lakes.write_parquet_if_absent(metrics_table(window(0)), path)
    lakes.write_parquet_if_absent(metrics_table(window(1)), path)
    with pytest.raises(AnalysisException, match="already exists"):
        lakes.write_parquet(metrics_table(window(2)), path)
    assert collect_rows(lakes.metrics_scan(spark, path)) == [window(0)]


def test_written_timestamps_have_min_max_statistics_for_data_skipping(tmp_path):
    lakes.write_parquet(metrics_table(window(0)).coalesce(1), str(tmp_path / "lake"))
    (file,) = (tmp_path / "lake").glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max


def test_list_lake_files_avoids_per_file_jvm_calls(spark, tmp_path):
    for i in range(2000):
        (tmp_path / f"part-{i}.parquet").touch()
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(client, "send_command", wraps=client.send_command) as mock_send:
        assert len(list(lakes.list_lake_files(spark, str(tmp_path)))) == 2000
    assert (
        0
        < sum(
            call.args[0].startswith(CALL_COMMAND_NAME) for call in mock_send.mock_calls
        )
        < 100
    )


def test_write_to_few_partitions_does_not_buffer_rows_for_sorting(spark, tmp_path):
    df = spark.range(3000).selectExpr("id", "id % 3 AS part")
    path = f"{tmp_path}/lake"
    with recorded_tasks(spark) as tasks:
        lakes.write_parquet(df, path, ["part"])
    assert collect_sorted_rows(spark.read.parquet(path)) == collect_sorted_rows(df)
    assert max(task.peak_bytes for task in tasks) == 0
