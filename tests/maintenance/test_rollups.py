import pytest

from pinglake.maintenance import rollups
from pinglake.maintenance.rollups import HourlyRollup
from pinglake.schemas import METRICS_WITH_FILE_ID_SCHEMA, METRIC_FILES_SCHEMA
from tests.faults import stopped_at
from tests.rows import minute, collect_rows, table, window


def metric_files_table(*states):
    return table(
        METRIC_FILES_SCHEMA,
        ((file_id, minute(0), state) for file_id, state in enumerate(states)),
    )


@pytest.mark.parametrize("most_named", [0, 10])
def test_counts_each_file_exactly_once_across_failures_and_reruns(
    spark, tmp_path, monkeypatch, most_named
):
    monkeypatch.setattr(rollups, "_MOST_NAMED_FILES", most_named)
    windows = [
        window(0, latency=100.0),
        window(1, latency=400.0, pings=30, errors=15),
        window(2),
    ]
    metrics_df = table(
        METRICS_WITH_FILE_ID_SCHEMA,
        ((*row, file_id) for file_id, row in enumerate(windows)),
    )
    rollup = HourlyRollup(spark, str(tmp_path))
    rollup.update(metrics_df, metric_files_table("whole", "torn"))

    updated_files_df = metric_files_table("whole", "whole", "zero_bytes")
    with stopped_at(rollup.hours, "rewrite"):
        rollup.update(metrics_df, updated_files_df)
    assert collect_rows(rollup.read()) == [("a", minute(0), 1, 60, 0, 100.0, 100.0)]

    HourlyRollup(spark, str(tmp_path)).update(metrics_df, updated_files_df)
    assert collect_rows(rollup.read()) == [("a", minute(0), 2, 90, 15, 200.0, 75.0)]
    version = rollup.hours.current()
    rollup.update(metrics_df, updated_files_df)
    assert rollup.hours.current() == version
