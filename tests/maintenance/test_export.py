import pyarrow.parquet as pq
import pytest

from pinglake.maintenance.export import export_history
from tests.rows import metrics_table, minute, window


@pytest.mark.usefixtures("many_tasks")
def test_export_is_sorted_by_time_across_files(tmp_path):
    export_history(metrics_table(*map(window, range(500, 0, -1))), f"{tmp_path}/export")

    files = sorted(tmp_path.glob("export/*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 10
    assert [(row["position"], row["start_time"]) for row in rows] == [
        (position, minute(position)) for position in range(1, 501)
    ]
