"""Run every job through the CLI on tables where all columns except the ID are null."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pinglake.llm import jobs
from pinglake.llm.__main__ import main

ROWS = 3
ROW_COUNT_OVERRIDES = {
    jobs.benchmark_leaks: 0,
    jobs.nearest_neighbours: 0,
    jobs.training_files: 1,
}


@pytest.fixture(scope="module")
def only_ids(small_fleet, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("only-ids")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{small_fleet}/{name}.parquet")
        rows = [{schema.names[0]: row_id} for row_id in range(ROWS)]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", jobs.JOBS)
def test_job_handles_all_null_columns(only_ids, tmp_path, job):
    main([job.__name__, only_ids, "--save", f"{tmp_path}/result"])
    assert pq.read_table(tmp_path / "result").num_rows == ROW_COUNT_OVERRIDES.get(
        job, ROWS
    )
