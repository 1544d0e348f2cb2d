import pyarrow.parquet as pq
import pytest

from pinglake.distributed.limits import TASK_ROWS_SETTING
from pinglake.maintenance.retention import (
    archive_table,
    expire_pings,
    hourly_partitioned_lake,
    read_hourly_history,
    with_event_hour,
)
from pinglake.plans.housekeeping import expire_raw_pings
from pinglake.schemas import PINGS_SCHEMA
from pinglake.session import scoped_settings
from tests.effort import recorded_tasks
from tests.faults import stopped_at
from tests.rows import (
    arrow_table,
    utc_time,
    minute,
    ping,
    pings_table,
    collect_sorted_rows,
)

CUTOFF = utc_time("01:00", 7)
TIMES = [
    utc_time("23:10"),
    utc_time("23:10"),
    utc_time("00:59:59.999999", 7),
    CUTOFF,
    None,
]
EXPECTED_HISTORY = [
    (utc_time("23:00"), "archived", 2),
    (utc_time("00:00", 7), "archived", 1),
    (CUTOFF, "raw", 1),
    (None, "raw", 1),
]


@pytest.fixture
def lake(spark, tmp_path):
    table = hourly_partitioned_lake(spark, f"{tmp_path}/lake")
    table.append(with_event_hour(pings_table(*map(ping, TIMES))))
    return table


@pytest.fixture
def archive(spark, tmp_path):
    return archive_table(spark, f"{tmp_path}/archive")


def collect_history(lake, archive):
    return collect_sorted_rows(
        read_hourly_history(lake, archive), "hour_start", "tier", "total_pings"
    )


def test_retry_after_failure_between_writes_preserves_totals(lake, archive, tmp_path):
    with stopped_at(lake, "rewrite"):
        expire_pings(lake, archive, CUTOFF)
    assert (archive.read().count(), lake.read().count()) == (2, len(TIMES))

    for _ in range(2):
        expire_pings(lake, archive, CUTOFF)
        assert collect_history(lake, archive) == EXPECTED_HISTORY
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("lake/**/*.parquet")
        )
        == 2
    )


def test_late_arriving_ping_is_merged_into_archived_hour(lake, archive):
    expire_pings(lake, archive, CUTOFF)
    lake.append(with_event_hour(pings_table(ping(utc_time("23:30")))))
    expire_pings(lake, archive, CUTOFF)
    assert collect_history(lake, archive) == [
        (utc_time("23:00"), "archived", 3),
        *EXPECTED_HISTORY[1:],
    ]


def test_rejects_cutoff_not_aligned_to_hour(lake, archive):
    with pytest.raises(ValueError, match="whole UTC hour"):
        expire_pings(lake, archive, utc_time("00:30", 7))


def test_lake_writes_respect_task_row_limit(spark, tmp_path):
    (tmp_path / "pings.parquet").mkdir()
    for i in range(12):
        pings = [
            ping(minute(15 * quarter_hour), f"url-{i}") for quarter_hour in range(100)
        ]
        pq.write_table(
            arrow_table(PINGS_SCHEMA, pings), tmp_path / f"pings.parquet/{i}.parquet"
        )

    with scoped_settings(spark, {TASK_ROWS_SETTING: "200"}), recorded_tasks(
        spark
    ) as tasks:
        hourly_df = expire_raw_pings(spark, str(tmp_path))
    expected = [("archived", 4)] * 12 * 13 + [("raw", 4)] * 12 * 12
    assert collect_sorted_rows(hourly_df, "tier", "total_pings") == expected
    assert max(task.written for task in tasks) <= 200
