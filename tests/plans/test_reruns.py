"""Tests for rerunning table-writing jobs against the same ``output`` with no shared in-memory state."""

import pyarrow.parquet as pq
import pytest

from pinglake.cli import main
from pinglake.plans import dashboards, explore, housekeeping, latency, learning, streams
from pinglake.schemas import PINGS_SCHEMA
from pinglake.sources.tables import read_table, table_path
from pinglake.sources.versioned import VersionedTable
from tests.rows import (
    arrow_table,
    utc_time,
    ping,
    get_physical_plan,
    collect_rows,
    collect_sorted_rows,
)


def count_rows_on_disk(directory):
    return sum(
        pq.read_metadata(file).num_rows for file in directory.rglob("part-*.parquet")
    )


def write_pings(data_dir, *pings):
    pq.write_table(arrow_table(PINGS_SCHEMA, pings), table_path(data_dir, "pings"))
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        housekeeping.compact_raw_lake,
        housekeeping.compact_metrics_lake,
        housekeeping.backfill_metrics_upsert,
        housekeeping.expire_raw_pings,
        latency.latency_summary_rollup,
    ],
)
def test_rerun_adds_no_data_files_and_preserves_unmanaged_files(
    spark, messy_fleet, tmp_path, job
):
    n_rows = job(spark, messy_fleet, str(tmp_path)).count()
    (tmp_path / "foreign.parquet").write_text("not written by the job")
    files_before = set(tmp_path.rglob("*.parquet"))
    assert job(spark, messy_fleet, str(tmp_path)).count() == n_rows
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_compaction_rewrites_only_changed_date_partitions(spark, tmp_path, capsys):
    pings = [ping(utc_time("12:00", day)) for day in (5, 6, 6)]
    output = tmp_path / "out/pings.parquet"
    for new_pings in ([], [ping(utc_time("13:00", 6))]):
        housekeeping.compact_raw_lake(
            spark, write_pings(tmp_path, *pings, *new_pings), str(output)
        )
    assert read_table(spark, str(output.parent), "pings").count() == 3

    main(["stale", str(output)])
    (stale_dir,) = capsys.readouterr().out.split()
    assert (
        stale_dir.endswith("event_date=2024-04-06") and count_rows_on_disk(output) == 4
    )
    with pytest.raises(ValueError, match="rewritten in place"):
        streams.stream_sliding_uptime(spark, str(output.parent))


def test_interrupted_expiry_resumes_without_copying_or_double_counting_pings(
    spark, tmp_path, monkeypatch
):
    timestamps = (
        utc_time("23:10"),
        utc_time("00:30", 7),
        utc_time("01:30", 7),
        utc_time("02:30", 7),
    )
    job_args = spark, write_pings(tmp_path, *map(ping, timestamps)), f"{tmp_path}/out"
    original_rewrite = VersionedTable.rewrite

    def fail_after_archiving(table, *args):
        original_rewrite(table, *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "rewrite", fail_after_archiving)
        housekeeping.expire_raw_pings(*job_args)
    for n_expired, cutoff in ((2, utc_time("01:00", 7)), (3, utc_time("02:00", 7))):
        history = housekeeping.expire_raw_pings(*job_args, cutoff)
        expected = [("archived", 1)] * n_expired + [("raw", 1)] * (4 - n_expired)
        assert collect_sorted_rows(history, "tier", "total_pings") == expected
        assert count_rows_on_disk(tmp_path / "out/raw") == len(timestamps)


def test_jobs_read_current_version_of_backfilled_table(spark, small_fleet, tmp_path):
    history_path = table_path(tmp_path, "metric_windows")
    n_windows = housekeeping.backfill_metrics_upsert(
        spark, small_fleet, history_path
    ).count()
    assert count_rows_on_disk(tmp_path) == n_windows

    write_pings(tmp_path, ping(utc_time("23:00"), "new endpoint"))
    housekeeping.backfill_metrics_upsert(spark, str(tmp_path), history_path)
    assert collect_rows(explore.overall_uptime(spark, str(tmp_path)), "windows") == [
        (n_windows + 1,)
    ]
    assert dashboards.tolerant_lake_scan(spark, history_path).count() == n_windows + 1
    assert "(event_date" in get_physical_plan(
        explore.filter_windows(spark, str(tmp_path))
    )


def test_latency_summaries_are_preserved_after_ping_expiry_and_late_data(
    spark, tmp_path
):
    def run_hourly_rollup(*pings):
        data_dir = write_pings(tmp_path, *pings)
        rollup_df = latency.latency_summary_rollup(spark, data_dir, f"{tmp_path}/out")
        return collect_sorted_rows(
            rollup_df.filter("level = 'hour'"), "hour_start", "answered"
        )

    old_pings = [
        ping(utc_time("22:10")),
        *[ping(utc_time("00:10", 7))] * 3,
        ping(utc_time("01:10", 7)),
    ]
    expected = [
        (utc_time("22:00"), 1),
        (utc_time("00:00", 7), 3),
        (utc_time("01:00", 7), 1),
    ]
    assert run_hourly_rollup(*old_pings, ping(utc_time("02:10", 7))) == [
        *expected,
        (utc_time("02:00", 7), 1),
    ]
    pings_after_expiry = (
        ping(utc_time("00:20", 7)),
        ping(utc_time("02:10", 7)),
        ping(utc_time("02:20", 7)),
    )
    assert run_hourly_rollup(*pings_after_expiry) == [
        *expected,
        (utc_time("02:00", 7), 2),
    ]


@pytest.mark.parametrize("job", [learning.latency_forecast, learning.outage_risk])
def test_prediction_raises_without_training_data(spark, small_fleet, job):
    with pytest.raises(ValueError, match="set test_from"):
        job(spark, small_fleet, test_from=utc_time("00:00", 1))
