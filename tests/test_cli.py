import shutil

import pytest

from pinglake.cli import main
from pinglake.plans.catalog import all_jobs
from pinglake.plans.ingest import decode_pings
from pinglake.plans.reports import current_health_per_url
from pinglake.schemas import PINGS_SCHEMA
from pinglake.sources.tables import read_table, table_path
from pinglake.sources.topics import FolderTopic
from tests.rows import (
    utc_time,
    messages_table,
    minute,
    ping,
    collect_rows,
    collect_sorted_rows,
    wire_bytes,
)


@pytest.fixture(scope="module")
def system(small_fleet, tmp_path_factory):
    """Publish probes to ``topic``, process them into ``lakes`` and return the root directory."""
    root = tmp_path_factory.mktemp("system")
    (root / "probes").mkdir()
    shutil.copy(table_path(small_fleet, "probes"), root / "probes")
    main(["publish", f"{root}/probes", f"{root}/topic", f"{root}/published", "--once"])
    main(
        [
            "process",
            f"{root}/topic",
            f"{root}/lakes",
            "--starting",
            "earliest",
            "--once",
        ]
    )
    return root


def test_terminal_health_report_lists_probed_urls(system, capsys):
    main(
        [
            "run",
            "terminal_health_report",
            table_path(f"{system}/lakes", "metric_windows"),
        ]
    )
    stdout = capsys.readouterr().out
    assert "latency_label" in stdout and stdout.count("://") == 10


def test_follow_health_matches_batch_health_report(spark, system, tmp_path):
    main(["follow", "health", f"{system}/lakes", f"{tmp_path}/board", "--once"])
    main(["read", "health", f"{tmp_path}/board", "--save", f"{tmp_path}/saved"])

    columns = "url", "end_time", "status"
    expected = collect_sorted_rows(
        current_health_per_url(spark, f"{system}/lakes"), *columns
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/saved"), *columns)
        == expected
        != []
    )


def test_decoded_topic_capture_matches_raw_lake(spark, system, tmp_path):
    main(["capture", f"{system}/topic", str(tmp_path)])
    decoded_df = decode_pings(spark, str(tmp_path)).select(*PINGS_SCHEMA.names)
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        read_table(spark, f"{system}/lakes", "pings")
    )


def test_settings_are_parsed_using_job_parameter_types(spark, small_fleet, tmp_path):
    settings = [
        "start=2024-04-06T22:00",
        "end=2024-04-06T20:00-03:00",
        "statuses=OK,SLOW",
    ]
    main(
        ["run", "filter_windows", small_fleet, *settings, "--save", f"{tmp_path}/saved"]
    )

    start_times, statuses = zip(
        *collect_rows(spark.read.parquet(f"{tmp_path}/saved"), "start_time", "status")
    )
    assert (min(start_times), max(start_times)) == (
        utc_time("22:00"),
        utc_time("22:59"),
    )
    assert "OK" in statuses and "DOWN" not in statuses


def test_unknown_setting_error_lists_valid_settings(small_fleet, capsys):
    with pytest.raises(SystemExit):
        main(["run", "latency_histogram", small_fleet, "width=10"])
    assert "it takes ['width_ms']" in capsys.readouterr().err


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(job_descriptions) == list(all_jobs())


def test_batch_size_splits_backlog_into_micro_batches(spark, tmp_path):
    for i in range(3):
        FolderTopic(f"{tmp_path}/topic").publish(
            messages_table(wire_bytes(ping(minute(i))))
        )
    batch_args = ["--once", "--batch-size", "1"]
    main(
        [
            "process",
            f"{tmp_path}/topic",
            str(tmp_path),
            "--starting",
            "earliest",
            *batch_args,
        ]
    )
    main(["follow", "silences", str(tmp_path), f"{tmp_path}/alerts", *batch_args])

    assert read_table(spark, str(tmp_path), "pings").count() == 3
    for checkpoint in ("checkpoints/raw", "alerts/checkpoint"):
        assert len(list(tmp_path.glob(f"{checkpoint}/commits/[0-9]*"))) >= 3
