from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pinglake.functions import times
from tests.rows import utc_time, collect_column, minute, collect_rows, table


def test_parse_event_time_applies_offsets_and_returns_null_for_invalid_input():
    expected = {
        "2024-04-06T09:00:00.123456-03:00": utc_time("12:00:00.123456"),
        "2024-04-06T23:30:00-03:00": utc_time("02:30", 7),
        "2024-04-06T23:30:00-04:00": utc_time("03:30", 7),
        "2024-04-06T17:30:00+0530": utc_time("12:00"),
        "2024-04-06T12:00:00.5Z": utc_time("12:00:00.5"),
        "2024-04-06T12:00:00.123456789Z": utc_time("12:00:00.123456"),
        "2024-04-06T12:00:00": utc_time("12:00"),
        "2024-04-06 12:00": utc_time("12:00"),
        "2024-04-06": utc_time("00:00"),
        "20240407T023000Z": utc_time("02:30", 7),
        "20240406T2330-04": utc_time("03:30", 7),
        "20240406": None,
        "2024-02-30T12:00:00.000000-03:00": None,
        "2024-04-06T25:00:00Z": None,
        "2024": None,
        "12:30": None,
        "now": None,
        "": None,
        None: None,
    }
    df = table("text string", ((text,) for text in expected))
    assert dict(collect_rows(df, "text", times.parse_event_time("text"))) == expected


def test_local_times_use_correct_offset_when_dst_ends():
    timestamps = [
        utc_time("02:30", 7),
        utc_time("02:59:59.999999", 7),
        utc_time("03:00", 7),
        utc_time("03:30", 7),
    ]
    local_times = [ts.astimezone(ZoneInfo(times.MONITOR_ZONE)) for ts in timestamps]
    df = table("at timestamp", ((ts,) for ts in timestamps))
    assert collect_rows(df, times.local_iso_time("at"), times.local_hour("at")) == [
        (ts.isoformat(timespec="microseconds"), ts.hour) for ts in local_times
    ]


def test_truncates_timestamps_in_utc_including_before_epoch():
    df = table(
        "at timestamp",
        zip([utc_time("23:59:59.9"), datetime(1969, 12, 31, 23, 5, tzinfo=UTC)]),
    )
    truncated_cols = (
        times.floor_time("at", times.HOUR),
        times.utc_date("at"),
        times.format_clock_time("at"),
    )
    assert collect_rows(df, *truncated_cols) == [
        (utc_time("23:00"), date(2024, 4, 6), "23:59:59"),
        (datetime(1969, 12, 31, 23, tzinfo=UTC), date(1969, 12, 31), "23:05:00"),
    ]


def test_elapsed_ms_rounds_half_to_even_and_preserves_negatives():
    expected = {150_234: 150.23, 125: 0.12, 135: 0.14, 2_675: 2.68, -15: -0.02, 4: 0.0}
    intervals = (
        (minute(0), minute(0) + timedelta(microseconds=micros)) for micros in expected
    )
    df = table("start timestamp, end timestamp", intervals)
    assert collect_column(df, times.elapsed_ms("start", "end")) == list(
        expected.values()
    )
