from datetime import timedelta
from itertools import count

import pytest
from pyspark.sql.functions import lit

from pinglake.streaming.sessions import ErrorBursts, SilenceAlerts
from tests.faults import stopped_at
from tests.rows import utc_time, minute, ping, pings_table, collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Reopens a table of sessions, gives it one more batch, and returns all that it has written."""
    batch_ids = count()

    def run(open_table, *pings):
        sessions = open_table(spark, f"{tmp_path}/{open_table.__name__}")
        sessions.apply(pings_table(*pings), next(batch_ids))
        return collect_sorted_rows(sessions.read())

    return run


def test_a_burst_spans_batches_and_closes_on_the_very_microsecond(deliver):
    first = utc_time("12:00:00.000500")
    last = utc_time("12:02:00.000500")
    assert deliver(ErrorBursts, ping(first, status=0), ping(utc_time("12:30"))) == []
    just_before = ping(utc_time("12:05:00.000499"), "b", 503)
    assert deliver(ErrorBursts, ping(last, status=503), just_before) == []
    bursts = deliver(ErrorBursts, ping(utc_time("12:05:00.000500"), "b", 503))
    assert bursts == [("a", first, last, 2, 1)]


def test_a_silence_is_noticed_through_the_pings_of_other_urls(deliver):
    in_time = ping(utc_time("12:00")), ping(utc_time("12:03"), status=0)
    assert deliver(SilenceAlerts, *in_time, ping(utc_time("12:07"), "b")) == []
    alerts = deliver(SilenceAlerts, ping(utc_time("12:07:00.000001"), "b"))
    assert alerts == [("a", utc_time("12:03"), utc_time("12:06"))]
    assert (
        deliver(
            SilenceAlerts,
            ping(utc_time("12:02"), "too late"),
            ping(utc_time("12:09"), "b"),
        )
        == alerts
    )


@pytest.mark.parametrize("year", [1600, 1969, 2300, 9999])
def test_sessions_work_in_any_year(deliver, year):
    times = [
        utc_time(clock).replace(year=year) for clock in ("10:00", "11:00", "12:00")
    ]
    errors = [ping(time, status=503) for time in times]
    assert deliver(ErrorBursts, *errors) == [
        ("a", time, time, 1, 0) for time in times[:2]
    ]
    alerts = [("a", time, time + timedelta(minutes=3)) for time in times[:2]]
    assert deliver(SilenceAlerts, *errors) == alerts


def test_a_batch_that_was_cut_short_writes_its_bursts_once_and_forgets_them(
    spark, tmp_path
):
    bursts = ErrorBursts(spark, str(tmp_path))
    batch = pings_table(ping(minute(0)), ping(minute(9))).withColumn(
        "status_code", lit(503)
    )
    with stopped_at(bursts.open_sessions, "overwrite"):
        bursts.apply(batch, 0)
    for _ in range(2):
        bursts.apply(batch, 0)
    assert collect_sorted_rows(bursts.read()) == [("a", minute(0), minute(0), 1, 0)]
    assert collect_sorted_rows(bursts.open_sessions.read()) == [
        ("a", minute(9), minute(9), 1, 0)
    ]
