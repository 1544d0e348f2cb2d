import pytest

from pinglake.distributed.limits import TASK_ROWS_SETTING
from pinglake.distributed.repeats import deduplicate_by_range
from pinglake.session import scoped_settings
from tests.effort import recorded_tasks
from tests.rows import (
    NAN,
    sort_rows,
    minute,
    ping,
    pings_table,
    collect_rows,
    collect_sorted_rows,
)

ORDER = ["timestamp", "url"]


@pytest.mark.usefixtures("either_plan")
def test_deduplication_matches_distinct():
    latencies = 0.0, -0.0, NAN, None, 1.5
    pings = [
        ping(minute(n), url, latency=x)
        for n in (0, 1)
        for url in "aA"
        for x in latencies
    ]
    pings += [ping(None), ping(minute(0), None), ping(minute(2), status=None)] * 2
    df = pings_table(*pings, *pings[:5] * 4)
    actual = collect_rows(deduplicate_by_range(df, ORDER))
    expected = collect_rows(df.distinct())
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


@pytest.mark.usefixtures("many_tasks")
def test_duplicate_rows_and_identical_timestamps_do_not_cause_skew(spark):
    pings = [ping(minute(number)) for number in range(1000)]
    pings += [ping(minute(-1), latency=float(number)) for number in range(1000)]
    df = pings_table(*pings, *[pings[500]] * 1000)
    with scoped_settings(spark, {TASK_ROWS_SETTING: "200"}), recorded_tasks(
        spark
    ) as tasks:
        assert collect_sorted_rows(deduplicate_by_range(df, ORDER)) == sort_rows(pings)
    assert max(task.shuffled_in for task in tasks) < 400
