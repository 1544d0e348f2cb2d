from pinglake.maintenance.backfill import (
    backfill_history,
    history_table,
    initialize_history,
)
from pinglake.sources.filesystem import FileSystem
from tests.faults import stopped_at
from tests.rows import (
    metrics_table,
    minute,
    ping,
    pings_table,
    collect_sorted_rows,
    window,
)


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    history = history_table(spark, str(tmp_path))
    existing_rows = [window(0, None, 7.0, 1), window(1, None, 7.0, 2)]
    pings_df = pings_table(*(ping(minute(i // 2), None) for i in range(6)))
    initialize_history(history, metrics_table(*existing_rows))

    with stopped_at(FileSystem, "create_text"):
        backfill_history(history, pings_df)
    assert collect_sorted_rows(history.read().drop("event_date")) == [
        (*row, "kept") for row in existing_rows
    ]

    for _ in range(2):
        backfill_history(history, pings_df)
        assert collect_sorted_rows(history.read().drop("event_date")) == [
            (*window(0, None, pings=2), "updated"),
            (*existing_rows[1], "kept"),
            (*window(2, None, pings=2), "inserted"),
        ]
