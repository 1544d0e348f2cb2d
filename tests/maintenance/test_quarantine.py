from pinglake.maintenance.quarantine import quarantine_messages
from tests.rows import (
    messages_table,
    minute,
    ping,
    collect_rows,
    collect_sorted_rows,
    wire_bytes,
)


def test_accepts_valid_pings_and_quarantines_invalid_messages_with_raw_bytes(tmp_path):
    # The corrupt payload is synthetic test data.
    valid_ping = ping(minute(0))
    corrupt_payload = b"\xff\xfe{"
    tables = quarantine_messages(
        messages_table(wire_bytes(valid_ping), corrupt_payload, None), f"{tmp_path}/a"
    )
    assert collect_rows(tables.valid) == [valid_ping]
    assert collect_sorted_rows(tables.rejected) == [
        (0, 1, minute(1), corrupt_payload, "not_json_object"),
        (0, 2, minute(2), None, "empty"),
    ]
