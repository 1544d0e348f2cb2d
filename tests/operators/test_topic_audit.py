import pytest

from pinglake.operators import topic_audit
from pinglake.schemas import MESSAGES_SCHEMA
from tests.rows import (
    messages_table,
    minute,
    ping,
    collect_sorted_rows,
    table,
    wire_bytes,
)


def make_received_messages(*pings):
    """Build a messages DataFrame from (arrival minute, event minute, url, status) tuples."""
    rows = (
        (
            0,
            offset,
            minute(arrival_minute),
            wire_bytes(ping(minute(event_minute), url, status)),
        )
        for offset, (arrival_minute, event_minute, url, status) in enumerate(pings)
    )
    return table(MESSAGES_SCHEMA, rows)


@pytest.mark.parametrize("block_offsets", [4, 4096])
def test_offset_gaps_are_detected_per_partition(either_plan, block_offsets):
    offsets = [
        (0, 5),
        (0, 6),
        (1, 8),
        *((0, offset) for offset in range(10, 30)),
        (0, 31),
    ]
    messages = table(
        MESSAGES_SCHEMA,
        ((*position, minute(position[1]), None) for position in offsets),
    )
    assert collect_sorted_rows(
        topic_audit.topic_offset_gaps(messages, block_offsets)
    ) == [
        (0, 7, 9, 3, minute(6), minute(10)),
        (0, 30, 30, 1, minute(29), minute(31)),
    ]


def test_schema_drift_reports_type_mismatches_and_new_or_missing_fields():
    messages = messages_table(
        wire_bytes(ping(minute(0))), b'{"url": 5, "new": []}', b"[]"
    )
    drift = topic_audit.wire_schema_drift(messages)
    assert collect_sorted_rows(
        drift.filter("member_name IN ('new', 'timestamp', 'url')")
    ) == [
        ("new", "array", False, 1, minute(1), minute(1)),
        ("timestamp", "absent", True, 1, minute(1), minute(1)),
        ("timestamp", "string", True, 1, minute(0), minute(0)),
        ("url", "number", True, 1, minute(1), minute(1)),
        ("url", "string", True, 1, minute(0), minute(0)),
    ]


def test_forward_clock_skew_is_harmful_only_beyond_allowed_lateness():
    messages = make_received_messages(
        *((0, event_minute, "a", 200) for event_minute in (-3, -1, 0, 1, 1.5))
    )
    assert collect_sorted_rows(topic_audit.clock_skew(messages)) == [
        ("a", 5, 2, 1, 1, 90.0, 180.0)
    ]


def test_late_ping_is_dropped_once_global_watermark_closes_its_window():
    messages = make_received_messages(
        (2, 2, "b", 200), (2, 0, "a", 200), *[(3, 0, "a", 200)] * 2, (3, 1, "a", 0)
    )
    assert collect_sorted_rows(
        topic_audit.lateness_by_delay(messages, (0, 60, 90))
    ) == [
        (0, 5, 3, 2),
        (60, 5, 2, 1),
        (90, 5, 0, 0),
    ]


def test_outage_is_detected_when_its_first_error_window_closes(either_plan):
    watermark_pings = [(n + 0.5, n, None, 200) for n in (2, 3, 9)]
    published = [(2.6, 0.25, "a", 503), (3.5, 1, "a", 0), (8, 1, "a", 0)]
    missed = [(4, 1, "b", 503), (1, 1, "b", None)]
    pending = [(10, 7, "a", 503), (10, 8, "a", 503)]
    delays = topic_audit.outage_detection_delay(
        make_received_messages(*watermark_pings, *published, *missed, *pending)
    )
    assert collect_sorted_rows(delays) == [
        ("a", minute(0.25), 2, minute(3.5), 195.0, "published"),
        ("a", minute(7), 2, None, None, "pending"),
        ("b", minute(1), 1, None, None, "missed"),
    ]
