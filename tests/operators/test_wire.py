"""Wire format tests. All messages are synthetic, and many are intentionally malformed."""

import json
from datetime import UTC, datetime
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from pinglake.operators.wire import decode_pings, encode_pings, validate_messages
from tests.rows import (
    utc_time,
    collect_column,
    messages_table,
    minute,
    ping,
    pings_table,
    collect_rows,
    wire_bytes,
)

NULL_PING = (None,) * 5

PING_STRATEGY = st.tuples(
    st.none()
    | st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)),
    st.none() | st.text(),
    st.none() | st.integers(-(2**31), 2**31 - 1),
    st.none() | st.floats(allow_nan=False, allow_infinity=False),
    st.none() | st.text('"\\:{} é\U0001f4e1'),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(PING_STRATEGY, min_size=30, max_size=60))
def test_encode_decode_round_trip(pings):
    assert collect_rows(decode_pings(encode_pings(pings_table(*pings)))) == pings


def test_encoding_keeps_null_fields_and_disambiguates_repeated_dst_hour():
    pings = pings_table(
        ping(utc_time("02:30", 7)), ping(utc_time("03:30", 7)), NULL_PING
    )
    first, second, all_null = map(
        json.loads, collect_column(encode_pings(pings), "value")
    )
    assert first == {
        "timestamp": "2024-04-06T23:30:00.000000-03:00",
        "url": "a",
        "status_code": 200,
        "latency_ms": 100.0,
        "db_status": "connected",
    }
    assert second["timestamp"] == "2024-04-06T23:30:00.000000-04:00"
    assert all_null == dict.fromkeys(first)


def test_invalid_field_nulls_only_its_own_column():
    expected = {
        b'{"timestamp": "bad", "url": "a", "latency_ms": 1.5}': (
            None,
            "a",
            None,
            1.5,
            None,
        ),
        b'{"status_code": "200", "latency_ms": 7}': (None, None, None, 7.0, None),
        b'{"status_code": 200.0, "latency_ms": 1e2}': (None, None, None, 100.0, None),
        b'{"status_code": 2147483648, "url": " a"}': (None, " a", None, None, None),
        b'{"status_code": -1, "latency_ms": "NaN"}': (None, None, -1, None, None),
        b'{"status_code": [200], "db_status": "a:"}': (None, None, None, None, "a:"),
        b'{"latency_ms": {"url": "inner"}, "db_status": ""}': (
            None,
            None,
            None,
            None,
            "",
        ),
        b'{"url": true, "db_status": {"a": "b"}}': (
            None,
            "true",
            None,
            None,
            '{"a":"b"}',
        ),
        b'{"status_code": "", "db_status": {"a": " b"}}': (
            None,
            None,
            None,
            None,
            '{"a":" b"}',
        ),
        b'{"status_code": 200, "status_code": "x", "URL": "a"}': NULL_PING,
        b'{"status_code": "x", "status_code": 200}': (None, None, 200, None, None),
        b'{"timestamp": 1712404800}': NULL_PING,
    }
    assert collect_rows(decode_pings(messages_table(*expected))) == list(
        expected.values()
    )


def test_malformed_or_non_object_json_decodes_to_all_nulls():
    values = [
        None,
        b"",
        b" ",
        b"null",
        b'[{"url": "a"}]',
        b'{"url": "a"',
        b'{"url": "a"} x',
    ]
    values += [
        b'{"url": "a"}{"url": "b"}',
        b"{'url': 'a'}",
        b'{"url": "\xff"}',
        b'{"url": "a",}',
    ]
    assert collect_rows(decode_pings(messages_table(*values))) == [NULL_PING] * len(
        values
    )


def test_decoding_fuzzed_messages_matches_strict_json_parser():
    rng = Random(3)
    values = [
        _corrupt_message(rng, wire_bytes(ping(None, "http://a/b"))) for _ in range(5000)
    ]
    decoded = collect_rows(
        decode_pings(messages_table(*values)), "url", "status_code", "latency_ms"
    )
    assert dict(zip(values, decoded, strict=True)) == {
        value: _reference_parse(value) for value in values
    }


def test_rejection_reason_is_first_failed_validation():
    expected = {
        wire_bytes(ping(minute(0), db_status=None)): None,
        wire_bytes(ping(minute(0), status=0, latency=0)): None,
        None: "empty",
        b"": "empty",
        b" ": "not_json_object",
        b"{}": "bad_timestamp",
        wire_bytes(ping(minute(0), url="", status=99)): "bad_url",
        wire_bytes(ping(minute(0), status=600, latency=-1)): "bad_status",
        wire_bytes(ping(minute(0), latency=-0.01)): "bad_latency",
        wire_bytes(ping(minute(0))).replace(b"100.0", b"1e999"): "bad_latency",
    }
    reasons = collect_column(validate_messages(messages_table(*expected)), "reason")
    assert reasons == list(expected.values())


def _corrupt_message(rng: Random, message: bytes) -> bytes:
    replacements = [b"", *(bytes([byte]) for byte in b'"\\:,{}[] \n0e\xc3')]
    for _ in range(rng.randint(1, 2)):
        start = rng.randrange(len(message) + 1)
        message = (
            message[:start]
            + rng.choice(replacements)
            + message[start + rng.randint(0, 1) :]
        )
    return message


def _reference_parse(value: bytes) -> tuple:
    try:
        fields = json.loads(value.decode())
    except ValueError:
        fields = {}
    field_types = {"url": (str,), "status_code": (int,), "latency_ms": (int, float)}
    return tuple(
        fields[name] if type(fields.get(name)) in allowed_types else None
        for name, allowed_types in field_types.items()
    )
