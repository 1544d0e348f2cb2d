"""Generate a small dataset with far more data quality issues than real data.

All URLs, response bodies and malformed messages are synthetic. Values are sampled from short lists
so that ties, duplicates and exact boundary values occur frequently.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq

from pinglake.sources.tables import TABLES, table_path
from tests.rows import NAN, arrow_table, utc_time, window, wire_bytes

HOT_URL = "https://gateway.example/health"
URLS = [
    *[HOT_URL] * 4,
    "https://GATEWAY.example:8443/health/",
    "https://shop.example/health",
    "https://shop.example/health ",
    'https://ñandú.example?"quoted"\\',
    # These two sort differently by code point and by UTF-16 code unit.
    "～",
    "\U0001f4e1",
    "",
]
STATUS_CODES = [*[200] * 6, 0, 0, 201, 301, 404, 503, 503, 999, None]
LATENCIES = [
    0.0,
    -1.0,
    0.125,
    2.675,
    80.5,
    80.5,
    95.25,
    120.0,
    300.0,
    300.01,
    4999.99,
    None,
]
DB_STATUSES = [
    "connected",
    "connected",
    " Connected ",
    "ERROR",
    "CAÍDA",
    "\tconnected",
    "",
    None,
]
OUTCOMES = [
    *["response"] * 8,
    "connection_error",
    "read_timeout",
    "other_error",
    "Response",
]
BODIES = [
    *['{"status": "up", "database": "connected"}'] * 6,
    '\n{\n  "database": "error",\n  "cache": "caf\\u00e9"\n}\n',
    '{"database": "first", "database": "last"}',
    '{"database": {"primary": "up", "lag": [1, 2]}}',
    '{"database": null}',
    '{"database": true}',
    '{"Database": "up", "checks": {"database": "up"}}',
    '{"database": "conn',
    '{"database": "up"} trailing',
    '[{"database": "up"}]',
    "<html>Bad Gateway</html>",
    "{}",
    "",
    None,
]
RELEASE_BODIES = [
    *(
        f'{{"version": "{version}"}}'
        for version in ("1.9", "1.9", "1.10", "V2", "v2", "v2 ", "")
    ),
    '{"vers\\u0069on": "1.\\u0039", "note": "ends in a colon:"}',
    '{"version": "～", "version": "\U0001f4e1"}',
    '{"version": "～"}',
    '{"version": "1.9", "version": null}',
    '{"version": 2}',
    '{"Version": "3", "build": {"version": "3"}}',
    *BODIES[-8:],
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"\xff\xfe",
    b"not json",
    b"[1]",
    b"{}",
    b'{"url": "cut off',
    b'{"timestamp": "yesterday", "url": "x", "status_code": 200, "latency_ms": 1}',
    b'{"timestamp": "2024-04-07T02:50:00", "url": true, "status_code": "200", "latency_ms": "1"}',
    b'{"timestamp": "2024-04-06T22:50:00-04:00", "url": "x", "url": "y", "status_code": 200.5}',
    b'{"timestamp": "2024-04-07T02:50:00Z", "url": "x", "status_code": 4294967296, "new": [{}]}',
]
FILE_COUNT = 60


def write_messy_fleet(output_dir: str, seed: int = 7) -> None:
    """Write all tables to ``output_dir`` with their rows in random order."""
    rng = Random(seed)
    rows_by_table = {
        "pings": _add_duplicates(rng, _generate_pings(rng)),
        "ping_messages": list(_generate_messages(rng)),
        "probes": _add_duplicates(rng, _generate_probes(rng, BODIES)),
        "monitor_starts": _add_duplicates(rng, _generate_monitor_starts(rng)),
        "metric_windows": _add_duplicates(rng, _windows(rng)),
        "metric_files": list(_files(rng)),
        "release_probes": _add_duplicates(rng, _generate_probes(rng, RELEASE_BODIES)),
        "maintenance_periods": _add_duplicates(rng, _generate_maintenance_periods(rng)),
    }
    for name, rows in rows_by_table.items():
        rng.shuffle(rows)
        pq.write_table(arrow_table(TABLES[name], rows), table_path(output_dir, name))


def _add_duplicates(rng: Random, rows: Iterator[tuple]) -> list[tuple]:
    return [row for row in rows for _ in range(rng.choice([1, 1, 1, 1, 2, 3]))]


def _random_timestamp(rng: Random, start: datetime, minutes: int) -> datetime:
    """Return a random timestamp on a 20-second boundary, with up to one microsecond of jitter."""
    steps = rng.randrange(minutes * 3)
    return start + timedelta(
        seconds=20 * steps, microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_ping(rng: Random, timestamp: datetime | None) -> tuple:
    return timestamp, *map(
        rng.choice, ([*URLS, None], STATUS_CODES, LATENCIES, DB_STATUSES)
    )


def _generate_pings(rng: Random) -> Iterator[tuple]:
    for start in (utc_time("23:50"), utc_time("00:50", 7), utc_time("02:50", 7)):
        yield from (
            _random_ping(rng, _random_timestamp(rng, start, 20)) for _ in range(250)
        )
    yield from (
        _random_ping(rng, timestamp)
        for timestamp in [None] * 20 + [utc_time("09:00", 1)]
    )
    yield utc_time("23:55"), HOT_URL, 200, NAN, "connected"
    yield from [(None,) * 5] * 3


def _generate_messages(rng: Random) -> Iterator[tuple]:
    for partition in range(3):
        for offset in rng.sample(range(220), 200):
            received_at = _random_timestamp(rng, utc_time("02:25", 7), 70)
            delay = timedelta(
                seconds=rng.choice([0, 0, 0, -20, 60, 120, 400, 2000, 90_000])
            )
            payload = wire_bytes(_random_ping(rng, received_at - delay))
            value = rng.choice(MALFORMED_MESSAGES) if rng.random() < 0.15 else payload
            yield partition, offset, received_at, value


def _generate_probes(rng: Random, bodies: list[str | None]) -> Iterator[tuple]:
    for _ in range(400):
        start = _random_timestamp(rng, utc_time("02:55", 7), 10)
        outcome = rng.choice(OUTCOMES)
        end = start + timedelta(
            microseconds=rng.choice([-15, 5, 80_125, 150_234, 300_000])
        )
        response = rng.choice(STATUS_CODES), rng.choice(bodies)
        yield rng.choice([1, 1, 2, 3, 4]), rng.choice(
            URLS
        ), start, end, outcome, *response


def _generate_monitor_starts(rng: Random) -> Iterator[tuple]:
    start_times = [
        utc_time("08:00", 4),
        utc_time("12:00"),
        utc_time("02:57", 7),
        utc_time("03:00", 7),
    ]
    for monitor_id in (1, 2, 3, *range(10, 25)):
        for started_at in rng.sample(start_times, 2):
            url = rng.choice([*URLS, "https://never.example"])
            yield monitor_id, started_at, url, rng.choice([None, 5, 10])


def _windows(rng: Random) -> Iterator[tuple]:
    # Minute offsets from noon on 6 April, including two days earlier, around noon and the evening.
    minute_offsets = [
        *range(-2885, -2875),
        *range(-730, -710),
        *range(-10, 10),
        *range(500, 610),
    ]
    shared_outages = [range(start, start + 4) for start in (510, 530, 550, 570)]
    for url in [*URLS, None]:
        outages = rng.sample(shared_outages, 2)
        for offset in minute_offsets[: rng.choice([None, None, -20])]:
            shared_outages_only = 505 <= offset < 580
            if not shared_outages_only and rng.random() < 0.15:
                continue
            pings = rng.choice([1, 8, 60, 3000])
            is_down = (
                any(offset in outage for outage in outages)
                if shared_outages_only
                else rng.random() < 0.3
            )
            errors = rng.choice([1, pings]) if is_down else 0
            latency = rng.choice([*LATENCIES, NAN])
            yield *window(offset, url, latency, pings, errors), rng.randrange(
                5, FILE_COUNT + 3
            )


def _generate_maintenance_periods(rng: Random) -> Iterator[tuple]:
    hosts = [
        None,
        None,
        "Gateway.Example",
        "shop.example",
        "ÑANDÚ.example",
        "",
        HOT_URL,
    ]
    for period_id in range(40):
        start = _random_timestamp(
            rng,
            rng.choice([utc_time("23:50", 5), utc_time("11:50"), utc_time("20:30")]),
            20,
        )
        end = start + timedelta(seconds=rng.choice([-90, 0, 1, 60, 120, 700]))
        yield period_id, rng.choice([*URLS, None, None]), rng.choice(hosts), start, end
    yield 40, None, "SHOP.example", utc_time("22:00"), None
    yield 41, "～", None, utc_time("12:00", 3), utc_time("00:05", 6)


def _files(rng: Random) -> Iterator[tuple]:
    for file_id in range(FILE_COUNT):
        state = (
            rng.choice(["whole", "whole", "zero_bytes", "torn"])
            if file_id > 25
            else "whole"
        )
        yield file_id, utc_time("21:50") - timedelta(minutes=file_id // 3), state
