"""Timestamp arithmetic, parsing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    get_json_object,
    lit,
    pmod,
    regexp_replace,
    rint,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    unix_seconds,
    when,
)

from pinglake.functions.columns import ColumnOrName, as_column

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MICROS_PER_SECOND = 1_000_000

# Time zone that monitors use for ping timestamps.
MONITOR_ZONE = "America/Santiago"

_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxxxx"
_STANDARD_ISO_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}[+-]\d\d:\d\d\z"
# Matches both ISO-8601 formats: extended and basic (no separators).
_LENIENT_ISO_PATTERN = (
    r"\A(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"(?:[T ](?<hour>\d\d):?(?<minute>\d\d)(?::?(?<seconds>\d\d)(?:[.,](?<fraction>\d+))?)?"
    r"(?<offset>Z|[+-]\d\d(?::?\d\d){0,2})?|(?<=-\d\d))\z"
)
# Normalize to the extended format, then fill in defaults for a missing time, seconds or offset.
_ISO_NORMALIZATION_RULES = (
    (
        _LENIENT_ISO_PATTERN,
        "${year}-${month}-${day}T${hour}:${minute}:${seconds}.${fraction}0${offset}",
    ),
    ("T::", "T00:00:"),
    (r":\.", ":00."),
    (r"\.\d+\z", "$0Z"),
)


def floor_time(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Round a timestamp down to the start of its UTC period of length ``period_seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros, lit(period_seconds * MICROS_PER_SECOND))
    )


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    offset_micros = lit(seconds).cast("long") * MICROS_PER_SECOND
    return timestamp_micros(unix_micros(timestamp) + offset_micros)


def add_minutes(timestamp: ColumnOrName, minutes: Column | int) -> Column:
    """Add a whole number of minutes to a timestamp."""
    return add_seconds(timestamp, lit(minutes).cast("long") * MINUTE)


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes from ``start`` to ``end``, rounded down."""
    micros = unix_micros(end) - unix_micros(start)
    return floor(micros / (MINUTE * MICROS_PER_SECOND))


def elapsed_ms(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded half to even to two decimals.

    Rounding is done in units of 10 microseconds, where ties are exactly representable in binary.
    """
    hundredths = rint((unix_micros(end) - unix_micros(start)) / 10).cast("long")
    return hundredths / 100


def local_hour(timestamp: ColumnOrName, zone: str = MONITOR_ZONE) -> Column:
    """Return the hour of day in ``zone``, using the UTC offset in effect at the timestamp."""
    return pmod(period_number(from_utc_timestamp(timestamp, zone), HOUR), lit(24)).cast(
        "int"
    )


def iso_json_options(zone: str = MONITOR_ZONE) -> dict[str, str]:
    """Return ``to_json`` options that format timestamps like `local_iso_time`."""
    return {"timeZone": zone, "timestampFormat": _ISO_FORMAT}


def local_iso_time(timestamp: ColumnOrName, zone: str = MONITOR_ZONE) -> Column:
    """Format a timestamp as ISO-8601 with microseconds and the zone's UTC offset at that time."""
    return _format_timestamp(timestamp, iso_json_options(zone))


def format_clock_time(timestamp: ColumnOrName, zone: str = "UTC") -> Column:
    """Format a timestamp as the time of day, like ``23:30:00``."""
    return _format_timestamp(
        timestamp, {"timeZone": zone, "timestampFormat": "HH:mm:ss"}
    )


def parse_event_time(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    A plain cast would also accept partial values such as ``2024`` or ``12:30``, and would interpret
    values without an offset in the session time zone.
    """
    text = normalized = as_column(text)
    for pattern, replacement in _ISO_NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    return (
        when(text.rlike(_STANDARD_ISO_PATTERN), text)
        .when(text.rlike(_LENIENT_ISO_PATTERN), normalized)
        .try_cast("timestamp")
    )


def _format_timestamp(timestamp: ColumnOrName, options: dict[str, str]) -> Column:
    """Format with ``to_json``, the only built-in formatter that accepts an explicit time zone."""
    json_text = to_json(struct(as_column(timestamp).alias("at")), options)
    return get_json_object(json_text, "$.at")
