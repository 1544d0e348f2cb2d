"""Encode and decode the wire format, one UTF-8 JSON object per ping, in batch or streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    octet_length,
    struct,
    to_json,
    when,
)

from pinglake.functions.columns import prevent_filter_pushdown, is_finite
from pinglake.functions.health import NO_CONNECTION_CODE
from pinglake.functions.json_text import (
    as_type,
    is_valid_object,
    get_member,
    get_corrupt_record,
    parse_object,
    parse_tagged,
    decode_utf8,
)
from pinglake.functions.times import (
    MONITOR_ZONE,
    add_seconds,
    parse_event_time,
    iso_json_options,
)
from pinglake.schemas import PINGS_SCHEMA, WIRE_SCHEMA

_HTTP_STATUS_RANGE = (100, 599)


def encode_pings(pings: DataFrame, time_zone: str = MONITOR_ZONE) -> DataFrame:
    """Serialize pings as keyless messages, with explicit nulls and timestamps in ``time_zone``."""
    options = {**iso_json_options(time_zone), "ignoreNullFields": "false"}
    return pings.select(
        to_json(struct(*PINGS_SCHEMA.names), options).cast("binary").alias("value")
    )


def decode_pings(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deserialize each message, returning the ``keep`` columns followed by the ping columns.

    Malformed messages are never dropped and never fail the job. One that is not a JSON object
    yields null in all five ping columns; a missing or mistyped field nulls only its own column.
    """
    return _with_parsed_ping(messages).select(*keep, *PINGS_SCHEMA.names)


def correct_fast_clocks(pings: DataFrame, max_lead_s: int) -> DataFrame:
    """Replace the event time with ``received_at`` if it is more than ``max_lead_s`` ahead of it.

    A ping timestamped after its arrival means its monitor's clock is fast. All urls share one
    watermark, so a single such ping would close their windows before the other pings arrive.
    """
    event_time = col("timestamp")
    received_at = col("received_at")
    is_ahead = event_time > add_seconds(received_at, max_lead_s)
    return pings.withColumn(
        "timestamp", when(is_ahead, received_at).otherwise(event_time)
    )


def parse_published_fields(messages: DataFrame) -> DataFrame:
    """Return the JSON text and fields of `encode_pings` messages, keeping timestamps as strings."""
    text = col("value").cast("string")
    fields = from_json(text, WIRE_SCHEMA).alias("members")
    return messages.select(text.alias("value"), fields).select("value", "members.*")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed ping columns and a ``reason``: the first failed rule, or null if valid.

    Late arrivals, duplicates, extra fields and a missing database status are all allowed.
    """
    status = col("status_code")
    latency = col("latency_ms")
    rules = {
        "empty": octet_length("value") > 0,
        "not_json_object": col("_is_object"),
        "bad_timestamp": col("timestamp").isNotNull(),
        "bad_url": col("url") != "",
        "bad_status": (status == NO_CONNECTION_CODE)
        | status.between(*_HTTP_STATUS_RANGE),
        "bad_latency": (latency >= 0) & is_finite(latency),
    }
    violations = (
        when(~is_valid.eqNullSafe(True), reason) for reason, is_valid in rules.items()
    )
    return (
        _with_parsed_ping(messages)
        .withColumn("reason", coalesce(*violations))
        .drop("_is_object")
    )


def _with_parsed_ping(messages: DataFrame) -> DataFrame:
    """Parse with the declared schema, falling back to per-field parsing for the few mismatches."""
    parsed = col("_declared")
    fallback = col("_misfit")
    ping_cols = {
        field.name: coalesce(
            get_member(parsed, field.name),
            as_type(get_member(fallback, field.name), field.dataType),
        )
        for field in WIRE_SCHEMA
    }
    decoded = (
        messages.withColumn("_text", decode_utf8("value"))
        .withColumn("_declared", parse_object("_text", WIRE_SCHEMA))
        .withColumn(
            "_misfit", parse_tagged(get_corrupt_record(parsed), WIRE_SCHEMA.names)
        )
        .withColumns(
            {
                **ping_cols,
                "_is_object": is_valid_object(parsed) | is_valid_object(fallback),
            }
        )
        .withColumn("timestamp", parse_event_time("timestamp"))
        .drop("_text", "_declared", "_misfit")
    )
    return prevent_filter_pushdown(decoded, *PINGS_SCHEMA.names)
