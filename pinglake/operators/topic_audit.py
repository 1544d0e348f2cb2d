"""Audit the topic for offset gaps, schema drift, clock skew and late-arriving data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType

from pinglake.distributed.joins import LookupTable
from pinglake.distributed.sequences import with_previous_non_null
from pinglake.functions.health import is_error
from pinglake.functions.json_text import (
    matches_schema_fast,
    json_type,
    deduplicate_members,
    parse_members,
    decode_utf8,
)
from pinglake.functions.times import (
    MINUTE,
    add_seconds,
    floor_time,
    period_number,
    seconds_between,
)
from pinglake.operators.minutes import timeline_window, drop_null_urls
from pinglake.operators.wire import decode_pings
from pinglake.schemas import PINGS_SCHEMA, WIRE_SCHEMA
from pinglake.workspace import materialize, stage

# The JSON type of each field in the wire schema.
_DECLARED_JSON_TYPES = {
    field.name: "string" if field.dataType == StringType() else "number"
    for field in WIRE_SCHEMA
}


def topic_offset_gaps(messages: DataFrame, block_size: int = 4096) -> DataFrame:
    """Find offset gaps in each partition, with the arrival times before and after each gap.

    Offsets are first counted per block, so only records in blocks with a gap need sorting.
    """
    offset = col("record_offset")
    prev_offset = col("previous_offset")
    keys = ["partition_id", "block"]
    block = call_function("div", offset, lit(block_size))
    records = messages.select(
        "partition_id", offset, "received_at", block.alias("block")
    )
    blocks = stage(
        records.groupBy(*keys).agg(
            F.min(offset).alias("record_offset"),
            min_by("received_at", offset).alias("received_at"),
            F.max(offset).alias("last_offset"),
            max_by("received_at", offset).alias("last_received"),
            (F.max(offset) - F.min(offset) >= count("*")).alias("has_hole"),
        )
    )
    gap_block_records = LookupTable(
        blocks.filter("has_hole").select(*keys), keys
    ).attach_to(records, balanced=True)
    offset_ranges = with_previous_non_null(
        blocks.filter(~col("has_hole")).unionByName(
            gap_block_records, allowMissingColumns=True
        ),
        keys=["partition_id"],
        position=offset,
        values={
            "previous_offset": coalesce("last_offset", offset),
            "received_before": coalesce("last_received", "received_at"),
        },
    )
    return offset_ranges.filter(offset > prev_offset + 1).select(
        "partition_id",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing"),
        "received_before",
        col("received_at").alias("received_after"),
    )


def wire_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per field and JSON type, with first-seen and last-seen times.

    A declared field missing from a message is reported as ``absent``. There are few distinct
    schemas, so messages are aggregated by schema before the fields are exploded. Messages that
    pass the fast schema check skip parsing.
    """

    def build_field(name: Column, field_type: Column) -> Column:
        return struct(name.alias("key"), field_type.alias("json_type"))

    matches_schema = col("usual")
    parsed_schema = col("parsed_shape")
    inferred_schema = transform(
        "members", lambda entry: build_field(entry.key, json_type(entry.value))
    )
    declared_schema = array(
        *(
            build_field(lit(name), lit(field_type))
            for name, field_type in _DECLARED_JSON_TYPES.items()
        )
    )
    # Messages that are not JSON objects share a null schema, which yields no fields.
    schema_counts = (
        messages.withColumn("text", decode_utf8("value"))
        .withColumn("usual", matches_schema_fast("text", WIRE_SCHEMA))
        .withColumn("members", when(~matches_schema, parse_members("text")))
        .groupBy(matches_schema, inferred_schema.alias("parsed_shape"))
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn(
            "shape", when(matches_schema, declared_schema).otherwise(parsed_schema)
        )
    )
    missing_names = array_except(lit(PINGS_SCHEMA.names), col("shape.key"))
    missing_fields = transform(
        missing_names, lambda name: build_field(name, lit("absent"))
    )
    name = col("key")
    return (
        schema_counts.select(
            "*", inline(concat(deduplicate_members(col("shape")), missing_fields))
        )
        .groupBy(
            name.alias("member_name"),
            "json_type",
            name.isin(PINGS_SCHEMA.names).alias("declared"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def clock_skew(messages: DataFrame, delay_s: int = MINUTE) -> DataFrame:
    """Measure the skew between event time and broker arrival time per url.

    A ping timestamped after its arrival counts as ``ahead``: its monitor's clock must be fast. All
    urls share one watermark, so a lead greater than ``delay_s``, the allowed lateness, counts as
    ``harmful``: it closes every url's current window early, and the metrics appear to stall.
    """
    lead_s = seconds_between("received_at", "timestamp")
    return (
        decode_pings(messages, keep=["received_at"])
        .dropna(subset="timestamp")
        .groupBy("url")
        .agg(
            count("*").alias("total_pings"),
            count_if(lead_s > 0).alias("ahead"),
            count_if(lead_s > delay_s).alias("harmful"),
            count_if(-lead_s > delay_s).alias("late"),
            F.max(when(lead_s > 0, lead_s)).alias("max_lead_s"),
            F.max(when(lead_s < 0, -lead_s)).alias("max_lag_s"),
        )
    )


def lateness_by_delay(
    messages: DataFrame, delays_s: Sequence[int] = (0, 30, 60, 300, 900)
) -> DataFrame:
    """Count the worst-case dropped pings and affected windows for each watermark delay.

    In the worst case the watermark advances after every record: a one-minute window closes as soon
    as any ping arrives with an event time ``delay_s`` or more past its end. Pings that arrive for
    that window afterwards are dropped.
    """
    timestamped_pings = decode_pings(messages, keep=["received_at"]).dropna(
        subset="timestamp"
    )
    # Whether a ping closes a window under any of the delays changes only at multiples of this GCD.
    slot = floor_time("timestamp", math.gcd(MINUTE, *delays_s)).alias("slot")
    pings = stage(timestamped_pings.select("url", "received_at", slot))

    close_times = LookupTable(
        materialize(_window_close_times(pings, delays_s)), ["minute"]
    )
    late_conditions = {
        delay: col("received_at") > col(f"closed_{delay}") for delay in delays_s
    }
    window_counts = (
        close_times.attach_to(pings.withColumn("minute", period_number("slot", MINUTE)))
        .groupBy("url", "minute")
        .agg(
            count("*").alias("pings"),
            *(
                count_if(is_late).alias(f"lost_{delay}")
                for delay, is_late in late_conditions.items()
            ),
        )
    )
    delay_stats = (
        struct(
            lit(delay).alias("delay_s"),
            coalesce(F.sum("pings"), lit(0)).alias("total_pings"),
            coalesce(F.sum(f"lost_{delay}"), lit(0)).alias("lost_pings"),
            count_if(col(f"lost_{delay}") > 0).alias("windows_hit"),
        )
        for delay in late_conditions
    )
    return window_counts.agg(array(*delay_stats).alias("verdicts")).select(
        inline("verdicts")
    )


def outage_detection_delay(messages: DataFrame, delay_s: int = MINUTE) -> DataFrame:
    """Compute the earliest time each outage could have appeared in the metrics.

    An outage is a run of consecutive minutes with errors for one url. Windows close as in
    `lateness_by_delay` and include the errors received by then. An outage is ``published`` if any
    closed window includes an error, else ``pending`` if a window is still open, else ``missed``.
    """
    slot = floor_time("timestamp", math.gcd(MINUTE, delay_s)).alias("slot")
    # Successful pings only advance the watermark, so group them all under a null url.
    arrivals = stage(
        decode_pings(messages, keep=["received_at"])
        .dropna(subset="timestamp")
        .groupBy(slot, when(is_error(), col("url")).alias("url"))
        .agg(
            F.min("received_at").alias("received_at"),
            F.min("timestamp").alias("first_error"),
        )
    )
    errors = drop_null_urls(arrivals).withColumn(
        "minute", period_number("slot", MINUTE)
    )
    minute_rank = dense_rank().over(timeline_window())
    closed_at = col(f"closed_{delay_s}")
    detection_status = (
        when(col("visible_at").isNotNull(), "published")
        .when(col("is_open"), "pending")
        .otherwise("missed")
    )
    return (
        LookupTable(materialize(_window_close_times(arrivals, [delay_s])), ["minute"])
        .attach_to(errors)
        .withColumn("outage", col("minute") - minute_rank)
        .groupBy("url", "outage")
        .agg(
            F.min("first_error").alias("first_error"),
            (F.max("minute") - F.min("minute") + 1).alias("minutes"),
            F.min(when(closed_at >= col("received_at"), closed_at)).alias("visible_at"),
            bool_or(closed_at.isNull()).alias("is_open"),
        )
        .withColumns(
            {
                "delay_s": seconds_between("first_error", "visible_at"),
                "verdict": detection_status,
            }
        )
        .drop("outage", "is_open")
    )


def _window_close_times(pings: DataFrame, delays_s: Sequence[int]) -> DataFrame:
    """Compute each event minute's close time per delay as ``closed_<delay>``; null if still open.

    Uses a running minimum over time slots to avoid a running maximum over all records.
    """
    close_event = struct(
        period_number(add_seconds("slot", -col("delay_s") - MINUTE), MINUTE).alias(
            "minute"
        ),
        col("arrival").alias("closed_at"),
    )
    window_placeholder = struct(
        period_number("slot", MINUTE).alias("minute"),
        lit(None).cast("timestamp").alias("closed_at"),
    )
    # A ping that closes a window also closes all earlier ones.
    descending_window = Window.partitionBy("delay_s").orderBy(desc("minute"))
    close_time_aggs = (
        F.min(when(col("delay_s") == delay, col("closed_at"))).alias(f"closed_{delay}")
        for delay in set(delays_s)
    )
    return (
        pings.groupBy("slot")
        .agg(F.min("received_at").alias("arrival"))
        .withColumn("delay_s", explode(lit(list(delays_s))))
        .select("delay_s", inline(array(close_event, window_placeholder)))
        .withColumn("closed_at", F.min("closed_at").over(descending_window))
        .groupBy("minute")
        .agg(*close_time_aggs)
    )
