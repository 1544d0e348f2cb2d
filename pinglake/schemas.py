"""Explicit schemas for all datasets. Readers never infer a schema from files."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of ``base`` if provided."""
    base_fields = base.fields if base else []
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# One request made by a monitor.
PROBES_SCHEMA = build_schema(
    monitor_id=LongType(),
    url=StringType(),
    started_at=TimestampType(),
    finished_at=TimestampType(),
    outcome=StringType(),
    status_code=IntegerType(),
    body=StringType(),
)

# A monitor startup event, with the settings in effect until its next startup.
MONITOR_STARTS_SCHEMA = build_schema(
    monitor_id=LongType(),
    started_at=TimestampType(),
    url=StringType(),
    sleep_s=IntegerType(),
)

# A scheduled maintenance period for a URL, all URLs on a host, or both. It runs from
# starts_at (inclusive) to ends_at (exclusive), and is open-ended if ends_at is null.
MAINTENANCE_PERIODS_SCHEMA = build_schema(
    period_id=LongType(),
    url=StringType(),
    host=StringType(),
    starts_at=TimestampType(),
    ends_at=TimestampType(),
)

# A topic record. Its value is a ping encoded as UTF-8 JSON.
MESSAGES_SCHEMA = build_schema(
    partition_id=LongType(),
    record_offset=LongType(),
    received_at=TimestampType(),
    value=BinaryType(),
)

# The fields of a message's JSON payload. The timestamp is an ISO-8601 string with a UTC offset.
WIRE_SCHEMA = build_schema(
    timestamp=StringType(),
    url=StringType(),
    status_code=IntegerType(),
    latency_ms=DoubleType(),
    db_status=StringType(),
)

# A decoded ping, as stored in the raw lake.
PINGS_SCHEMA = build_schema(
    timestamp=TimestampType(),
    url=StringType(),
    status_code=IntegerType(),
    latency_ms=DoubleType(),
    db_status=StringType(),
)

# Metrics for one endpoint and window, from start_time (inclusive) to end_time (exclusive).
METRICS_SCHEMA = build_schema(
    start_time=TimestampType(),
    end_time=TimestampType(),
    url=StringType(),
    avg_latency=DoubleType(),
    total_pings=LongType(),
    error_count=LongType(),
)

# Partial ping aggregates. Unlike means, sums and counts can be merged across batches and windows.
TOTALS_SCHEMA = build_schema(
    total_pings=LongType(),
    error_count=LongType(),
    latency_sum=DoubleType(),
    latency_count=LongType(),
)

# Window metrics with the ID of their source file in the lake.
METRICS_WITH_FILE_ID_SCHEMA = build_schema(METRICS_SCHEMA, file_id=LongType())

# An entry in the metrics lake's file listing.
METRIC_FILES_SCHEMA = build_schema(
    file_id=LongType(), modified_at=TimestampType(), file_state=StringType()
)
# The file_state value for a readable file.
FILE_STATE_WHOLE = "whole"
