"""Helpers for building small test DataFrames and collecting results as plain Python values."""

import io
import json
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, time, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pinglake.schemas import (
    MESSAGES_SCHEMA,
    METRICS_SCHEMA,
    PINGS_SCHEMA,
    PROBES_SCHEMA,
)

NAN, INF = float("nan"), float("inf")


def utc_time(time_of_day: str, day: int = 6) -> datetime:
    """Return the UTC timestamp for an ISO time on the given day of April 2024."""
    return datetime.combine(
        datetime(2024, 4, day), time.fromisoformat(time_of_day), UTC
    )


def minute(number: float) -> datetime:
    """Return the timestamp ``number`` minutes after 2024-04-06 12:00 UTC."""
    return utc_time("12:00") + timedelta(minutes=number)


def ping(when, url="a", status=200, latency=100.0, db_status="connected") -> tuple:
    return when, url, status, latency, db_status


def window(number, url="a", latency=100.0, pings=60, errors=0) -> tuple:
    """Build a metrics row for the one-minute window starting at ``minute(number)``."""
    return minute(number), minute(number + 1), url, latency, pings, errors


def probe(body="{}", status=200, outcome="response") -> tuple:
    """Build a probe row for a request that starts at noon and takes 150,234 microseconds."""
    return (
        1,
        "a",
        minute(0),
        minute(0) + timedelta(microseconds=150_234),
        outcome,
        status,
        body,
    )


def wire_bytes(row: tuple) -> bytes:
    """Serialize a ping row to the JSON payload that a monitor sends."""
    return json.dumps(
        dict(zip(PINGS_SCHEMA.names, row, strict=True)), default=datetime.isoformat
    ).encode()


def arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(schema: StructType | str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(arrow_table(schema, rows), schema)


def pings_table(*rows: tuple) -> DataFrame:
    return table(PINGS_SCHEMA, rows)


def metrics_table(*rows: tuple) -> DataFrame:
    return table(METRICS_SCHEMA, rows)


def probes_table(*rows: tuple) -> DataFrame:
    return table(PROBES_SCHEMA, rows)


def messages_table(*payloads: bytes | None) -> DataFrame:
    """Build one message per payload, one minute apart, at consecutive offsets in partition 0."""
    return table(
        MESSAGES_SCHEMA,
        (
            (0, offset, minute(offset), payload)
            for offset, payload in enumerate(payloads)
        ),
    )


def collect_rows(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, selecting only ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by each column in order, with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_sorted_rows(df: DataFrame, *columns: str | Column) -> list[tuple]:
    return sort_rows(collect_rows(df, *columns))


def collect_column(df: DataFrame, column: str | Column) -> list:
    return [value for (value,) in collect_rows(df, column)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each node."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
