"""Split a topic's messages into valid pings and a quarantine table that keeps the raw payloads."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType

from pinglake.operators.wire import validate_messages
from pinglake.schemas import MESSAGES_SCHEMA, PINGS_SCHEMA, build_schema
from pinglake.sources.lakes import read_parquet_or_empty, write_parquet

QUARANTINE_SCHEMA = build_schema(MESSAGES_SCHEMA, reason=StringType())


class QuarantineResult(NamedTuple):
    """The valid and rejected output tables. Every message is in exactly one."""

    valid: DataFrame
    rejected: DataFrame


def quarantine_messages(messages: DataFrame, path: str) -> QuarantineResult:
    """Write messages to ``verdict=valid`` and ``verdict=rejected`` under a new ``path``.

    A single partitioned write produces both tables, so each message is parsed once and neither
    can appear without the other. Raises ``RuntimeError`` if input and output row counts differ.
    """
    spark = messages.sparkSession
    is_valid = col("reason").isNull()
    validated = validate_messages(messages).withColumns(
        {
            "verdict": when(is_valid, "valid").otherwise("rejected"),
            "value": when(~is_valid, col("value")),
        }
    )
    write_parquet(validated, path, partition_by=["verdict"])

    tables = QuarantineResult(
        valid=read_parquet_or_empty(spark, f"{path}/verdict=valid", PINGS_SCHEMA),
        rejected=read_parquet_or_empty(
            spark, f"{path}/verdict=rejected", QUARANTINE_SCHEMA
        ),
    )
    written_count = sum(table.count() for table in tables)
    expected_count = messages.count()
    if written_count != expected_count:
        raise RuntimeError(
            f"{path} holds {written_count} rows for {expected_count} messages"
        )
    return tables
