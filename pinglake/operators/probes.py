"""Convert the outcomes of a monitor's requests (probes) into the pings it publishes.

Only failed connections and responses with a JSON object body yield a ping. A service that hangs
or returns an HTML error page produces no ping, so uptime can be overstated;
`pinglake.operators.monitors.true_availability` measures by how much.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, json_object_keys, when
from pyspark.sql.types import StringType

from pinglake.functions.columns import prevent_filter_pushdown
from pinglake.functions.health import NO_CONNECTION_CODE
from pinglake.functions.json_text import is_valid_object, get_member, parse_object
from pinglake.functions.times import elapsed_ms
from pinglake.schemas import build_schema

# Request outcomes.
RESPONSE = "response"
CONNECTION_ERROR = "connection_error"
READ_TIMEOUT = "read_timeout"

# The JSON key for database status, and the fallbacks for a missing key and a failed connection.
DATABASE_MEMBER = "database"
DATABASE_UNKNOWN = "unknown"
DATABASE_DISCONNECTED = "disconnected"


def has_outcome(outcome: str) -> Column:
    """Return a predicate matching probes with exactly the given outcome."""
    return col("outcome") == outcome


def db_status(
    body: Column,
    parsed_body: Column,
    key: str = DATABASE_MEMBER,
    default: str = DATABASE_UNKNOWN,
) -> Column:
    """Extract ``key`` from the parsed body, or ``default`` if missing. A JSON null stays null."""
    is_missing = ~array_contains(json_object_keys(body), key)
    return coalesce(get_member(parsed_body, key), when(is_missing, default))


def yields_ping(parsed_body: Column) -> Column:
    """Return a predicate matching connection errors and responses with a JSON object body."""
    return has_outcome(CONNECTION_ERROR) | (
        has_outcome(RESPONSE) & is_valid_object(parsed_body)
    )


def ping_columns() -> list[Column]:
    """Return a probe's end time, url, status and latency. The last two are 0 on connection errors."""
    connection_failed = has_outcome(CONNECTION_ERROR)
    return [
        col("finished_at").alias("timestamp"),
        col("url"),
        when(connection_failed, NO_CONNECTION_CODE)
        .otherwise(col("status_code"))
        .alias("status_code"),
        when(connection_failed, 0.0)
        .otherwise(elapsed_ms("started_at", "finished_at"))
        .alias("latency_ms"),
    ]


def classify_probes(probes: DataFrame, key: str = DATABASE_MEMBER) -> DataFrame:
    """Add a ``usable`` flag (whether the probe yields a ping) and the ping's ``db_status``."""
    parsed_body = col("_body")
    connection_failed = has_outcome(CONNECTION_ERROR)
    reported_status = db_status(col("body"), parsed_body, key)
    classified_probes = (
        probes.withColumn(
            "_body", parse_object("body", build_schema(**{key: StringType()}))
        )
        .withColumn("usable", yields_ping(parsed_body))
        .withColumn(
            "db_status",
            when(connection_failed, DATABASE_DISCONNECTED).otherwise(reported_status),
        )
        .drop("_body")
    )
    return prevent_filter_pushdown(classified_probes, "usable")


def filter_usable_probes(probes: DataFrame) -> DataFrame:
    """Return the probes that yield a ping."""
    return classify_probes(probes).filter("usable").select(*probes.columns)


def probes_to_pings(probes: DataFrame, key: str = DATABASE_MEMBER) -> DataFrame:
    """Convert each usable probe into a ping."""
    return (
        classify_probes(probes, key)
        .filter("usable")
        .select(*ping_columns(), "db_status")
    )


def response_pings(probes: DataFrame) -> DataFrame:
    """Return pings for the probes that received a response, regardless of status code."""
    return probes_to_pings(probes.filter(has_outcome(RESPONSE)))


def failure_pings(probes: DataFrame) -> DataFrame:
    """Return pings for the probes that failed to connect."""
    return probes_to_pings(probes.filter(has_outcome(CONNECTION_ERROR)))
