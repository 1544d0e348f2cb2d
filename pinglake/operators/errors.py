"""Error breakdowns for the raw lake."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    min_by,
    struct,
    trim,
    try_divide,
    when,
)

from pinglake.functions.aggregates import (
    latency_from_totals,
    merged_totals,
    ping_totals,
    sum_where,
)
from pinglake.functions.columns import ascii_lower
from pinglake.functions.health import NO_CONNECTION_CODE, SUCCESS_CODE, is_error
from pinglake.workspace import materialize


def status_code_breakdown(pings: DataFrame) -> DataFrame:
    """Count each url's pings by HTTP status category and find its most frequent error code."""
    code = col("status_code")
    categories = {
        "ok": code == SUCCESS_CODE,
        "other_2xx": code.between(201, 299),
        "client_errors": code.between(400, 499),
        "server_errors": code.between(500, 599),
        "no_connection": code == NO_CONNECTION_CODE,
        "no_status": code.isNull(),
    }
    categories["other_codes"] = ~reduce(operator.or_, categories.values())
    error_sort_key = when(is_error(), struct(-col("pings"), code))
    return (
        pings.groupBy("url", code)
        .agg(count("*").alias("pings"))
        .groupBy("url")
        .agg(
            F.sum("pings").alias("total_pings"),
            *(
                sum_where(condition, "pings").alias(name)
                for name, condition in categories.items()
            ),
            min_by(code, error_sort_key).alias("top_error_code"),
        )
    )


def db_status_impact(pings: DataFrame) -> DataFrame:
    """Aggregate pings, errors, latency and share of all errors per reported database state.

    States are normalized by trimming spaces and lowercasing ASCII letters.
    """
    state_totals = materialize(
        pings.groupBy("db_status", "url")
        .agg(*ping_totals())
        .groupBy(ascii_lower(trim("db_status")).alias("db_state"))
        .agg(*merged_totals(), count_distinct("url").alias("endpoints"))
    )
    total_errors = state_totals.agg(F.sum("error_count")).scalar()
    return state_totals.select(
        "db_state",
        "total_pings",
        "error_count",
        latency_from_totals(),
        "endpoints",
        try_divide("error_count", total_errors).alias("error_share"),
    )
