"""SQL fragments shared by the job queries. All timestamps are normalized to naive UTC."""

import string


def select_star_utc(*columns: str) -> str:
    """Build a ``*`` projection with ``columns`` in UTC, regardless of the session time zone."""
    replacements = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in columns
    )
    return f"* REPLACE ({replacements})"


def round_half_even(expr: str, digits: int = 2) -> str:
    """Build an expression that rounds ``expr`` to ``digits`` decimal places, with ties to even."""
    return f"round_even(({expr}) * {10**digits}, 0) / {10**digits}"


def weighted_latency(condition: str) -> str:
    """Build an aggregate for the ping-weighted mean latency of windows matching ``condition``."""
    return f"sum(avg_latency * total_pings) FILTER ({condition}) / sum(total_pings) FILTER ({condition})"


def json_members_cte(table: str, column: str) -> str:
    """Build the ``objects`` and ``members`` CTEs for a JSON column.

    ``objects`` holds the rows where ``column`` is a JSON object. ``members`` explodes each object
    into one row per key, keeping the last value of a duplicate key.
    """
    return f"""
objects AS (
    SELECT * FROM {table} WHERE CASE WHEN json_valid({column}) THEN json_type({column}) = 'OBJECT' END
),
members AS (
    SELECT row_id, e.key AS name, e.type AS kind, e.value ->> '$' AS content
    FROM (SELECT row_id, if(json_valid({column}), {column}, '{{}}') AS document FROM objects),
        json_each(document) AS e
    QUALIFY row_number() OVER (PARTITION BY row_id, e.key ORDER BY e.id DESC) = 1
)"""


def ascii_lower(expr: str) -> str:
    """Build an expression that lowercases only the ASCII letters in ``expr``."""
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


UPTIME = "(total_pings - error_count) / nullif(total_pings, 0) * 100"
METRIC_COLUMNS = "start_time, end_time, url, avg_latency, total_pings, error_count"
MOST_COMPLETE_FIRST = "total_pings DESC, error_count DESC, avg_latency DESC NULLS LAST"
IS_ANSWERED = "status_code <> 0 AND isfinite(latency_ms)"
IS_CLEAN = "error_count = 0 AND isfinite(avg_latency)"

PING_AGGREGATES = """
    avg(latency_ms) AS avg_latency,
    count(*) AS total_pings,
    count(*) FILTER (status_code <> 200) AS error_count"""

LATENCY_LABEL = f"""
    CASE WHEN status = 'DOWN' AND avg_latency = 0 THEN 'N/A (Timeout)'
         WHEN isfinite(avg_latency) THEN CAST({round_half_even("avg_latency")} AS VARCHAR) || ' ms' END"""

RAW_CTE = f"raw AS (SELECT {select_star_utc('timestamp')} FROM pings)"

STORED_CTE = f"""
stored AS (
    SELECT {select_star_utc("start_time", "end_time")}, {UPTIME} AS uptime_pct,
        CASE WHEN error_count > 0 THEN 'DOWN'
             WHEN avg_latency > 300 AND NOT isnan(avg_latency) THEN 'SLOW'
             ELSE 'OK' END AS status
    FROM metric_windows
)"""

READABLE_CTE = f"""{STORED_CTE},
readable AS (
    SELECT stored.* FROM stored JOIN metric_files USING (file_id) WHERE file_state = 'whole'
)"""

MINUTES_CTE = f"""{STORED_CTE},
minutes AS (
    SELECT url, start_time, bool_or(error_count > 0) AS down,
        arg_max(status, list_position(['OK', 'SLOW', 'DOWN'], status)) AS status
    FROM stored WHERE url IS NOT NULL GROUP BY ALL
)"""

MESSAGES_CTE = f"""
messages AS MATERIALIZED (
    SELECT {select_star_utc("received_at")}, try(decode(value)) AS text, row_number() OVER () AS row_id
    FROM ping_messages
), {json_members_cte("messages", "text")}"""

DECODED_CTE = rf"""{MESSAGES_CTE},
decoded AS (
    SELECT * FROM messages LEFT JOIN (
        SELECT row_id,
            any_value(CASE WHEN regexp_matches(content, 'T.*(Z|[+-][\d:]+)$')
                           THEN make_timestamp(epoch_us(try_cast(content AS TIMESTAMPTZ)))
                           ELSE try_cast(content AS TIMESTAMP) END)
                FILTER (name = 'timestamp' AND regexp_matches(content, '^\d{{4}}-')) AS timestamp,
            any_value(content) FILTER (name = 'url') AS url,
            any_value(try_cast(content AS INTEGER))
                FILTER (name = 'status_code' AND kind IN ('BIGINT', 'UBIGINT')) AS status_code,
            any_value(try_cast(content AS DOUBLE))
                FILTER (name = 'latency_ms' AND kind <> 'VARCHAR') AS latency_ms,
            any_value(content) FILTER (name = 'db_status') AS db_status
        FROM members GROUP BY row_id
    ) USING (row_id)
)"""


def windows_query(table: str, minutes: int = 1) -> str:
    """Build a query that aggregates the pings in ``table`` into tumbling windows per URL."""
    return f"""
    SELECT time_bucket(INTERVAL {minutes} MINUTE, timestamp) AS start_time,
        start_time + INTERVAL {minutes} MINUTE AS end_time, url, {PING_AGGREGATES}
    FROM {table} WHERE timestamp IS NOT NULL GROUP BY start_time, url"""


def watermark_subquery(table: str) -> str:
    """Build a scalar subquery for the watermark after all pings in ``table`` are processed."""
    return f"(SELECT max(timestamp) - INTERVAL 1 MINUTE FROM {table})"


def closed_windows_query(table: str, minutes: int = 1) -> str:
    """Build a `windows_query` filtered to windows that end at or before the watermark."""
    return f"SELECT * FROM ({windows_query(table, minutes)}) WHERE end_time <= {watermark_subquery(table)}"
