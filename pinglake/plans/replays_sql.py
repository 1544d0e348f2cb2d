"""DuckDB reference queries for `pinglake.plans.replays` with default settings."""

from pinglake.plans.common_sql import (
    DECODED_CTE,
    MOST_COMPLETE_FIRST,
    MINUTES_CTE,
    STORED_CTE,
    closed_windows_query,
    windows_query,
)


def _accepted_cte(delivery_expr: str) -> str:
    """Build the ``accepted`` CTE of pings whose window was still open at delivery time."""
    return f"""{DECODED_CTE},
delivered AS (SELECT *, {delivery_expr} AS delivery FROM decoded),
marks AS (
    SELECT delivery, max(max(timestamp)) OVER (
        ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 1 MINUTE AS watermark
    FROM delivered GROUP BY delivery
),
accepted AS (
    SELECT * FROM delivered JOIN marks USING (delivery)
    WHERE watermark IS NULL OR date_trunc('minute', timestamp) + INTERVAL 1 MINUTE > watermark
)"""


LAKES_AFTER_RESTART = f"""
WITH {_accepted_cte("received_at >= TIMESTAMP '2024-04-07 03:00:00'")},
archived AS (
    SELECT date_trunc('minute', timestamp) AS start_time, url, count(*) AS raw_rows
    FROM decoded GROUP BY ALL
)
SELECT archived.*, total_pings, error_count, avg_latency
FROM archived LEFT JOIN ({closed_windows_query("accepted")}) AS closed
    ON archived.start_time = closed.start_time AND archived.url IS NOT DISTINCT FROM closed.url
"""

METRICS_WITH_BOUNDED_LATENESS = f"""
WITH {_accepted_cte("time_bucket(INTERVAL 30 MINUTE, received_at)")} {closed_windows_query("accepted")}
"""

PINGS_AFTER_BACKLOG = f"""
WITH {DECODED_CTE}
SELECT partition_id, record_offset, timestamp, url, status_code, latency_ms, db_status
FROM decoded WHERE received_at >= TIMESTAMP '2024-04-07 02:45:00'
"""

UPSERTED_METRICS = f"WITH {DECODED_CTE} {windows_query('decoded')}"

HEALTH_BOARD = f"""
WITH {STORED_CTE}
SELECT url, end_time, avg_latency, total_pings, error_count, uptime_pct, status FROM stored
QUALIFY row_number() OVER (PARTITION BY url ORDER BY end_time DESC, {MOST_COMPLETE_FIRST}) = 1
"""

STATUS_ALERTS = f"""
WITH {MINUTES_CTE},
alerts AS (
    SELECT url, start_time, status,
        lag(status, 1, 'OK') OVER (PARTITION BY url ORDER BY start_time) AS previous_status
    FROM minutes QUALIFY status <> previous_status
)
SELECT *, lag(start_time) OVER (PARTITION BY url ORDER BY start_time) AS previous_since FROM alerts
"""
