"""DuckDB SQL equivalents of the jobs in `pinglake.plans.housekeeping`, with default settings."""

from pinglake.plans.common_sql import (
    MOST_COMPLETE_FIRST,
    METRIC_COLUMNS,
    RAW_CTE,
    READABLE_CTE,
    STORED_CTE,
    weighted_latency,
    windows_query,
)

CHRONOLOGICAL_EXPORT = f"""
WITH {STORED_CTE}
SELECT row_number() OVER (ORDER BY end_time, url, total_pings, error_count, avg_latency, start_time)
    AS position, {METRIC_COLUMNS}
FROM stored
"""

COMPACTED_METRICS = f"""
WITH {READABLE_CTE}
SELECT {METRIC_COLUMNS}, count(*) OVER (PARTITION BY url, start_time) AS versions,
    CAST(start_time AS DATE) AS event_date
FROM readable
QUALIFY row_number() OVER (PARTITION BY url, start_time ORDER BY {MOST_COMPLETE_FIRST}, end_time DESC) = 1
"""

RAW_COMPACTION_SUMMARY = f"""
WITH {RAW_CTE}
SELECT CAST(timestamp AS DATE) AS event_date, url, count(*) AS rows_before,
    if(event_date IS NULL, count(*),
        count(DISTINCT (timestamp, status_code, latency_ms, db_status))) AS rows_after,
    min(timestamp) AS first_ping, max(timestamp) AS last_ping
FROM raw GROUP BY event_date, url
"""

BACKFILLED_METRICS = f"""
WITH {RAW_CTE}, {STORED_CTE},
candidates AS (
    SELECT {METRIC_COLUMNS}, true AS is_stored FROM stored
    UNION ALL
    SELECT *, false FROM ({windows_query("raw")})
)
SELECT {METRIC_COLUMNS},
    CASE WHEN is_stored THEN 'kept'
         WHEN bool_or(is_stored) OVER (PARTITION BY url, start_time) THEN 'updated'
         ELSE 'inserted' END AS action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY url, start_time
    ORDER BY total_pings DESC, is_stored DESC, {MOST_COMPLETE_FIRST}, end_time DESC
) = 1
"""

HOURLY_HISTORY_AFTER_EXPIRY = f"""
WITH {RAW_CTE}
SELECT url, date_trunc('hour', timestamp) AS hour_start,
    if(timestamp < TIMESTAMP '2024-04-07 01:00:00', 'archived', 'raw') AS tier,
    count(*) AS total_pings, count(*) FILTER (status_code <> 200) AS error_count,
    avg(latency_ms) AS avg_latency
FROM raw GROUP BY ALL
"""

HOURLY_ROLLUP = f"""
WITH {READABLE_CTE}
SELECT url, date_trunc('hour', start_time) AS hour_start, count(*) AS windows,
    sum(total_pings)::BIGINT AS total_pings, sum(error_count)::BIGINT AS error_count,
    {weighted_latency("isfinite(avg_latency)")} AS avg_latency,
    avg(uptime_pct) AS mean_uptime_pct
FROM readable GROUP BY url, hour_start
"""
