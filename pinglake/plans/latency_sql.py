"""DuckDB SQL equivalents of the exact-result `pinglake.plans.latency` jobs, with default settings."""

from pinglake.plans.common_sql import IS_ANSWERED, IS_CLEAN, RAW_CTE, STORED_CTE

LATENCY_PERCENTILES = f"""
WITH {RAW_CTE}
SELECT url, date_trunc('hour', timestamp) AS hour_start, count(*) AS answered,
    avg(latency_ms) AS mean_ms, quantile_cont(latency_ms, 0.5) AS p50_ms,
    quantile_cont(latency_ms, 0.95) AS p95_ms, quantile_cont(latency_ms, 0.99) AS p99_ms,
    max(latency_ms) AS max_ms, count(*) FILTER (latency_ms > 300) AS slow_pings
FROM raw WHERE {IS_ANSWERED} AND timestamp IS NOT NULL GROUP BY ALL
"""

LATENCY_OUTLIERS = f"""
WITH {RAW_CTE},
centred AS (
    SELECT url, timestamp, latency_ms, median(latency_ms) OVER (PARTITION BY url) AS median_ms
    FROM raw WHERE {IS_ANSWERED} AND url IS NOT NULL
)
SELECT *, median(abs(latency_ms - median_ms)) OVER (PARTITION BY url) AS mad_ms,
    (latency_ms - median_ms) / nullif(mad_ms, 0) AS score
FROM centred QUALIFY score > 10.000001
"""

SMOOTHED_LATENCY = f"""
WITH {STORED_CTE},
series AS (
    SELECT url, start_time, avg(avg_latency) AS latency_ms
    FROM stored WHERE {IS_CLEAN} AND url IS NOT NULL GROUP BY ALL
)
SELECT *, list_reduce(
    list(latency_ms) OVER (PARTITION BY url ORDER BY start_time),
    lambda level, latency: 0.1 * latency + 0.9 * level
) AS smoothed_ms
FROM series
"""
