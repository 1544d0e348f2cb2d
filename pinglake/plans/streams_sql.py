"""DuckDB reference queries for `pinglake.plans.streams`."""

from pinglake.plans.common_sql import (
    DECODED_CTE,
    IS_ANSWERED,
    IS_CLEAN,
    PING_AGGREGATES,
    RAW_CTE,
    UPTIME,
    closed_windows_query,
    watermark_subquery,
    windows_query,
)

RAW_ARCHIVE = f"""
WITH {DECODED_CTE} SELECT timestamp, url, status_code, latency_ms, db_status FROM decoded
"""

CLOSED_WINDOW_METRICS = f"WITH {DECODED_CTE} {closed_windows_query('decoded')}"

GUARDED_METRICS = f"""
WITH {DECODED_CTE},
corrected AS (
    SELECT * REPLACE (
        if(timestamp - received_at > INTERVAL 5 SECOND, received_at, timestamp) AS timestamp
    )
    FROM decoded
)
{closed_windows_query("corrected")}
"""

FIVE_MINUTE_METRICS = f"WITH {RAW_CTE} {closed_windows_query('raw', 5)}"

DEDUPLICATED_METRICS = f"""
WITH {RAW_CTE}, once AS (SELECT DISTINCT * FROM raw) {closed_windows_query("once")}
"""

SLIDING_UPTIME = f"""
WITH {RAW_CTE},
sliding AS (
    SELECT date_trunc('minute', timestamp) - to_minutes(age) AS start_time,
        start_time + INTERVAL 5 MINUTE AS end_time, url, {PING_AGGREGATES}
    FROM (SELECT *, unnest(range(5)) AS age FROM raw) GROUP BY start_time, url
)
SELECT *, {UPTIME} AS uptime_pct FROM sliding WHERE end_time <= {watermark_subquery("raw")}
"""

ERROR_BURSTS = f"""
WITH {RAW_CTE},
failed AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY url ORDER BY timestamp)
        + INTERVAL 2 MINUTE AS opens
    FROM raw WHERE status_code <> 200 AND timestamp IS NOT NULL AND url IS NOT NULL
),
labelled AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY url ORDER BY timestamp) AS burst
    FROM failed
)
SELECT url, min(timestamp) AS first_error, max(timestamp) AS last_error, count(*) AS errors,
    count(*) FILTER (status_code = 0) AS no_connection
FROM labelled GROUP BY url, burst
HAVING last_error + INTERVAL 2 MINUTE <= {watermark_subquery("failed")}
"""

SILENCE_ALERTS = f"""
WITH {RAW_CTE},
heard AS (SELECT DISTINCT url, timestamp FROM raw WHERE timestamp IS NOT NULL AND url IS NOT NULL)
SELECT url, timestamp AS last_ping, timestamp + INTERVAL 3 MINUTE AS alert_at FROM heard
QUALIFY coalesce(lead(timestamp) OVER (PARTITION BY url ORDER BY timestamp) > alert_at, true)
    AND alert_at < {watermark_subquery("heard")}
"""

BURN_RATE_ALERTS = f"""
WITH {RAW_CTE}, heard AS (SELECT * FROM raw WHERE url IS NOT NULL), steps AS ({windows_query("heard", 5)}),
checks AS (
    SELECT DISTINCT url, unnest([end_time, end_time + INTERVAL 5 MINUTE]) AS alert_at FROM steps
),
rated AS (
    SELECT checks.url, alert_at, sum(error_count) / sum(total_pings) * 1000 AS long_rate,
        any_value(error_count / total_pings * 1000) FILTER (end_time = alert_at) AS short_rate,
        coalesce(short_rate > 14.4 AND long_rate > 14.4, false) AS burning
    FROM checks JOIN steps ON checks.url = steps.url
        AND start_time >= alert_at - INTERVAL 1 HOUR AND end_time <= alert_at
    GROUP BY checks.url, alert_at
)
SELECT url, alert_at,
    if(burning, 'firing', if(short_rate IS NULL, 'no_data', 'resolved')) AS state,
    short_rate, long_rate
FROM rated WHERE alert_at <= {watermark_subquery("heard")}
QUALIFY burning <> lag(burning, 1, false) OVER (PARTITION BY url ORDER BY alert_at)
"""

BASELINE_BREACHES = f"""
WITH {RAW_CTE},
baselines AS (
    SELECT url, list(avg_latency ORDER BY avg_latency)[(count(*) + 1) // 2] AS baseline_ms
    FROM metric_windows WHERE {IS_CLEAN} AND avg_latency > 0 GROUP BY url
)
SELECT url, timestamp, latency_ms, baseline_ms, latency_ms / baseline_ms AS ratio
FROM raw JOIN baselines USING (url) WHERE {IS_ANSWERED} AND latency_ms > 4 * baseline_ms
"""
