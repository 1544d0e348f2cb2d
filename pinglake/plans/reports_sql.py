"""DuckDB reference queries for `pinglake.plans.reports` with default settings."""

from string import ascii_lowercase, ascii_uppercase

from pinglake.plans.common_sql import (
    MOST_COMPLETE_FIRST,
    IS_CLEAN,
    LATENCY_LABEL,
    STORED_CTE,
    UPTIME,
    ascii_lower,
    json_members_cte,
    round_half_even,
    select_star_utc,
    weighted_latency,
)


def _latest_windows_cte(n: int) -> str:
    """Build the ``newest`` CTE: the latest ``n`` windows per URL, with count and position."""
    return f"""{STORED_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY end_time DESC, {MOST_COMPLETE_FIRST}) AS age
    FROM stored QUALIFY age <= {n}
),
newest AS (
    SELECT *, CAST(count(*) OVER (PARTITION BY url) AS INTEGER) AS windows,
        CAST(row_number() OVER (PARTITION BY url ORDER BY age DESC) AS INTEGER) AS position
    FROM ranked
)"""


QOS_REPORT_PER_URL = f"""
WITH {_latest_windows_cte(10)}
SELECT url, position, windows, end_time, {round_half_even("avg_latency")} AS avg_latency, total_pings,
    error_count, {round_half_even("uptime_pct")} AS uptime_pct
FROM newest
"""

CHART_SERIES_PER_URL = f"""
WITH {_latest_windows_cte(60)}
SELECT url, position, end_time, avg_latency, 300 AS threshold_ms, uptime_pct, error_count
FROM newest
"""

CURRENT_HEALTH_PER_URL = f"""
WITH {_latest_windows_cte(1)}
SELECT url, end_time, strftime(end_time, '%H:%M:%S') AS updated, avg_latency, error_count,
    uptime_pct, status, if(status = 'DOWN', {round_half_even("uptime_pct", 1)}, NULL) AS down_uptime,
    {LATENCY_LABEL} AS latency_label
FROM newest
"""

CHART_DOWNSAMPLE = f"""
WITH {STORED_CTE}
SELECT url, date_trunc('hour', start_time) AS hour_start, count(*) AS windows,
    first(avg_latency ORDER BY start_time, avg_latency DESC) AS first_ms,
    last(avg_latency ORDER BY start_time, avg_latency) AS last_ms,
    min(avg_latency) AS min_ms, first(start_time ORDER BY avg_latency, start_time) AS min_at,
    max(avg_latency) AS max_ms, first(start_time ORDER BY avg_latency DESC, start_time) AS max_at
FROM stored WHERE url IS NOT NULL AND isfinite(avg_latency) GROUP BY ALL
"""

DAILY_UPTIME_REPORT = f"""
WITH {STORED_CTE}
SELECT ['day_url', 'day', 'url', 'all'][grouping(event_date, url) + 1] AS level, event_date, url,
    count(*) AS windows, count(*) FILTER (status = 'DOWN') AS down_windows,
    count(*) FILTER (status = 'SLOW') AS slow_windows, avg(uptime_pct) AS mean_uptime_pct,
    sum(total_pings - error_count) / nullif(sum(total_pings), 0) * 100 AS ping_uptime_pct
FROM (SELECT *, CAST(start_time AS DATE) AS event_date FROM stored) GROUP BY CUBE (event_date, url)
"""

WORST_ENDPOINTS_DAILY = f"""
WITH {STORED_CTE},
days AS (
    SELECT CAST(start_time AS DATE) AS event_date, url, sum(total_pings)::BIGINT AS total_pings,
        sum(error_count)::BIGINT AS error_count
    FROM stored WHERE url IS NOT NULL GROUP BY ALL
)
SELECT event_date,
    CAST(row_number() OVER (PARTITION BY event_date ORDER BY {UPTIME}, error_count DESC, url)
        AS INTEGER) AS position,
    url, total_pings, error_count, {UPTIME} AS uptime_pct,
    error_count / sum(error_count) OVER (PARTITION BY event_date) AS error_share
FROM days WHERE error_count > 0 QUALIFY position <= 10
"""

DAY_OVER_DAY_CHANGE = f"""
WITH {STORED_CTE},
days AS (
    SELECT url, CAST(start_time AS DATE) AS event_date,
        {weighted_latency(IS_CLEAN)} AS avg_latency, avg(uptime_pct) AS mean_uptime_pct
    FROM stored WHERE url IS NOT NULL GROUP BY url, event_date
)
SELECT today.*, yesterday.avg_latency AS previous_latency,
    yesterday.mean_uptime_pct AS previous_uptime_pct,
    today.avg_latency / nullif(yesterday.avg_latency, 0) AS latency_ratio
FROM days AS today LEFT JOIN days AS yesterday
    ON today.url = yesterday.url AND today.event_date = yesterday.event_date + 1
"""

LOCAL_HOUR_PROFILE = f"""
SELECT url, CAST(hour(timezone('America/Santiago', start_time)) AS INTEGER) AS local_hour,
    count(*) AS windows, {weighted_latency("isfinite(avg_latency)")} AS avg_latency,
    avg({UPTIME}) AS mean_uptime_pct
FROM metric_windows GROUP BY url, local_hour
"""

HOST_HEALTH = f"""
WITH url_minutes AS (
    SELECT url, start_time, sum(total_pings) AS pings, sum(error_count) AS errors,
        bool_or(error_count > 0) AS down,
        CASE WHEN contains(url, '://') THEN translate(
            regexp_extract(url, '://([^/:?#]*)', 1), '{ascii_uppercase}', '{ascii_lowercase}'
        ) END AS host
    FROM metric_windows WHERE url IS NOT NULL GROUP BY url, start_time
)
SELECT host, count(DISTINCT url) AS endpoints, sum(pings)::BIGINT AS total_pings,
    sum(errors)::BIGINT AS error_count, {UPTIME} AS uptime_pct,
    count(DISTINCT start_time) AS minutes,
    count(DISTINCT start_time) FILTER (down) AS any_down_minutes,
    count(DISTINCT start_time) - count(DISTINCT start_time) FILTER (NOT down) AS all_down_minutes
FROM url_minutes GROUP BY host
"""

UPTIME_OUTSIDE_MAINTENANCE = f"""
WITH {STORED_CTE},
periods AS (
    SELECT {select_star_utc("starts_at", "ends_at")} FROM maintenance_periods
    WHERE ends_at IS NULL OR ends_at > starts_at
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM periods p
        WHERE (p.url = w.url OR contains(w.url, '://')
                AND {ascii_lower("p.host")}
                    = {ascii_lower("regexp_extract(w.url, '://([^/:?#]*)', 1)")})
            AND p.starts_at < w.start_time + INTERVAL 1 MINUTE
            AND coalesce(p.ends_at > w.start_time, true)
    ) AS excused
    FROM stored w WHERE url IS NOT NULL
)
SELECT url, start_time::DATE AS event_date, count(*) AS windows,
    count(*) FILTER (excused) AS excused_windows, avg(uptime_pct) AS mean_uptime_pct,
    avg(uptime_pct) FILTER (NOT excused) AS outside_uptime_pct
FROM judged GROUP BY ALL
"""

RELEASE_IMPACT = f"""
WITH requests AS MATERIALIZED (
    SELECT {select_star_utc("started_at", "finished_at")}, row_number() OVER () AS row_id FROM release_probes
), {json_members_cte("requests", "body")},
sent AS (
    SELECT url, finished_at, status_code, if(kind = 'VARCHAR', nullif(content, ''), NULL) AS own,
        round_even((epoch_us(finished_at) - epoch_us(started_at)) / 10, 0) AS hundredths
    FROM objects LEFT JOIN (SELECT * FROM members WHERE name = 'version') USING (row_id)
    WHERE outcome = 'response'
    UNION ALL
    SELECT url, finished_at, 0, NULL, NULL FROM requests WHERE outcome = 'connection_error'
),
reports AS (SELECT url, finished_at, max(own) AS said FROM sent WHERE own IS NOT NULL GROUP BY ALL),
versions AS (
    SELECT s.url, coalesce(own, said) AS version,
        min(s.finished_at) FILTER (own IS NOT NULL) AS first_seen, count(*) AS total_pings,
        count(*) FILTER (status_code <> 200) AS error_count, {UPTIME} AS uptime_pct,
        avg(hundredths) / 100 AS avg_latency
    FROM sent s ASOF JOIN reports r ON s.url = r.url AND s.finished_at >= r.finished_at
    GROUP BY s.url, version
)
SELECT v.*, r.said AS previous_version, v.avg_latency / nullif(p.avg_latency, 0) AS latency_ratio,
    v.uptime_pct - p.uptime_pct AS uptime_change
FROM versions v
ASOF LEFT JOIN reports r ON v.url = r.url AND v.first_seen > r.finished_at
LEFT JOIN versions p ON p.url = v.url AND p.version = r.said
"""
