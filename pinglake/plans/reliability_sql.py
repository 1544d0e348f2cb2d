"""DuckDB reference queries for the exact default results of `pinglake.plans.reliability`."""

from string import ascii_lowercase, ascii_uppercase

from pinglake.plans.common_sql import (
    IS_CLEAN,
    MINUTES_CTE,
    RAW_CTE,
    STORED_CTE,
    windows_query,
)

_TIME_ORDER_WINDOW = "WINDOW in_time AS (PARTITION BY url ORDER BY start_time)"

_OUTAGES_CTE = f"""{MINUTES_CTE},
down_minutes AS (
    SELECT *, start_time - to_minutes(row_number() OVER in_time) AS island
    FROM minutes WHERE down {_TIME_ORDER_WINDOW}
),
outages AS (
    SELECT url, min(start_time) AS started_at, max(start_time) + INTERVAL 1 MINUTE AS ended_at,
        count(*) AS minutes
    FROM down_minutes GROUP BY url, island
)"""

FLEET_STATUS_TIMELINE = f"""
WITH {MINUTES_CTE}
SELECT start_time, count(*) AS endpoints, count(*) FILTER (status = 'DOWN') AS down,
    count(*) FILTER (status = 'SLOW') AS slow, count(*) FILTER (status = 'OK') AS ok,
    count(*) FILTER (status = 'DOWN') / count(*) * 100 AS down_pct
FROM minutes GROUP BY start_time
"""

DISPLAYED_STATUS_TIMELINE = f"""
WITH {MINUTES_CTE},
grid AS (
    SELECT url, unnest(generate_series(
        min(start_time), (SELECT max(start_time) FROM stored), INTERVAL 1 MINUTE
    )) AS start_time
    FROM minutes GROUP BY url
)
SELECT grid.*, status, date_diff('minute', minutes.start_time, grid.start_time) AS age_minutes
FROM grid ASOF JOIN minutes ON grid.url = minutes.url AND grid.start_time >= minutes.start_time
"""

STATUS_HISTORY = f"""
WITH {MINUTES_CTE},
changes AS (
    SELECT *, lag(status) OVER in_time AS previous_status, row_number() OVER in_time AS place,
        count(*) OVER (PARTITION BY url) AS total
    FROM minutes {_TIME_ORDER_WINDOW} QUALIFY status IS DISTINCT FROM previous_status
)
SELECT url, start_time AS valid_from, lead(start_time) OVER in_time AS valid_to, status,
    previous_status, coalesce(lead(place) OVER in_time, total + 1) - place AS observed_minutes
FROM changes {_TIME_ORDER_WINDOW}
"""

FLAPPING_ENDPOINTS = f"""
WITH {MINUTES_CTE}
SELECT url, date_trunc('hour', start_time) AS hour_start, count(*) FILTER (switched) AS switches,
    count(*) AS observed_minutes, count(*) FILTER (down) AS down_minutes
FROM (SELECT *, down <> lag(down) OVER in_time AS switched FROM minutes {_TIME_ORDER_WINDOW})
GROUP BY ALL HAVING switches >= 4
"""

MONITORING_GAPS = f"""
WITH {MINUTES_CTE}
SELECT url, lag(start_time) OVER in_time + INTERVAL 1 MINUTE AS gap_start, start_time AS gap_end,
    date_diff('minute', lag(start_time) OVER in_time, start_time) - 1 AS missing_minutes,
    lag(down) OVER in_time AS down_before, down AS down_after
FROM minutes {_TIME_ORDER_WINDOW} QUALIFY missing_minutes > 0
"""

ROLLING_UPTIME_BURN = f"""
WITH {STORED_CTE}
SELECT DISTINCT url, start_time, CAST(sum(total_pings) OVER long AS BIGINT) AS pings_60m,
    CAST(sum(error_count) OVER long AS BIGINT) AS errors_60m,
    (pings_60m - errors_60m) / nullif(pings_60m, 0) * 100 AS uptime_60m,
    sum(total_pings - error_count) OVER short / nullif(sum(total_pings) OVER short, 0) * 100
        AS uptime_5m,
    errors_60m / nullif(pings_60m, 0) * 1000 AS burn_rate
FROM stored WHERE url IS NOT NULL
WINDOW long AS (PARTITION BY url ORDER BY start_time RANGE INTERVAL 59 MINUTE PRECEDING),
    short AS (PARTITION BY url ORDER BY start_time RANGE INTERVAL 4 MINUTE PRECEDING)
"""

ERROR_BUDGET_REPORT = f"""
WITH {MINUTES_CTE},
monthly AS (
    SELECT *, CAST(date_trunc('month', start_time) AS DATE) AS month,
        date_diff('minute', month, month + INTERVAL 1 MONTH) // 1000 AS allowed_minutes
    FROM minutes
)
SELECT url, month, allowed_minutes, count(*) AS observed_minutes,
    count(*) FILTER (down) AS down_minutes, down_minutes / allowed_minutes * 100 AS spent_pct,
    (list(start_time ORDER BY start_time) FILTER (down))[allowed_minutes + 1] AS exhausted_at
FROM monthly GROUP BY url, month, allowed_minutes
"""

PAGING_RULE_BACKTEST = f"""
WITH {_OUTAGES_CTE}, rules AS (SELECT unnest([1, 2, 3, 5, 10]) AS patience_minutes)
SELECT patience_minutes, count(url) AS pages, count(DISTINCT url) AS endpoints,
    (SELECT count(*) FROM outages) - count(url) AS unreported_outages,
    coalesce(sum(minutes), 0) / (SELECT sum(minutes) FROM outages) * 100 AS covered_pct
FROM rules LEFT JOIN outages ON minutes >= patience_minutes GROUP BY patience_minutes
"""

OUTAGE_EPISODES = f"""
WITH {_OUTAGES_CTE}
SELECT outages.*,
    CASE WHEN start_time = ended_at THEN 'recovered' WHEN start_time > ended_at THEN 'gap'
         ELSE 'open' END AS ending
FROM outages ASOF LEFT JOIN minutes AS later ON outages.url = later.url AND ended_at <= start_time
"""

RELIABILITY_SUMMARY = f"""
WITH {_OUTAGES_CTE},
seen AS (
    SELECT url, count(*) AS observed_minutes, count(*) FILTER (down) AS down_minutes
    FROM minutes GROUP BY url
),
failures AS (SELECT url, count(*) AS n, max(minutes) AS longest FROM outages GROUP BY url)
SELECT seen.*, coalesce(n, 0) AS outages, coalesce(longest, 0) AS longest_minutes,
    down_minutes / n AS mttr_minutes, (observed_minutes - down_minutes) / n AS mtbf_minutes
FROM seen LEFT JOIN failures USING (url)
"""

LATENCY_BEFORE_OUTAGE = f"""
WITH {_OUTAGES_CTE},
before AS (
    SELECT outages.url, started_at, avg_latency, date_diff('minute', start_time, started_at) AS age
    FROM outages LEFT JOIN (SELECT * FROM stored WHERE {IS_CLEAN}) AS clean
        ON outages.url = clean.url AND date_diff('minute', start_time, started_at) BETWEEN 1 AND 60
)
SELECT url, started_at,
    count(*) FILTER (age <= 5) AS lead_windows, avg(avg_latency) FILTER (age <= 5) AS lead_ms,
    count(*) FILTER (age > 5) AS base_windows, avg(avg_latency) FILTER (age > 5) AS base_ms,
    lead_ms / nullif(base_ms, 0) AS slowdown
FROM before GROUP BY url, started_at
"""

FAILURE_STREAKS = f"""
WITH {RAW_CTE},
instants AS (
    SELECT url, timestamp AS start_time, bool_or(status_code <> 200) AS failed FROM raw
    WHERE url IS NOT NULL AND timestamp IS NOT NULL AND status_code IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT *, count(*) FILTER (NOT failed) OVER in_time AS run,
        lead(start_time) OVER in_time AS next
    FROM instants {_TIME_ORDER_WINDOW}
)
SELECT url, min(start_time) AS first_failure, max(start_time) AS last_failure, count(*) AS failures,
    last(next ORDER BY start_time) AS recovered_at
FROM runs WHERE failed GROUP BY url, run HAVING failures >= 3
"""

SHARED_OUTAGE_GROUPS = f"""
WITH RECURSIVE {_OUTAGES_CTE},
linked AS (
    SELECT a.url, b.url AS other FROM outages AS a JOIN outages AS b USING (started_at, minutes)
    WHERE minutes >= 3 AND a.url <> b.url GROUP BY ALL HAVING count(*) >= 2
),
reached AS (
    SELECT DISTINCT url, url AS member FROM minutes
    UNION
    SELECT reached.url, other FROM reached JOIN linked ON member = linked.url
)
SELECT url, min(member) AS group_url, count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE linked.url = reached.url) AS links
FROM reached GROUP BY url
"""

STATUS_CODE_BREAKDOWN = """
SELECT url, count(*) AS total_pings, count(*) FILTER (status_code = 200) AS ok,
    count(*) FILTER (status_code BETWEEN 201 AND 299) AS other_2xx,
    count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (status_code = 0) AS no_connection,
    count(*) FILTER (status_code IS NULL) AS no_status,
    total_pings - ok - other_2xx - client_errors - server_errors - no_connection - no_status
        AS other_codes,
    first(status_code ORDER BY frequency DESC, status_code) FILTER (status_code <> 200)
        AS top_error_code
FROM (SELECT *, count(*) OVER (PARTITION BY url, status_code) AS frequency FROM pings) GROUP BY url
"""

DB_STATUS_IMPACT = f"""
WITH states AS (
    SELECT translate(trim(db_status, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS db_state,
        count(*) AS total_pings, count(*) FILTER (status_code <> 200) AS error_count,
        avg(latency_ms) AS avg_latency, count(DISTINCT url) AS endpoints
    FROM pings GROUP BY ALL
)
SELECT *, error_count / nullif(sum(error_count) OVER (), 0) AS error_share FROM states
"""

WINDOW_CHANGE_TIMELINE = f"""
WITH {RAW_CTE},
early AS (SELECT * FROM raw WHERE timestamp < TIMESTAMP '2024-04-07 00:25:00'),
late AS (SELECT * FROM raw WHERE timestamp >= TIMESTAMP '2024-04-07 00:25:00'),
lake AS ({windows_query("early")} UNION ALL {windows_query("late", 5)}),
parts AS (
    SELECT url, start_time, end_time, if(error_count > 0, 'down', 'up') AS state, 1 AS windows,
        total_pings, error_count
    FROM lake
    UNION ALL
    SELECT url, end_time, lead(start_time) OVER (PARTITION BY url ORDER BY start_time) AS resumed,
        'gap', 0, 0, 0
    FROM lake QUALIFY resumed > end_time
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY start_time)
        - row_number() OVER (PARTITION BY url, state ORDER BY start_time) AS stretch
    FROM parts WHERE url IS NOT NULL
)
SELECT url, min(start_time) AS started_at, max(end_time) AS ended_at, state,
    date_diff('minute', started_at, ended_at) AS minutes, sum(windows)::BIGINT AS windows,
    sum(total_pings)::BIGINT AS total_pings, sum(error_count)::BIGINT AS error_count
FROM numbered GROUP BY url, state, stretch
"""
