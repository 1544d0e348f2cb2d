"""DuckDB SQL equivalents of the jobs in `pinglake.plans.audits`."""

from string import ascii_lowercase, ascii_uppercase

from pinglake.plans.common_sql import (
    DECODED_CTE,
    MOST_COMPLETE_FIRST,
    MESSAGES_CTE,
    RAW_CTE,
    READABLE_CTE,
    STORED_CTE,
    json_members_cte,
    select_star_utc,
    windows_query,
)

_REQUESTS_CTE = f"""
requests AS MATERIALIZED (
    SELECT {select_star_utc("started_at", "finished_at")}, row_number() OVER () AS row_id FROM probes
), {json_members_cte("requests", "body")}"""

_STARTS_CTE = (
    f"starts AS (SELECT DISTINCT {select_star_utc('started_at')} FROM monitor_starts)"
)

TRUE_AVAILABILITY = f"""
WITH {_REQUESTS_CTE},
judged AS (
    SELECT *, outcome = 'connection_error' AS refused,
        outcome = 'response' AND row_id IN (SELECT row_id FROM objects) AS understood
    FROM requests
)
SELECT url, count(*) AS attempts, count(*) FILTER (refused OR understood) AS pinged,
    count(*) FILTER (outcome = 'response' AND NOT understood) AS bad_bodies,
    count(*) FILTER (outcome = 'read_timeout') AS read_timeouts,
    attempts - pinged - bad_bodies - read_timeouts AS other_errors,
    count(*) FILTER (refused OR (understood AND status_code <> 200)) AS errors,
    (pinged - errors) / nullif(pinged, 0) * 100 AS reported_uptime_pct,
    (pinged - errors) / attempts * 100 AS true_uptime_pct
FROM judged GROUP BY url
"""

HEALTH_BODY_STATES = f"""
WITH {_REQUESTS_CTE}
SELECT url, name AS member_name, content AS member_value, count(*) AS responses,
    count(*) FILTER (status_code <> 200) AS failed_responses,
    min(finished_at) AS first_seen, max(finished_at) AS last_seen
FROM objects JOIN members USING (row_id) WHERE outcome = 'response' AND kind = 'VARCHAR'
GROUP BY ALL
"""

PROBE_CADENCE = f"""
WITH {_STARTS_CTE},
once AS (
    SELECT monitor_id, started_at, max(finished_at) AS finished_at
    FROM (SELECT {select_star_utc("started_at", "finished_at")} FROM probes) GROUP BY ALL
),
paced AS (
    SELECT once.monitor_id, starts.started_at AS run_started_at,
        if(starts.started_at IS NULL, NULL, coalesce(sleep_s, 1)) AS sleep_s,
        date_diff('microsecond', finished_at, lead(once.started_at) OVER in_run) / 1e6 AS pause
    FROM once ASOF LEFT JOIN starts
        ON once.monitor_id = starts.monitor_id AND once.started_at >= starts.started_at
    WINDOW in_run AS (PARTITION BY once.monitor_id, starts.started_at ORDER BY once.started_at)
)
SELECT monitor_id, run_started_at, sleep_s, count(*) AS probe_count, avg(pause) AS mean_pause_s,
    max(pause) AS max_pause_s,
    if(sleep_s IS NULL, NULL, count(*) FILTER (pause > 2 * sleep_s)) AS stalls
FROM paced GROUP BY monitor_id, run_started_at, sleep_s
"""

MONITOR_DISAGREEMENT = f"""
WITH votes AS (
    SELECT url, monitor_id, date_trunc('minute', finished_at) AS minute,
        bool_or(outcome <> 'response' OR status_code IS DISTINCT FROM 200) AS failed
    FROM (SELECT {select_star_utc("finished_at")} FROM probes) GROUP BY ALL
),
compared AS (
    SELECT *, sum(if(failed, 1, -1)) OVER together AS margin
    FROM votes WINDOW together AS (PARTITION BY url, minute) QUALIFY count(*) OVER together >= 3
)
SELECT url, monitor_id, count(*) AS compared_minutes, count(*) FILTER (failed) AS failed_minutes,
    count(*) FILTER (failed AND margin < 0) AS lone_failures,
    count(*) FILTER (NOT failed AND margin > 0) AS missed_failures
FROM compared GROUP BY url, monitor_id
"""

SILENT_ENDPOINTS = f"""
WITH {_STARTS_CTE}, {STORED_CTE},
watching AS (
    SELECT * FROM starts WHERE started_at <= (SELECT max(end_time) FROM stored)
    QUALIFY started_at = max(started_at) OVER (PARTITION BY monitor_id)
),
watched AS (
    SELECT url, count(*) AS monitors,
        (SELECT max(end_time) FROM stored WHERE stored.url = watching.url) AS last_end,
        (SELECT max(end_time) FROM stored) AS newest
    FROM watching GROUP BY url
)
SELECT url, monitors, last_end, date_sub('minute', last_end, newest) AS silent_minutes,
    CASE WHEN last_end IS NULL THEN 'never_seen' WHEN silent_minutes > 5 THEN 'silent'
         ELSE 'live' END AS state
FROM watched
"""

TOPIC_OFFSET_GAPS = f"""
SELECT partition_id, record_offset + 1 AS first_missing,
    lead(record_offset) OVER in_order - 1 AS last_missing,
    last_missing - record_offset AS missing, received_at AS received_before,
    lead(received_at) OVER in_order AS received_after
FROM (SELECT {select_star_utc("received_at")} FROM ping_messages)
WINDOW in_order AS (PARTITION BY partition_id ORDER BY record_offset) QUALIFY missing > 0
"""

_DECLARED_FIELDS = "['timestamp', 'url', 'status_code', 'latency_ms', 'db_status']"

WIRE_SCHEMA_DRIFT = f"""
WITH {MESSAGES_CTE},
expected AS (SELECT row_id, unnest({_DECLARED_FIELDS}) AS name FROM objects)
SELECT name AS member_name,
    CASE WHEN kind IS NULL THEN 'absent' WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
         ELSE 'number' END AS json_type,
    list_contains({_DECLARED_FIELDS}, name) AS declared, count(*) AS messages,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM members FULL JOIN expected USING (row_id, name) JOIN objects USING (row_id) GROUP BY ALL
"""

CLOCK_SKEW = f"""
WITH {DECODED_CTE}
SELECT url, count(*) AS total_pings, count(*) FILTER (timestamp > received_at) AS ahead,
    count(*) FILTER (timestamp > received_at + INTERVAL 1 MINUTE) AS harmful,
    count(*) FILTER (timestamp < received_at - INTERVAL 1 MINUTE) AS late,
    max(epoch(timestamp - received_at)) FILTER (timestamp > received_at) AS max_lead_s,
    max(epoch(received_at - timestamp)) FILTER (timestamp < received_at) AS max_lag_s
FROM decoded WHERE timestamp IS NOT NULL GROUP BY url
"""

LATENESS_BY_DELAY = f"""
WITH {DECODED_CTE},
marked AS (
    SELECT url, date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS end_time,
        max(timestamp) OVER (
            ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
        ) AS high_mark
    FROM decoded WHERE timestamp IS NOT NULL
),
judged AS (
    SELECT *, end_time <= high_mark - to_seconds(delay_s) AS lost
    FROM (SELECT unnest([0, 30, 60, 300, 900]) AS delay_s) LEFT JOIN marked ON true
)
SELECT delay_s, count(end_time) AS total_pings, count(*) FILTER (lost) AS lost_pings,
    count(DISTINCT (url, end_time)) FILTER (lost) AS windows_hit
FROM judged GROUP BY delay_s
"""

LAKE_FILE_AUDIT = f"""
WITH {READABLE_CTE}
SELECT file_id, file_state, row_number() OVER (ORDER BY modified_at DESC, file_id) AS recency,
    count(end_time) AS row_count, count(DISTINCT url) AS endpoints,
    min(end_time) AS oldest_end, max(end_time) AS newest_end,
    date_sub('minute', max(end_time), (SELECT max(end_time) FROM readable)) AS minutes_behind
FROM metric_files LEFT JOIN readable USING (file_id) GROUP BY file_id, file_state, modified_at
"""

RAW_LAKE_QUALITY = """
WITH marked AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY url, timestamp ORDER BY status_code, latency_ms, db_status
    ) AS variant
    FROM pings
)
SELECT url, count(*) AS row_count, count(*) - count(timestamp) AS null_timestamp,
    count(*) - count(status_code) AS null_status, count(*) - count(latency_ms) AS null_latency,
    count(*) - count(db_status) AS null_db_status,
    count(*) FILTER (latency_ms < 0) AS negative_latency,
    count(*) - count(DISTINCT (timestamp, variant)) AS repeated_rows,
    count(DISTINCT timestamp) FILTER (variant > 1) AS conflicting_instants
FROM marked GROUP BY url
"""

RECONCILED_LAKES = f"""
WITH {RAW_CTE}, {STORED_CTE},
fullest AS (
    SELECT *, count(*) OVER (PARTITION BY url, start_time) AS versions FROM stored
    QUALIFY row_number() OVER (PARTITION BY url, start_time ORDER BY {MOST_COMPLETE_FIRST}) = 1
)
SELECT coalesce(fresh.url, fullest.url) AS url,
    coalesce(fresh.start_time, fullest.start_time) AS start_time,
    fresh.total_pings AS raw_pings, fresh.error_count AS raw_errors,
    coalesce(versions, 0) AS stored_rows,
    fullest.total_pings AS stored_pings, fullest.error_count AS stored_errors,
    CASE WHEN stored_pings IS NULL THEN 'raw_only' WHEN raw_pings IS NULL THEN 'metrics_only'
         WHEN raw_pings = stored_pings AND raw_errors = stored_errors THEN 'match'
         ELSE 'differs' END AS verdict
FROM ({windows_query("raw")}) AS fresh FULL JOIN fullest
    ON fresh.start_time = fullest.start_time AND fresh.url IS NOT DISTINCT FROM fullest.url
"""

URL_ALIASES = f"""
WITH {STORED_CTE},
urls AS (
    SELECT url, count(*) AS windows, min(start_time) AS first_seen, max(end_time) AS last_seen
    FROM stored WHERE url IS NOT NULL GROUP BY url
),
parts AS (
    SELECT *, trim(url, ' ') AS text,
        translate(regexp_extract(text, '^[^/?#]*://[^/?#]*'),
            '{ascii_uppercase}', '{ascii_lowercase}') AS origin,
        CASE WHEN origin LIKE 'http://%:80' THEN left(origin, -3)
             WHEN origin LIKE 'https://%:443' THEN left(origin, -4) ELSE origin END
            || rtrim(substr(text, length(origin) + 1), '/') AS canonical_url
    FROM urls
)
SELECT canonical_url, count(*) OVER (PARTITION BY canonical_url) AS spellings,
    url, windows, first_seen, last_seen
FROM parts QUALIFY spellings > 1
"""

OUTAGE_DETECTION_DELAY = f"""
WITH {DECODED_CTE},
dated AS (
    SELECT *, date_trunc('minute', timestamp) AS minute FROM decoded WHERE timestamp IS NOT NULL
),
closings AS (
    SELECT m.minute, min(later.received_at) AS closed_at
    FROM (SELECT DISTINCT minute FROM dated) m
    LEFT JOIN dated later ON later.timestamp >= m.minute + INTERVAL 2 MINUTE GROUP BY ALL
),
errors AS (
    SELECT *, epoch(minute) / 60 - dense_rank() OVER (PARTITION BY url ORDER BY minute) AS outage
    FROM dated JOIN closings USING (minute) WHERE url IS NOT NULL AND status_code <> 200
)
SELECT url, min(timestamp) AS first_error, count(DISTINCT minute) AS minutes,
    min(closed_at) FILTER (closed_at >= received_at) AS visible_at,
    (epoch_us(visible_at) - epoch_us(first_error)) / 1e6 AS delay_s,
    CASE WHEN visible_at IS NOT NULL THEN 'published'
         WHEN bool_or(closed_at IS NULL) THEN 'pending' ELSE 'missed' END AS verdict
FROM errors GROUP BY url, outage
"""
