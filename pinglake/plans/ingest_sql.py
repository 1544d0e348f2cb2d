"""DuckDB SQL equivalents of the jobs in `pinglake.plans.ingest`."""

from pinglake.plans.common_sql import (
    DECODED_CTE,
    UPTIME,
    json_members_cte,
    watermark_subquery,
)

_PROBE_PINGS_CTE = f"""
requests AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM probes),
{json_members_cte("requests", "body")},
probe_pings AS (
    SELECT finished_at, make_timestamp(epoch_us(finished_at)) AS timestamp, url, status_code,
        round_even((epoch_us(finished_at) - epoch_us(started_at)) / 10, 0) AS hundredths,
        if(name IS NULL, 'unknown', content) AS db_status
    FROM objects LEFT JOIN (SELECT * FROM members WHERE name = 'database') USING (row_id)
    WHERE outcome = 'response'
    UNION ALL
    SELECT finished_at, make_timestamp(epoch_us(finished_at)), url, 0, 0, 'disconnected'
    FROM requests WHERE outcome = 'connection_error'
)"""

PUBLISHED_PROBE_PINGS = f"""
WITH {_PROBE_PINGS_CTE},
localized AS (SELECT *, timezone('America/Santiago', finished_at) AS wall_clock FROM probe_pings)
SELECT strftime(wall_clock, '%Y-%m-%dT%H:%M:%S.%f')
        || printf('%+03d:00', date_diff('hour', timestamp, wall_clock)) AS timestamp,
    url, status_code, hundredths / 100 AS latency_ms, db_status
FROM localized
"""

DECODED_PINGS = f"""
WITH {DECODED_CTE}
SELECT partition_id, record_offset, timestamp, url, status_code, latency_ms, db_status FROM decoded
"""

QUARANTINED_MESSAGES = f"""
WITH {DECODED_CTE}
SELECT partition_id, record_offset, received_at,
    CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
         WHEN row_id NOT IN (SELECT row_id FROM objects) THEN 'not_json_object'
         WHEN timestamp IS NULL THEN 'bad_timestamp'
         WHEN coalesce(url, '') = '' THEN 'bad_url'
         WHEN status_code IS NULL OR (status_code <> 0 AND status_code NOT BETWEEN 100 AND 599)
             THEN 'bad_status'
         WHEN latency_ms IS NULL OR latency_ms < 0 OR NOT isfinite(latency_ms) THEN 'bad_latency'
    END AS reason,
    octet_length(value) AS value_bytes
FROM decoded WHERE reason IS NOT NULL
"""

CURRENT_HEALTH_FROM_PROBES = f"""
WITH {_PROBE_PINGS_CTE},
closed AS (
    SELECT url, date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS end_time,
        sum(hundredths) AS hundredths, count(*) AS total_pings,
        count(*) FILTER (status_code <> 200) AS error_count
    FROM probe_pings WHERE end_time <= {watermark_subquery("probe_pings")} GROUP BY ALL
)
SELECT url, count(*) OVER (PARTITION BY url) AS windows, end_time,
    hundredths / (100 * total_pings) AS avg_latency, total_pings, error_count,
    {UPTIME} AS uptime_pct,
    CASE WHEN error_count > 0 THEN 'DOWN' WHEN hundredths > 30000 * total_pings THEN 'SLOW'
         ELSE 'OK' END AS status
FROM closed QUALIFY end_time = max(end_time) OVER (PARTITION BY url)
"""
