"""DuckDB SQL equivalents of the jobs in `pinglake.plans.explore`, with default settings."""

from pinglake.plans.common_sql import (
    LATENCY_LABEL,
    METRIC_COLUMNS,
    RAW_CTE,
    STORED_CTE,
    windows_query,
)

PREVIEW_PINGS = f"""
WITH {RAW_CTE}
SELECT CAST(row_number() OVER (ORDER BY timestamp, url, status_code, latency_ms, db_status)
    AS INTEGER) AS position, *
FROM raw QUALIFY position <= 5
"""

WINDOW_METRICS = f"WITH {RAW_CTE} {windows_query('raw')}"

UNION_METRICS = f"""
WITH {RAW_CTE}, {STORED_CTE}
SELECT {METRIC_COLUMNS}, file_id FROM stored UNION ALL BY NAME ({windows_query("raw")})
"""

WINDOW_HEALTH = f"""
WITH {STORED_CTE}
SELECT {METRIC_COLUMNS}, uptime_pct, uptime_pct - 100 AS uptime_delta, status,
    {LATENCY_LABEL} AS latency_label,
    if(status = 'DOWN', printf('%.1f%%', uptime_delta), 'OK') AS delta_label
FROM stored
"""

WINDOW_THROUGHPUT = f"""
WITH {STORED_CTE}
SELECT start_time, end_time, url, total_pings,
    total_pings / nullif(date_diff('second', start_time, end_time), 0) AS pings_per_sec
FROM stored
"""

FILTERED_WINDOWS = f"""
WITH {STORED_CTE}
SELECT {METRIC_COLUMNS}, uptime_pct, status FROM stored
WHERE start_time >= TIMESTAMP '2024-04-06 12:00:00' AND start_time < TIMESTAMP '2024-04-06 23:00:00'
    AND status IN ('DOWN', 'SLOW')
"""


def _describe_column_query(
    name: str, value_expr: str, stddev_expr: str = "stddev_samp(v)"
) -> str:
    return f"""
SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean,
    CAST({stddev_expr} AS DOUBLE) AS std, min(v) AS minimum, quantile_cont(v, 0.25) AS p25,
    quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS maximum
FROM (SELECT CAST({value_expr} AS DOUBLE) AS v FROM metric_windows) WHERE NOT isnan(v)
"""


METRICS_DESCRIPTION = "UNION ALL".join(
    [
        *(
            _describe_column_query(name, f"epoch({name})", "NULL")
            for name in ("start_time", "end_time")
        ),
        *(
            _describe_column_query(name, name)
            for name in ("avg_latency", "total_pings", "error_count")
        ),
    ]
)

OVERALL_UPTIME = f"""
WITH {STORED_CTE}
SELECT count(*) AS windows, avg(uptime_pct) AS uptime_pct,
    printf('%.2f%%', avg(uptime_pct)) AS uptime_text
FROM stored
"""

LATENCY_HISTOGRAM = """
SELECT try_cast(floor(avg_latency / 50) * 50 AS BIGINT) AS bucket_ms, count(*) AS windows
FROM metric_windows GROUP BY ALL
"""
