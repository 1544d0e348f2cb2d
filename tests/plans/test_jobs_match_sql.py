"""Compare every job that can be expressed in SQL with its reference query."""

import pytest

from pinglake.plans import (
    audits,
    audits_sql,
    explore,
    explore_sql,
    housekeeping,
    housekeeping_sql,
    ingest,
    ingest_sql,
    latency,
    latency_sql,
    reliability,
    reliability_sql,
    replays,
    replays_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_matches_sql

SQL_BY_JOB = {
    ingest.publish_probe_pings: ingest_sql.PUBLISHED_PROBE_PINGS,
    ingest.decode_pings: ingest_sql.DECODED_PINGS,
    ingest.quarantine_messages: ingest_sql.QUARANTINED_MESSAGES,
    ingest.probes_to_current_health: ingest_sql.CURRENT_HEALTH_FROM_PROBES,
    streams.stream_raw_archive: streams_sql.RAW_ARCHIVE,
    streams.stream_window_metrics: streams_sql.CLOSED_WINDOW_METRICS,
    streams.stream_guarded_metrics: streams_sql.GUARDED_METRICS,
    streams.stream_five_minute_metrics: streams_sql.FIVE_MINUTE_METRICS,
    streams.stream_dedup_metrics: streams_sql.DEDUPLICATED_METRICS,
    streams.stream_sliding_uptime: streams_sql.SLIDING_UPTIME,
    streams.stream_error_bursts: streams_sql.ERROR_BURSTS,
    streams.stream_silence_alerts: streams_sql.SILENCE_ALERTS,
    streams.stream_burn_rate_alerts: streams_sql.BURN_RATE_ALERTS,
    streams.stream_baseline_breaches: streams_sql.BASELINE_BREACHES,
    replays.stream_processor_restart: replays_sql.LAKES_AFTER_RESTART,
    replays.stream_bounded_lateness: replays_sql.METRICS_WITH_BOUNDED_LATENESS,
    replays.stream_from_latest: replays_sql.PINGS_AFTER_BACKLOG,
    replays.stream_metrics_upsert: replays_sql.UPSERTED_METRICS,
    replays.stream_current_health: replays_sql.HEALTH_BOARD,
    replays.stream_status_alerts: replays_sql.STATUS_ALERTS,
    explore.preview_pings: explore_sql.PREVIEW_PINGS,
    explore.window_metrics: explore_sql.WINDOW_METRICS,
    explore.union_metrics: explore_sql.UNION_METRICS,
    explore.window_health: explore_sql.WINDOW_HEALTH,
    explore.window_throughput: explore_sql.WINDOW_THROUGHPUT,
    explore.filter_windows: explore_sql.FILTERED_WINDOWS,
    explore.describe_metrics: explore_sql.METRICS_DESCRIPTION,
    explore.overall_uptime: explore_sql.OVERALL_UPTIME,
    explore.latency_histogram: explore_sql.LATENCY_HISTOGRAM,
    reports.qos_report_per_url: reports_sql.QOS_REPORT_PER_URL,
    reports.chart_series_per_url: reports_sql.CHART_SERIES_PER_URL,
    reports.current_health_per_url: reports_sql.CURRENT_HEALTH_PER_URL,
    reports.chart_downsample: reports_sql.CHART_DOWNSAMPLE,
    reports.daily_uptime_report: reports_sql.DAILY_UPTIME_REPORT,
    reports.worst_endpoints_daily: reports_sql.WORST_ENDPOINTS_DAILY,
    reports.day_over_day_change: reports_sql.DAY_OVER_DAY_CHANGE,
    reports.local_hour_profile: reports_sql.LOCAL_HOUR_PROFILE,
    reports.host_health: reports_sql.HOST_HEALTH,
    reports.uptime_outside_maintenance: reports_sql.UPTIME_OUTSIDE_MAINTENANCE,
    reports.release_impact: reports_sql.RELEASE_IMPACT,
    reliability.fleet_status_timeline: reliability_sql.FLEET_STATUS_TIMELINE,
    reliability.displayed_status_timeline: reliability_sql.DISPLAYED_STATUS_TIMELINE,
    reliability.status_history: reliability_sql.STATUS_HISTORY,
    reliability.flapping_endpoints: reliability_sql.FLAPPING_ENDPOINTS,
    reliability.monitoring_gaps: reliability_sql.MONITORING_GAPS,
    reliability.window_change_timeline: reliability_sql.WINDOW_CHANGE_TIMELINE,
    reliability.rolling_uptime_burn: reliability_sql.ROLLING_UPTIME_BURN,
    reliability.error_budget_report: reliability_sql.ERROR_BUDGET_REPORT,
    reliability.paging_rule_backtest: reliability_sql.PAGING_RULE_BACKTEST,
    reliability.outage_episodes: reliability_sql.OUTAGE_EPISODES,
    reliability.reliability_summary: reliability_sql.RELIABILITY_SUMMARY,
    reliability.latency_before_outage: reliability_sql.LATENCY_BEFORE_OUTAGE,
    reliability.failure_streaks: reliability_sql.FAILURE_STREAKS,
    reliability.shared_outage_groups: reliability_sql.SHARED_OUTAGE_GROUPS,
    reliability.status_code_breakdown: reliability_sql.STATUS_CODE_BREAKDOWN,
    reliability.db_status_impact: reliability_sql.DB_STATUS_IMPACT,
    latency.latency_percentiles: latency_sql.LATENCY_PERCENTILES,
    latency.latency_outliers: latency_sql.LATENCY_OUTLIERS,
    latency.smoothed_latency: latency_sql.SMOOTHED_LATENCY,
    audits.true_availability: audits_sql.TRUE_AVAILABILITY,
    audits.health_body_states: audits_sql.HEALTH_BODY_STATES,
    audits.probe_cadence: audits_sql.PROBE_CADENCE,
    audits.monitor_disagreement: audits_sql.MONITOR_DISAGREEMENT,
    audits.silent_endpoints: audits_sql.SILENT_ENDPOINTS,
    audits.topic_offset_gaps: audits_sql.TOPIC_OFFSET_GAPS,
    audits.wire_schema_drift: audits_sql.WIRE_SCHEMA_DRIFT,
    audits.clock_skew: audits_sql.CLOCK_SKEW,
    audits.lateness_by_delay: audits_sql.LATENESS_BY_DELAY,
    audits.outage_detection_delay: audits_sql.OUTAGE_DETECTION_DELAY,
    audits.lake_file_audit: audits_sql.LAKE_FILE_AUDIT,
    audits.raw_lake_quality: audits_sql.RAW_LAKE_QUALITY,
    audits.reconcile_lakes: audits_sql.RECONCILED_LAKES,
    audits.url_aliases: audits_sql.URL_ALIASES,
    housekeeping.chronological_export: housekeeping_sql.CHRONOLOGICAL_EXPORT,
    housekeeping.compact_metrics_lake: housekeeping_sql.COMPACTED_METRICS,
    housekeeping.compact_raw_lake: housekeeping_sql.RAW_COMPACTION_SUMMARY,
    housekeeping.backfill_metrics_upsert: housekeeping_sql.BACKFILLED_METRICS,
    housekeeping.expire_raw_pings: housekeeping_sql.HOURLY_HISTORY_AFTER_EXPIRY,
    housekeeping.incremental_hourly_rollup: housekeeping_sql.HOURLY_ROLLUP,
}

# These jobs switch plans when a key is skewed or a lookup table is too large to broadcast.
SIZE_DEPENDENT_JOBS = [
    streams.stream_baseline_breaches,
    explore.describe_metrics,
    reports.uptime_outside_maintenance,
    reports.release_impact,
    reliability.latency_before_outage,
    reliability.failure_streaks,
    reliability.shared_outage_groups,
    latency.latency_percentiles,
    latency.latency_outliers,
    audits.probe_cadence,
    audits.topic_offset_gaps,
    audits.lateness_by_delay,
    audits.outage_detection_delay,
    audits.monitor_disagreement,
    audits.raw_lake_quality,
    audits.url_aliases,
]


@pytest.mark.parametrize("fleet", ["small_fleet", "messy_fleet", "empty_fleet"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, job, fleet, request):
    data_dir = request.getfixturevalue(fleet)
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_large_data_plan_matches_reference_sql(spark, job, messy_fleet):
    assert_matches_sql(job(spark, messy_fleet), SQL_BY_JOB[job], messy_fleet)
