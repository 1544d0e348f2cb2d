"""End-to-end tests for jobs with no SQL equivalent. Their algorithms are tested separately."""

import pytest

from pinglake.operators.wire import decode_pings
from pinglake.plans import ingest, latency, learning, reliability
from pinglake.sources.topics import FolderTopic
from tests.comparison import assert_matches_sql
from tests.rows import collect_rows

JOBS = [
    ingest.republish_raw_lake,
    reliability.approx_failing_endpoints,
    reliability.frequent_error_sources,
    latency.approx_latency_percentiles,
    latency.latency_summary_rollup,
    latency.latency_change_points,
    latency.robust_latency_trend,
    learning.latency_forecast,
    learning.outage_risk,
    learning.endpoint_clusters,
    learning.unusual_window_scores,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_messy_and_empty_tables(spark, job, messy_fleet, empty_fleet):
    messy_result = job(spark, messy_fleet)
    empty_result = job(spark, empty_fleet)
    assert messy_result.dtypes == empty_result.dtypes
    assert collect_rows(messy_result) != []
    assert collect_rows(empty_result) == []


def test_republished_lake_decodes_to_original_pings(spark, small_fleet, tmp_path):
    ingest.republish_raw_lake(spark, small_fleet, str(tmp_path))
    replayed = decode_pings(FolderTopic(str(tmp_path)).read(spark))
    assert_matches_sql(replayed, "SELECT * FROM pings", small_fleet)
