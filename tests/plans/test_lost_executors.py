"""Test that multi-step jobs recover when all executor-local data is lost after each step."""

import pytest

from pinglake.plans import housekeeping, latency, reliability, replays
from tests.comparison import assert_matches_sql
from tests.faults import losing_executors
from tests.plans.test_jobs_match_sql import SQL_BY_JOB

JOBS = [
    housekeeping.chronological_export,
    housekeeping.backfill_metrics_upsert,
    latency.latency_outliers,
    reliability.shared_outage_groups,
    replays.stream_status_alerts,
]


@pytest.mark.parametrize("job", JOBS)
def test_result_is_unchanged_after_executor_loss(spark, job, messy_fleet):
    with losing_executors(spark) as executor_loss_mock:
        result = job(spark, messy_fleet)
    assert executor_loss_mock.call_count > 1
    assert_matches_sql(result, SQL_BY_JOB[job], messy_fleet)
