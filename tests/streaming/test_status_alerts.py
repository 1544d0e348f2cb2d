from pinglake.streaming.status_alerts import StatusAlerts
from tests.faults import stopped_at
from tests.rows import metrics_table, minute, collect_sorted_rows, window


def test_alerts_are_written_exactly_once_despite_failure_before_state_update(
    spark, tmp_path
):
    first_batch = metrics_table(window(1, errors=1), window(0))
    interrupted_alerts = StatusAlerts(spark, str(tmp_path))
    with stopped_at(interrupted_alerts.states, "overwrite"):
        interrupted_alerts.apply(first_batch, 0)

    alerts = StatusAlerts(spark, str(tmp_path))
    alerts.apply(first_batch, 0)
    # Minutes 0 and 1 have already been processed, so only minute 2 can trigger an alert.
    alerts.apply(metrics_table(*(window(i, latency=400.0) for i in range(3))), 1)
    assert collect_sorted_rows(alerts.read()) == [
        ("a", minute(1), "DOWN", "OK", None),
        ("a", minute(2), "SLOW", "DOWN", minute(1)),
    ]
