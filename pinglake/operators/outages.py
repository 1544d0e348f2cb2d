"""Outage detection, reliability metrics and pre-outage latency analysis.

An outage is a run of consecutive minutes in which an endpoint had errors. A minute without metric
windows ends the outage, since the endpoint's state in that minute is unknown.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lead,
    max_by,
    sequence,
    try_divide,
    unix_micros,
    when,
)

from pinglake.distributed.joins import LookupTable
from pinglake.distributed.limits import scaled_parallelism
from pinglake.distributed.sequences import with_previous_non_null
from pinglake.functions.aggregates import sum_where
from pinglake.functions.health import has_errors, has_reliable_latency, is_error
from pinglake.functions.times import (
    HOUR,
    MINUTE,
    add_minutes,
    minutes_between,
    period_number,
)
from pinglake.operators.spells import spell_order_window, spells
from pinglake.workspace import materialize, stage


def outage_episodes(metrics: DataFrame) -> DataFrame:
    """Return one row per outage. ``ending`` is ``recovered``, ``gap`` (no data) or ``open``."""
    next_start = col("next_seen")
    end_reason = (
        when(next_start.isNull(), "open")
        .when(next_start == col("ended_at"), "recovered")
        .otherwise("gap")
    )
    return (
        _spells_with_outage_id(metrics)
        .withColumn("next_seen", lead("start_time").over(spell_order_window()))
        .filter("down")
        .groupBy("url", "outage")
        .agg(
            F.min("start_time").alias("started_at"),
            F.max("end_time").alias("ended_at"),
            F.sum("minutes").alias("minutes"),
            max_by(next_start, "start_time").alias("next_seen"),
        )
        .select("url", "started_at", "ended_at", "minutes", end_reason.alias("ending"))
    )


def outage_times(metrics: DataFrame) -> DataFrame:
    """Return only each outage's start and duration, which avoids reading healthy windows."""
    return outage_episodes(metrics.filter(has_errors())).select(
        "url", "started_at", "minutes"
    )


def reliability_summary(metrics: DataFrame) -> DataFrame:
    """Summarize outages, mean time to recovery and mean time between failures per endpoint."""
    is_down = col("down")
    up_minutes = col("observed_minutes") - col("down_minutes")
    return (
        _spells_with_outage_id(metrics)
        .groupBy("url", "outage", "down")
        .agg(F.sum("minutes").alias("minutes"))
        .groupBy("url")
        .agg(
            F.sum("minutes").alias("observed_minutes"),
            sum_where(is_down, "minutes").alias("down_minutes"),
            count_if(is_down).alias("outages"),
            F.max(when(is_down, col("minutes")).otherwise(0)).alias("longest_minutes"),
        )
        .withColumn("mttr_minutes", try_divide("down_minutes", "outages"))
        .withColumn("mtbf_minutes", try_divide(up_minutes, "outages"))
    )


def latency_before_outage(
    metrics: DataFrame, lead_minutes: int = 5, lookback_minutes: int = 60
) -> DataFrame:
    """Compare the latency just before each outage with the preceding baseline period.

    A ``slowdown`` well above 1 means latency degraded before the failure. Each outage is exploded
    into the hourly buckets of its lookback, turning the range join into an equi-join on url and hour.
    """
    first_hour, last_hour = (
        period_number(add_minutes("started_at", -offset), HOUR)
        for offset in (lookback_minutes, 1)
    )
    hour_bucket = explode(sequence(first_hour, last_hour)).alias("hour")
    outages = materialize(
        outage_times(metrics).select("url", "started_at", hour_bucket)
    )
    reliable_metrics = metrics.filter(has_reliable_latency()).select(
        "url",
        "start_time",
        "avg_latency",
        period_number("start_time", HOUR).alias("hour"),
    )

    minutes_before = minutes_between("start_time", "started_at")
    lead_latency = when(minutes_before.between(1, lead_minutes), col("avg_latency"))
    baseline_latency = when(
        minutes_before.between(lead_minutes + 1, lookback_minutes), col("avg_latency")
    )
    return (
        LookupTable(outages, ["url", "hour"])
        .attach_to(reliable_metrics)
        .filter(minutes_before.between(1, lookback_minutes))
        # Preserve outages that have no reliable latency data in the lookback period.
        .unionByName(outages, allowMissingColumns=True)
        .groupBy("url", "started_at")
        .agg(
            count(lead_latency).alias("lead_windows"),
            avg(lead_latency).alias("lead_ms"),
            count(baseline_latency).alias("base_windows"),
            avg(baseline_latency).alias("base_ms"),
        )
        .withColumn("slowdown", try_divide("lead_ms", "base_ms"))
    )


def failure_streaks(pings: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of consecutive failures at ping granularity, with each run's recovery time.

    A timestamp counts as failed if any of the url's pings at that time failed. Failures are grouped
    into streaks by the next successful ping, so for a minute in which a url had no failures, only
    the first ping needs to be sorted.
    """
    keys = ["url", "minute"]
    flagged_pings = pings.dropna(subset=["timestamp", "url", "status_code"]).select(
        "url",
        "timestamp",
        period_number("timestamp", MINUTE).alias("minute"),
        is_error().alias("failed"),
    )
    agg_exprs = [
        F.min("timestamp").alias("timestamp"),
        bool_or("failed").alias("failed"),
    ]
    with scaled_parallelism(pings):
        minute_status = stage(flagged_pings.groupBy(*keys).agg(*agg_exprs))
        failed_minute_pings = stage(
            LookupTable(minute_status.filter("failed").select(*keys), keys).attach_to(
                flagged_pings
            )
        )
    timeline = with_previous_non_null(
        minute_status.filter(~col("failed")).unionByName(failed_minute_pings),
        keys=["url"],
        position=-unix_micros("timestamp"),
        merge=agg_exprs,
        values={"recovered_at": when(~col("failed"), col("timestamp"))},
    )
    return (
        timeline.filter("failed")
        .groupBy("url", "recovered_at")
        .agg(
            F.min("timestamp").alias("first_failure"),
            F.max("timestamp").alias("last_failure"),
            count("*").alias("failures"),
        )
        .filter(col("failures") >= min_failures)
        .select("url", "first_failure", "last_failure", "failures", "recovered_at")
    )


def _spells_with_outage_id(metrics: DataFrame) -> DataFrame:
    """Return `spells` with an ``outage`` ID shared by all down spells of the same outage."""
    # Gaps and islands: end time minus cumulative downtime is constant only within one outage.
    cumulative_downtime = F.sum(when(col("down"), col("minutes"))).over(
        spell_order_window()
    )
    outage_id = when(col("down"), add_minutes("end_time", -cumulative_downtime))
    return spells(metrics).withColumn("outage", outage_id)
