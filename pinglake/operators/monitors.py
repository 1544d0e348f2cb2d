"""Monitor diagnostics: coverage gaps, observed responses and probe cadence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    unix_micros,
    when,
)

from pinglake.distributed.joins import LookupTable
from pinglake.distributed.sequences import with_previous_non_null
from pinglake.functions.aggregates import sum_columns
from pinglake.functions.health import SUCCESS_CODE, is_error, uptime_pct
from pinglake.functions.json_text import (
    as_text,
    is_string,
    deduplicate_members,
    parse_members,
)
from pinglake.functions.times import (
    MINUTE,
    minutes_between,
    period_number,
    seconds_between,
)
from pinglake.operators.probes import (
    CONNECTION_ERROR,
    READ_TIMEOUT,
    RESPONSE,
    has_outcome,
    classify_probes,
)
from pinglake.workspace import materialize, stage

# Default number of seconds that a monitor sleeps after each request.
DEFAULT_SLEEP_S = 1


def true_availability(probes: DataFrame) -> DataFrame:
    """Compare each url's uptime as reported by its pings with its uptime over all requests."""
    is_usable = col("usable")
    connection_failed = has_outcome(CONNECTION_ERROR)
    is_known_outcome = col("outcome").isin(RESPONSE, CONNECTION_ERROR, READ_TIMEOUT)
    successes = col("pinged") - col("errors")
    return (
        classify_probes(probes)
        .groupBy("url")
        .agg(
            count("*").alias("attempts"),
            count_if(is_usable).alias("pinged"),
            count_if(has_outcome(RESPONSE) & ~is_usable).alias("bad_bodies"),
            count_if(has_outcome(READ_TIMEOUT)).alias("read_timeouts"),
            count_if(~is_known_outcome).alias("other_errors"),
            count_if(is_usable & (connection_failed | is_error())).alias("errors"),
        )
        .withColumn("reported_uptime_pct", uptime_pct("pinged", "errors"))
        .withColumn("true_uptime_pct", successes / col("attempts") * 100)
    )


def health_body_states(probes: DataFrame) -> DataFrame:
    """Count health responses per url, top-level JSON key and string value, with first and last seen.

    Services mostly repeat a few response bodies, so identical bodies are grouped and parsed once.
    """
    bodies = (
        probes.filter(has_outcome(RESPONSE))
        .groupBy("url", "body")
        .agg(
            count("*").alias("responses"),
            count_if(is_error()).alias("failed_responses"),
            F.min("finished_at").alias("first_seen"),
            F.max("finished_at").alias("last_seen"),
        )
    )
    value = col("value")
    return (
        bodies.withColumn("members", parse_members("body"))
        .select("*", inline(deduplicate_members(col("members"))))
        .filter(is_string(value))
        .groupBy(
            "url", col("key").alias("member_name"), as_text(value).alias("member_value")
        )
        .agg(
            *sum_columns("responses", "failed_responses"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def probe_cadence(probes: DataFrame, starts: DataFrame) -> DataFrame:
    """Compare the pauses between probes with the configured sleep interval for each monitor run.

    A run lasts from one monitor start to the next; probes before any known start form a run with no
    configuration. A stall is a pause of more than twice the interval. Starts and probes are unioned
    into one timeline and the run is forward-filled onto each probe, which avoids a range join.
    """
    is_probe = col("finished_at").isNotNull()
    sleep_s = coalesce("sleep_s", lit(DEFAULT_SLEEP_S)).alias("sleep_s")
    events = probes.select("monitor_id", "started_at", "finished_at").unionByName(
        starts.select("monitor_id", "started_at", sleep_s), allowMissingColumns=True
    )
    filled_events = with_previous_non_null(
        events,
        keys=["monitor_id"],
        # A start sorts before a probe with the same timestamp.
        position=unix_micros("started_at") * 2 + is_probe.cast("int"),
        merge=[
            F.max(name).alias(name) for name in ("started_at", "finished_at", "sleep_s")
        ],
        values={
            "run_started_at": when(~is_probe, col("started_at")),
            "sleep_s": col("sleep_s"),
            "follows_probe": is_probe,
            "paused_at": col("finished_at"),
        },
    )
    pause_s = when(col("follows_probe"), seconds_between("paused_at", "started_at"))
    stall_count = count_if(pause_s > 2.0 * col("sleep_s"))
    return (
        filled_events.filter(is_probe)
        .groupBy("monitor_id", "run_started_at", "sleep_s")
        .agg(
            count("*").alias("probe_count"),
            avg(pause_s).alias("mean_pause_s"),
            F.max(pause_s).alias("max_pause_s"),
            when(col("sleep_s").isNotNull(), stall_count).alias("stalls"),
        )
    )


def monitor_disagreement(probes: DataFrame, quorum: int = 3) -> DataFrame:
    """Count how often each monitor disagreed with the majority, for urls with several monitors.

    A minute counts as failed for a monitor if any of its requests did not return status 200. Only
    minutes probed by at least ``quorum`` monitors are compared. High ``lone_failures`` suggest a
    problem with the monitor's network rather than the service, but still lower the url's uptime.
    """
    keys = ["url", "minute"]
    succeeded = has_outcome(RESPONSE) & col("status_code").eqNullSafe(SUCCESS_CODE)
    votes = stage(
        probes.withColumn("minute", period_number("finished_at", MINUTE))
        .groupBy(*keys, "monitor_id")
        .agg(bool_or(~succeeded).alias("failed"))
    )
    vote_counts = materialize(
        votes.groupBy(*keys)
        .agg(count("*").alias("voters"), count_if("failed").alias("failures"))
        .filter(col("voters") >= quorum)
    )
    failed = col("failed")
    failure_ratio = col("failures") / col("voters")
    return (
        LookupTable(vote_counts, keys)
        .attach_to(votes)
        .groupBy("url", "monitor_id")
        .agg(
            count("*").alias("compared_minutes"),
            count_if(failed).alias("failed_minutes"),
            count_if(failed & (failure_ratio < 0.5)).alias("lone_failures"),
            count_if(~failed & (failure_ratio > 0.5)).alias("missed_failures"),
        )
    )


def silent_endpoints(
    starts: DataFrame, metrics: DataFrame, grace_minutes: int = 5
) -> DataFrame:
    """Classify each url monitored as of the lake's latest window as live, silent or never seen."""
    as_of = metrics.agg(F.max("end_time")).scalar()
    monitored_urls = (
        starts.filter(col("started_at") <= as_of)
        .groupBy("monitor_id")
        .agg(max_by("url", "started_at").alias("url"))
        .groupBy("url")
        .agg(count("*").alias("monitors"))
    )
    state = (
        when(col("last_end").isNull(), "never_seen")
        .when(col("silent_minutes") > grace_minutes, "silent")
        .otherwise("live")
    )
    return (
        monitored_urls.join(
            metrics.groupBy("url").agg(F.max("end_time").alias("last_end")),
            "url",
            "left",
        )
        .withColumn("silent_minutes", minutes_between("last_end", as_of))
        .withColumn("state", state)
    )
