"""Measure each release's impact on an endpoint, using the versions in its health responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    nvl2,
    rint,
    try_divide,
    unix_micros,
    when,
)

from pinglake.distributed.sequences import with_previous_non_null
from pinglake.functions.aggregates import sum_columns
from pinglake.functions.columns import prevent_filter_pushdown
from pinglake.functions.health import is_error, uptime_pct
from pinglake.functions.json_text import as_text, is_string, get_member, parse_tagged
from pinglake.operators.metrics import union_metrics
from pinglake.operators.probes import RESPONSE, has_outcome, ping_columns, yields_ping
from pinglake.workspace import stage

VERSION_MEMBER = "version"

# Sum latencies in whole hundredths of a millisecond, so a zero mean has no floating-point error.
_TOTAL_COLUMNS = ("total_pings", "error_count", "responses", "hundredths")
# Tie-break order for events with the same url and timestamp.
_DEBUT, _REPORT, _SILENT_PING = range(3)


def release_impact(probes: DataFrame, key: str = VERSION_MEMBER) -> DataFrame:
    """Compare uptime and latency per url and version with the version active before it first appeared.

    A response reports a version if its body has a non-empty string under ``key``. Other pings are
    assigned the url's latest version reported at or before them, with ties going to the greatest
    version. A redeployed version is aggregated with its earlier pings. Failed connections are
    excluded from latency.
    """
    pings = stage(_versioned_pings(probes, key))
    reported_totals = stage(
        pings.dropna(subset="version")
        .groupBy("url", "version")
        .agg(F.min("timestamp").alias("first_seen"), *sum_columns(*_TOTAL_COLUMNS))
    )
    version_totals = stage(
        union_metrics(reported_totals, _forward_fill_versions(pings, reported_totals))
        .groupBy("url", "version", "debut")
        .agg(F.min("first_seen").alias("first_seen"), *sum_columns(*_TOTAL_COLUMNS))
    )
    version_metrics = version_totals.filter(col("debut").isNull()).select(
        "url",
        "version",
        "first_seen",
        "total_pings",
        "error_count",
        uptime_pct().alias("uptime_pct"),
        (col("hundredths") / col("responses") / 100).alias("avg_latency"),
    )
    previous_versions = version_totals.select("url", "debut", "version")
    previous_metrics = version_metrics.select(
        "url", "version", "uptime_pct", "avg_latency"
    )
    first_seen_keys = ["url", "first_seen"]
    version_keys = ["url", "previous_version"]
    return (
        version_metrics.join(
            previous_versions.toDF(*first_seen_keys, "previous_version"),
            first_seen_keys,
            "left",
        )
        .join(
            previous_metrics.toDF(*version_keys, "previous_uptime", "previous_latency"),
            version_keys,
            "left",
        )
        .select(
            *version_metrics.columns,
            "previous_version",
            try_divide("avg_latency", "previous_latency").alias("latency_ratio"),
            (col("uptime_pct") - col("previous_uptime")).alias("uptime_change"),
        )
    )


def _versioned_pings(probes: DataFrame, key: str) -> DataFrame:
    """Return each ping's contribution to the totals and its reported ``version``, if any."""
    parsed_body = col("_body")
    is_response = has_outcome(RESPONSE)
    raw_version = get_member(parsed_body, key)
    version = when(
        is_response & is_string(raw_version), nullif(as_text(raw_version), lit(""))
    )
    classified_probes = (
        probes.withColumn("_body", parse_tagged("body", [key]))
        .withColumns({"usable": yields_ping(parsed_body), "version": version})
        .select(
            *ping_columns(),
            "usable",
            "version",
            is_response.cast("long").alias("responses"),
        )
    )
    return (
        prevent_filter_pushdown(classified_probes, "usable")
        .filter("usable")
        .select(
            "url",
            "timestamp",
            "version",
            lit(1).alias("total_pings"),
            is_error().eqNullSafe(True).cast("int").alias("error_count"),
            "responses",
            rint(col("latency_ms") * 100).alias("hundredths"),
        )
    )


def _forward_fill_versions(pings: DataFrame, reported_totals: DataFrame) -> DataFrame:
    """Find the active ``version`` for unversioned pings and before each first appearance (``debut``)."""
    event_type = col("kind")
    events = union_metrics(
        pings.withColumn("kind", nvl2("version", lit(_REPORT), lit(_SILENT_PING))),
        reported_totals.select(
            "url", col("first_seen").alias("timestamp"), lit(_DEBUT).alias("kind")
        ),
    )
    timeline = with_previous_non_null(
        events,
        keys=["url"],
        position=unix_micros("timestamp") * 3 + event_type,
        merge=[
            *(F.max(name).alias(name) for name in ("kind", "timestamp", "version")),
            *sum_columns(*_TOTAL_COLUMNS),
        ],
        values={"version": col("version")},
    )
    release_time = when(event_type == _DEBUT, col("timestamp")).alias("debut")
    filled_events = timeline.filter(
        (event_type != _REPORT) & col("version").isNotNull()
    )
    return filled_events.select("url", "version", release_time, *_TOTAL_COLUMNS)
