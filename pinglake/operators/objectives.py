"""Service-level objectives: error budget consumption and paging rule backtests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    dayofmonth,
    floor,
    inline,
    last_day,
    lit,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from pinglake.functions.aggregates import sum_where, sum_columns
from pinglake.functions.health import ERROR_BUDGET, burn_rate, uptime_pct
from pinglake.functions.times import DAY, MINUTE, add_minutes, utc_date
from pinglake.operators.minutes import aggregate_per_minute, trailing_sum
from pinglake.operators.outages import outage_times
from pinglake.operators.spells import spells

# Candidate rules: page once an endpoint has been down for this many consecutive minutes.
PAGING_DELAYS_MINUTES = (1, 2, 3, 5, 10)


def rolling_uptime_burn(
    metrics: DataFrame, error_budget: float = ERROR_BUDGET
) -> DataFrame:
    """Compute trailing five-minute and one-hour uptime and the burn rate per url and minute.

    ``error_budget`` is the fraction of pings that may fail. A burn rate of 1 consumes it exactly.
    """
    rolling_totals = {
        f"{name}_{minutes}m": trailing_sum(column, minutes)
        for minutes in (60, 5)
        for name, column in (("pings", "total_pings"), ("errors", "error_count"))
    }
    return (
        aggregate_per_minute(metrics, *sum_columns("total_pings", "error_count"))
        .withColumns(rolling_totals)
        .select(
            "url",
            "start_time",
            "pings_60m",
            "errors_60m",
            uptime_pct("pings_60m", "errors_60m").alias("uptime_60m"),
            uptime_pct("pings_5m", "errors_5m").alias("uptime_5m"),
            burn_rate("pings_60m", "errors_60m", error_budget).alias("burn_rate"),
        )
    )


def error_budget_report(
    metrics: DataFrame, error_budget: float = ERROR_BUDGET
) -> DataFrame:
    """Compare downtime with the error budget for each url and calendar month.

    ``error_budget`` is the fraction of the full month's minutes that may be down, so the allowance
    is known on the first day. ``exhausted_at`` is the start of the first down minute over budget.
    """
    month_minutes = dayofmonth(last_day("month")) * (DAY // MINUTE)
    downtime = when(col("down"), col("minutes")).otherwise(0)
    cumulative_downtime = F.sum(downtime).over(
        Window.partitionBy("url", "month").orderBy("start_time")
    )
    overage = col("overdraft")
    return (
        spells(metrics)
        .withColumn("month", trunc(utc_date("start_time"), "month"))
        .withColumn("allowed_minutes", floor(month_minutes * error_budget))
        .withColumn("overdraft", cumulative_downtime - col("allowed_minutes"))
        .groupBy("url", "month", "allowed_minutes")
        .agg(
            F.sum("minutes").alias("observed_minutes"),
            F.sum(downtime).alias("down_minutes"),
            (try_divide(F.sum(downtime), "allowed_minutes") * 100).alias("spent_pct"),
            F.min(when(overage > 0, add_minutes("end_time", -overage))).alias(
                "exhausted_at"
            ),
        )
    )


def backtest_paging_rules(
    metrics: DataFrame, delays_minutes: Sequence[int] = PAGING_DELAYS_MINUTES
) -> DataFrame:
    """Backtest rules that page after N consecutive down minutes, returning one row per rule.

    A longer delay sends fewer ``pages``, but leaves shorter outages unreported.
    ``covered_pct`` is the percentage of total downtime in outages that triggered a page.
    """
    # Pre-aggregate by url to avoid an extra shuffle for the distinct endpoint count.
    url_totals = (
        outage_times(metrics)
        .groupBy("url")
        .agg(
            count("*").alias("outages"),
            *sum_columns("minutes"),
            *(
                agg_expr
                for delay in set(delays_minutes)
                for agg_expr in _paging_aggregates(delay)
            ),
        )
    )
    rule_summaries = array(*map(_rule_summary, dict.fromkeys(delays_minutes))).alias(
        "verdicts"
    )
    return url_totals.agg(rule_summaries).select(inline("verdicts"))


def _paging_aggregates(patience: int) -> list[Column]:
    triggers_page = col("minutes") >= patience
    return [
        count_if(triggers_page).alias(f"pages_{patience}"),
        sum_where(triggers_page, "minutes").alias(f"covered_{patience}"),
    ]


def _rule_summary(patience: int) -> Column:
    page_count = col(f"pages_{patience}")
    covered_minutes = col(f"covered_{patience}")
    return struct(
        lit(patience).alias("patience_minutes"),
        zeroifnull(F.sum(page_count)).alias("pages"),
        count_if(page_count > 0).alias("endpoints"),
        zeroifnull(F.sum(col("outages") - page_count)).alias("unreported_outages"),
        (try_divide(F.sum(covered_minutes), F.sum("minutes")) * 100).alias(
            "covered_pct"
        ),
    )
