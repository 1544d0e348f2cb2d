"""Forecast each endpoint's latency one step ahead, with a single linear model for all endpoints.

The model predicts the log-scale change from the previous value, so it generalizes across fast, slow
and unseen endpoints. Its features are the differences between several lagged and rolling statistics
and that previous value.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sinh,
    try_divide,
)

from pinglake.models.linear import LinearModel, fit_ridge
from pinglake.operators.minutes import (
    error_free_latencies,
    cumulative_window,
    timeline_window,
)
from pinglake.workspace import materialize

# Features use the lag-2 latency, the median of the last three, and rolling means over these spans.
_MEAN_SPANS = (5, 15, 60)
_NUM_FEATURES = 2 + len(_MEAN_SPANS)


def build_forecast_samples(metrics: DataFrame) -> DataFrame:
    """Build a sample for each latency after a url's first. ``features`` use only earlier minutes."""
    log_latency = col("level")
    index = col("index")

    def lag(col_name: str, offset: int) -> Column:
        return F.lag(col_name, offset).over(timeline_window())

    def rolling_mean(span: int) -> Column:
        total = lag("sum", 1) - coalesce(lag("sum", span + 1), lit(0.0))
        return try_divide(total, least(index - 1, lit(span)))

    lag_1 = lag("level", 1)
    lag_2 = coalesce(lag("level", 2), lag_1)
    lag_3 = coalesce(lag("level", 3), lag_2)
    median = greatest(least(lag_1, lag_2), least(greatest(lag_1, lag_2), lag_3))
    recent_stats = [lag_2, median, *map(rolling_mean, _MEAN_SPANS)]
    return (
        error_free_latencies(metrics)
        # asinh behaves like a logarithm but is also defined for zero and negative values.
        .withColumn("level", asinh("latency_ms"))
        .withColumns(
            {
                "sum": F.sum(log_latency).over(cumulative_window()),
                "index": count("*").over(cumulative_window()),
            }
        )
        .select(
            "url",
            "start_time",
            col("latency_ms").alias("actual_ms"),
            lag("latency_ms", 1).alias("previous_ms"),
            array(*(stat - lag_1 for stat in recent_stats)).alias("features"),
            (log_latency - lag_1).alias("label"),
        )
        .filter(col("previous_ms").isNotNull())
    )


def fit_forecast(samples: DataFrame) -> LinearModel:
    """Fit on `build_forecast_samples` output. With no samples, the model predicts no change."""
    return fit_ridge(samples, _NUM_FEATURES)


def forecast_latency(metrics: DataFrame, test_from: datetime) -> DataFrame:
    """Train on the minutes before ``test_from`` and return one-step-ahead forecasts for the rest."""
    samples = materialize(build_forecast_samples(metrics))
    is_test = col("start_time") >= test_from
    log_change = fit_forecast(samples.filter(~is_test)).score("features")
    predicted = sinh(asinh("previous_ms") + log_change).alias("predicted_ms")
    return samples.filter(is_test).select(
        "url", "start_time", "actual_ms", "previous_ms", predicted
    )
