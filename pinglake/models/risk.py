"""Predict the probability that a healthy endpoint goes down within the next few minutes.

A single logistic regression covers all endpoints. Its features are the rise in latency, recent and
overall outage frequency, and ping volume, since more pings mean more chances to fail.
"""

import math
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    bool_or,
    col,
    count,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from pinglake.functions.aggregates import sum_where
from pinglake.functions.health import has_errors, has_reliable_latency
from pinglake.models.linear import LinearModel
from pinglake.operators.minutes import (
    aggregate_per_minute,
    cumulative_window,
    timeline_window,
    trailing_sum,
)
from pinglake.workspace import materialize

HORIZON_MINUTES = 5

# Outage rate prior: a new endpoint is assumed to have failed once in this many minutes.
_PRIOR_MINUTES = 50
# For training, features are rounded to multiples of this.
_FEATURE_STEP = 0.1


def build_risk_samples(
    metrics: DataFrame, horizon_minutes: int = HORIZON_MINUTES
) -> DataFrame:
    """Build a sample for each error-free minute, labelled by whether it ``went_down`` in the horizon.

    Minutes with no windows in their horizon are dropped. ``features`` use no data from later minutes.
    """
    minutes = aggregate_per_minute(
        metrics,
        bool_or(has_errors()).alias("down"),
        asinh(avg(when(has_reliable_latency(), col("avg_latency")))).alias("level"),
        F.max("total_pings").alias("pings"),
    )
    is_down, minute = col("down"), col("minute")
    was_down = lag(when(is_down, minute)).over(timeline_window()).eqNullSafe(minute - 1)
    went_down = bool_or(is_down).over(
        timeline_window().rangeBetween(1, horizon_minutes)
    )
    features = array(*map(zeroifnull, _risk_features()))
    return (
        minutes.withColumn("onset", (is_down & ~was_down).cast("int"))
        .withColumns({"went_down": went_down, "features": features})
        .filter(~is_down & col("went_down").isNotNull())
        .select("url", "start_time", "went_down", "features")
    )


def fit_risk(samples: DataFrame) -> LinearModel:
    """Fit log-odds on `build_risk_samples` output, or use the base rate if a class is missing.

    Samples with the same label and rounded features are grouped into one weighted row, so the table
    that the optimizer scans on every iteration barely grows with the number of endpoints.
    """
    num_features = len(_risk_features())
    rounded = (
        rint(col("features")[i] / _FEATURE_STEP) * _FEATURE_STEP
        for i in range(num_features)
    )
    weighted_samples = materialize(
        samples.groupBy("went_down", array(*rounded).alias("features")).agg(
            count("*").alias("cases")
        )
    )
    went_down = col("went_down")
    class_counts = weighted_samples.agg(
        sum_where(went_down, "cases"), sum_where(~went_down, "cases")
    )
    num_positive, num_negative = class_counts.first()
    if not (num_positive and num_negative):
        return LinearModel(math.log((num_positive + 1) / (num_negative + 1)))

    training = weighted_samples.withColumns(
        {"features": array_to_vector("features"), "label": went_down.cast("int")}
    )
    # Keep coefficients non-negative so that a short history cannot make a risk factor lower the risk.
    lower_bounds = Matrices.dense(1, num_features, [0.0] * num_features)
    model = LogisticRegression(
        weightCol="cases",
        regParam=0.001,
        tol=1e-4,
        lowerBoundsOnCoefficients=lower_bounds,
    ).fit(training)
    return LinearModel(model.intercept, tuple(model.coefficients))


def predict_outage_risk(
    metrics: DataFrame, test_from: datetime, horizon_minutes: int = HORIZON_MINUTES
) -> DataFrame:
    """Train on samples whose horizon ends before ``test_from``, and score all samples from then on."""
    samples = materialize(build_risk_samples(metrics, horizon_minutes))
    is_train = col("start_time") < test_from - timedelta(minutes=horizon_minutes)
    log_odds = fit_risk(samples.filter(is_train)).score("features")
    return samples.filter(col("start_time") >= test_from).select(
        "url", "start_time", "went_down", (1 / (1 + exp(-log_odds))).alias("risk")
    )


def _risk_features() -> list[Column]:
    log_latency = col("level")
    has_latency = log_latency.isNotNull().cast("int")
    # Mean log latency over the preceding hour, excluding the current minute.
    baseline = try_divide(
        trailing_sum(log_latency, 61) - zeroifnull(log_latency),
        trailing_sum(has_latency, 61) - has_latency,
    )

    def clipped_increase(recent: Column) -> Column:
        return least(greatest(recent - baseline, lit(0.0)), lit(1.0))

    outage_count = F.sum("onset").over(cumulative_window())
    minute_count = count("*").over(cumulative_window())
    return [
        clipped_increase(log_latency),
        clipped_increase(
            F.min(log_latency).over(timeline_window().rangeBetween(-1, 0))
        ),
        log1p(trailing_sum("onset", 15)),
        log1p(trailing_sum("onset", 60)),
        log((outage_count + 1) / (minute_count + _PRIOR_MINUTES)),
        log1p("pings"),
    ]
