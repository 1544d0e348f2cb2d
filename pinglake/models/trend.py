"""Outlier-robust latency trend per endpoint, using linear regression with the Huber loss.

The fit is initialized with least squares. Each iteration evaluates several candidate steps and
keeps the best, until the duality gap is within tolerance. A residual's influence (``pull`` in
column names) is the derivative of its loss: the residual clipped to the threshold.

Most urls are fitted in a single task. Hot urls stay distributed: each iteration joins the
candidate lines to the url's windows and aggregates the result.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    explode,
    greatest,
    least,
    lit,
    min_by,
    raise_error,
    stddev_pop,
    struct,
    transform,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, LongType

from pinglake.distributed.crowding import transform_by_key_size
from pinglake.distributed.in_task import apply_per_key
from pinglake.distributed.joins import LookupTable
from pinglake.functions.health import has_reliable_latency
from pinglake.functions.times import DAY
from pinglake.operators.minutes import drop_null_urls
from pinglake.schemas import build_schema
from pinglake.workspace import materialize, stage

_TRENDS_SCHEMA = build_schema(
    windows=LongType(),
    latest_ms=DoubleType(),
    slope_ms_per_day=DoubleType(),
    mean_loss=DoubleType(),
)
# Scale the outliers' contribution to the Hessian. At 1 the step is reweighted least squares, which
# never increases the loss; near 0 it is a Newton step, which is exact close to the optimum.
_DAMPING_FACTORS = (1.0, 0.25, 0.03, 0.001)
# Maximum relative rounding error of a fitted latency, which also propagates to the loss.
_ROUNDING_TOLERANCE = 1e-14
# Limit on consecutive iterations without improvement. Rounding can mask progress, but not this long.
_IDLE_PASSES = 50
_NOT_CONVERGED_MESSAGE = (
    "A latency trend stopped improving before it was proven close enough to the best"
)


def robust_latency_trend(
    metrics: DataFrame,
    threshold_ms: float = 20,
    min_minutes: int = 30,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Return each url's fitted latency at its latest window and its slope per day.

    Only error-free windows are used, and a url needs them in ``min_minutes`` distinct minutes.
    Residuals beyond ``threshold_ms`` are penalized linearly rather than quadratically. ``mean_loss``
    is within a relative ``tolerance`` of the optimum; the job fails if the fit does not converge.
    """
    seconds = unix_seconds("start_time").alias("seconds")
    points = (
        drop_null_urls(metrics)
        .filter(has_reliable_latency())
        .select("url", seconds, "avg_latency")
    )
    fit_params = {
        "threshold_ms": threshold_ms,
        "min_minutes": min_minutes,
        "tolerance": tolerance,
    }
    return transform_by_key_size(
        points,
        ["url"],
        small=lambda df: apply_per_key(
            df, "url", _fit_series, _TRENDS_SCHEMA, **fit_params
        ),
        crowded=lambda df: _fit_distributed(stage(df), **fit_params),
    )


def _fit_series(
    seconds: np.ndarray,
    avg_latency: np.ndarray,
    threshold_ms: float,
    min_minutes: int,
    tolerance: float,
) -> Iterator[tuple]:
    if len(np.unique(seconds)) < min_minutes:
        return
    basis = np.stack([np.ones(len(seconds)), (seconds - seconds.max()) / DAY])
    basis_pinv = np.linalg.pinv(basis)

    def huber_loss(coef: np.ndarray) -> float:
        residuals = avg_latency - coef @ basis
        influence = residuals.clip(-threshold_ms, threshold_ms)
        return influence @ (residuals - influence / 2) / len(influence)

    coef, best_loss, stalls = avg_latency @ basis_pinv, math.inf, 0
    while True:
        residuals = avg_latency - coef @ basis
        weights = threshold_ms / np.maximum(np.abs(residuals), threshold_ms)
        influence = weights * residuals
        # Dual lower bound; see `_loss_lower_bound`.
        dual = influence - influence @ basis_pinv @ basis
        dual /= max(np.abs(dual).max() / threshold_ms, 1)
        lower_bound = dual @ (residuals - dual / 2) / len(influence)
        rounding_error = threshold_ms * _ROUNDING_TOLERANCE * np.abs(coef @ basis).max()
        if (1 - tolerance) * huber_loss(coef) <= lower_bound + rounding_error:
            break
        best_loss, stalls = (
            (huber_loss(coef), 0)
            if huber_loss(coef) < best_loss
            else (best_loss, stalls + 1)
        )
        if stalls == _IDLE_PASSES:
            raise ArithmeticError(_NOT_CONVERGED_MESSAGE)
        damped_weights = (
            np.where(weights < 1, damping * weights, 1) for damping in _DAMPING_FACTORS
        )
        steps = (
            np.linalg.lstsq(basis * w @ basis.T, basis @ influence)[0]
            for w in damped_weights
        )
        coef = min((coef + step for step in steps), key=huber_loss)
    yield len(seconds), *coef, huber_loss(coef)


def _fit_distributed(
    points: DataFrame, threshold_ms: float, min_minutes: int, tolerance: float
) -> DataFrame:
    aggregates = _candidate_aggregates(threshold_ms)
    candidates = _next_candidates()
    duality_gap = col("mean_loss") - _loss_lower_bound(threshold_ms)
    max_fitted = F.abs("line.level") + F.abs("line.slope") * col("series.reach")
    not_converged = (
        duality_gap
        > tolerance * col("mean_loss") + threshold_ms * _ROUNDING_TOLERANCE * max_fitted
    )
    best_loss = col("series.least_loss")
    stalls = when(col("mean_loss") < best_loss, 0).otherwise(col("series.idle") + 1)
    updated_series = (
        when(
            not_converged & (stalls == _IDLE_PASSES),
            raise_error(_NOT_CONVERGED_MESSAGE),
        )
        .otherwise(col("series"))
        .withField("idle", stalls)
        .withField("least_loss", least(best_loss, "mean_loss"))
    )

    fits = materialize(_fit_least_squares(points, min_minutes))
    while True:
        pending_fits = fits.filter(col("trials").isNotNull()).select(
            "url", "series", "trials"
        )
        pending_lookup = LookupTable(pending_fits, ["url"])
        if pending_lookup.is_empty:
            break
        updated_fits = _select_best_candidates(
            pending_lookup.attach_to(points), aggregates
        ).select(
            "url", updated_series, "line", "mean_loss", when(not_converged, candidates)
        )
        fits = materialize(fits.filter(col("trials").isNull()).union(updated_fits))

    series, line = col("series"), col("line")
    return fits.select(
        "url",
        series.windows.alias("windows"),
        (line.level + line.slope * _standardize_time(series.latest)).alias("latest_ms"),
        (line.slope / series.spread * DAY).alias("slope_ms_per_day"),
        "mean_loss",
    )


def _standardize_time(seconds: Column) -> Column:
    """Standardize time per url to keep the normal equations well conditioned."""
    return (seconds - col("series.centre")) / col("series.spread")


def _line_struct(intercept: Column, slope: Column) -> Column:
    return struct(intercept.alias("level"), slope.alias("slope"))


def _fit_least_squares(points: DataFrame, min_minutes: int) -> DataFrame:
    """Compute each url's ``series`` statistics, with its least-squares line as the first candidate."""
    mean = avg("seconds")
    stddev = stddev_pop("seconds")
    max_deviation = greatest(F.max("seconds") - mean, mean - F.min("seconds"))
    series = struct(
        count("*").alias("windows"),
        F.max("seconds").alias("latest"),
        mean.alias("centre"),
        stddev.alias("spread"),
        try_divide(max_deviation, stddev).alias("reach"),
        avg("avg_latency").alias("level"),
        try_divide(covar_pop("seconds", "avg_latency"), stddev).alias("slope"),
        lit(math.inf).alias("least_loss"),
        lit(0).alias("idle"),
    )
    eligible_urls = (
        points.groupBy("url")
        .agg(count_distinct("seconds").alias("minutes"))
        .filter(col("minutes") >= min_minutes)
    )
    return (
        points.groupBy("url")
        .agg(series.alias("series"))
        .join(eligible_urls, "url", "left_semi")
        .withColumn("line", _line_struct(col("series.level"), col("series.slope")))
        .withColumns({"mean_loss": lit(None).cast("double"), "trials": array("line")})
    )


def _candidate_aggregates(threshold_ms: float) -> list[Column]:
    """Build aggregates for a line's mean loss and its influence, weight and inlier moments."""
    residual, z = col("residual"), col("z")
    weight = threshold_ms / greatest(F.abs(residual), lit(threshold_ms))
    inlier = (F.abs(residual) <= threshold_ms).cast("double")
    influence = weight * residual
    terms = {
        "mean_loss": influence * (residual - influence / 2),
        "pull_0": influence,
        "pull_1": influence * z,
    }
    for name, factor in (("weight", weight), ("inlier", inlier)):
        terms |= {
            f"{name}_0": factor,
            f"{name}_1": factor * z,
            f"{name}_2": factor * z * z,
        }
    return [(F.sum(term) / count("*")).alias(name) for name, term in terms.items()]


def _select_best_candidates(points: DataFrame, aggregates: list[Column]) -> DataFrame:
    """Return each url's candidate ``line`` with the lowest loss, along with its aggregates."""
    fitted = col("line.level") + col("line.slope") * col("z")
    scored = (
        points.withColumns(
            {"z": _standardize_time(col("seconds")), "line": explode("trials")}
        )
        .withColumn("residual", col("avg_latency") - fitted)
        .groupBy("url", "series", "line")
        .agg(*aggregates)
    )
    best = min_by(struct("*"), "mean_loss").alias("best")
    return scored.groupBy("url").agg(best).select("best.*")


def _next_candidates() -> Column:
    """Build one candidate from ``line`` per damping factor by solving the 2x2 normal equations."""
    influence_0 = col("pull_0")
    influence_1 = col("pull_1")
    line = col("line")

    def apply_step(damping: Column) -> Column:
        m0, m1, m2 = (
            damping * col(f"weight_{power}") + (1 - damping) * col(f"inlier_{power}")
            for power in range(3)
        )
        slope_step = zeroifnull(
            try_divide(m0 * influence_1 - m1 * influence_0, m0 * m2 - m1 * m1)
        )
        return _line_struct(
            line.level + (influence_0 - m1 * slope_step) / m0, line.slope + slope_step
        )

    return transform(lit(list(_DAMPING_FACTORS)), apply_step)


def _loss_lower_bound(threshold_ms: float) -> Column:
    """Return a lower bound on the mean loss of any line, by convex duality.

    Any vector that is bounded by the threshold and orthogonal to every line is dual feasible. The
    current influence values become so after subtracting their least-squares fit and rescaling.
    """
    influence_0, influence_1, series, line = map(
        col, ("pull_0", "pull_1", "series", "line")
    )
    overshoot = (F.abs(influence_0) + F.abs(influence_1) * series.reach) / threshold_ms
    correction = influence_0 * (series.level - line.level) + influence_1 * (
        series.slope - line.slope
    )
    return greatest((col("mean_loss") - correction) / (1 + overshoot), lit(0.0))
