"""Linear models stored as plain coefficients, so scoring stays within whole-stage codegen."""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature. The default scores every row as 0."""

    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    def score(self, features_col: str) -> Column:
        """Return the linear prediction for an array column of features."""
        terms = (
            col(features_col)[i] * float(weight)
            for i, weight in enumerate(self.weights)
        )
        return sum(terms, lit(float(self.intercept)))


def fit_ridge(samples: DataFrame, width: int, penalty: float = 0.001) -> LinearModel:
    """Fit a ridge regression of ``label`` on ``features`` of length ``width``, in a single pass.

    Spark aggregates the sums of products, and the normal equations are solved on the driver.
    ``penalty`` is relative to each feature's scale. With no samples, all weights are 0.
    """
    terms = [lit(1.0), *(col("features")[i] for i in range(width)), col("label")]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = samples.agg(
        *(F.sum(terms[row] * terms[column]) for row, column in pairs)
    ).first()

    products = np.zeros((len(terms), len(terms)))
    for (row, column), total in zip(pairs, sums, strict=True):
        products[row, column] = products[column, row] = total or 0.0
    gram, xty = products[:-1, :-1], products[:-1, -1]
    solution, *_ = np.linalg.lstsq(
        gram + penalty * np.diag(np.diag(gram)), xty, rcond=None
    )
    intercept, *weights = solution.tolist()
    return LinearModel(intercept, tuple(weights))
