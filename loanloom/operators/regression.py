"""Linear models with a small number of features, fitted from sums aggregated in Spark.

Each fit, or each iteration of an iterative fit, is a single scan that shuffles no input rows. The
fitted model is a plain column expression, so scoring stays in generated code. Constant and
collinear features, which are common in dirty data, are handled safely.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import clamp

# Variance below this fraction of a feature's mean square is treated as rounding error.
_NOISE_TOLERANCE = 1e-11
# Keeps a logistic probability strictly between 0 and 1 in double precision.
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an ``intercept`` and one slope per feature column."""

    intercept: float = 0.0
    slopes: dict[str, float] = field(default_factory=dict)
    residual_std: float = 0.0

    def predict(self) -> Column:
        """Return the predicted value for each row."""
        terms = (F.col(name) * slope for name, slope in self.slopes.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Return the predicted probability, treating the linear prediction as log-odds."""
        return 1 / (1 + F.exp(-clamp(self.predict(), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def fit_least_squares(
    df: DataFrame,
    features: Sequence[str],
    target: Column,
    weight: Column | float = 1.0,
    ridge: float = 0.0,
) -> LinearModel:
    """Fit weighted least squares with an intercept. ``ridge`` is the L2 penalty on the slopes."""
    terms = [F.lit(1.0), *map(F.col, features), target]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = (
        df.select(
            F.lit(weight).alias("w"), *(t.alias(f"x{i}") for i, t in enumerate(terms))
        )
        .selectExpr(*(f"sum(w * x{i} * x{j})" for i, j in pairs))
        .first()
    )
    if not sums[0]:
        return LinearModel()

    moments = np.empty((len(terms), len(terms)))
    for (i, j), total in zip(pairs, sums, strict=True):
        moments[i, j] = moments[j, i] = total / sums[0]
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]

    eigenvalues, eigenvectors = np.linalg.eigh(
        cov_xx + np.eye(len(features)) * ridge / sums[0]
    )
    is_nonzero = eigenvalues > _NOISE_TOLERANCE * moments.diagonal()[:-1].max()
    slopes = eigenvectors[:, is_nonzero] @ (
        cov_xy @ eigenvectors[:, is_nonzero] / eigenvalues[is_nonzero]
    )
    residual_variance = (
        covariance[-1, -1] - 2 * slopes @ cov_xy + slopes @ cov_xx @ slopes
    )
    return LinearModel(
        intercept=float(means[-1] - slopes @ means[:-1]),
        slopes=dict(zip(features, slopes.tolist(), strict=True)),
        residual_std=float(np.sqrt(max(residual_variance, 0.0))),
    )


def fit_huber_regression(
    df: DataFrame, features: Sequence[str], target: Column, num_iterations: int = 2
) -> LinearModel:
    """Fit least squares, then refit with Huber weights to reduce the influence of outliers."""
    model = fit_least_squares(df, features, target)
    for _ in range(num_iterations):
        if model.residual_std == 0:
            break
        scaled_residual = F.abs(target - model.predict()) / model.residual_std
        model = fit_least_squares(
            df, features, target, weight=1 / F.greatest(scaled_residual, F.lit(1.0))
        )
    return model


def fit_logistic_regression(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    initial_model: LinearModel,
    num_iterations: int = 3,
) -> LinearModel:
    """Fit a 0/1 label by Newton's method, with a small L2 penalty to handle separable data."""
    model = initial_model
    for _ in range(num_iterations):
        scored_df = df.withColumn("_chance", model.probability())
        variance = F.col("_chance") * (1 - F.col("_chance"))
        working_response = model.predict() + (label - F.col("_chance")) / variance
        model = fit_least_squares(
            scored_df, features, working_response, weight=variance, ridge=1.0
        )
    return model
