"""Logistic regression with standard errors, for a few features and any number of rows."""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

MAX_ITERATIONS = 200
TOLERANCE = 1e-9


class LogisticFit(NamedTuple):
    """The fitted coefficients and their covariance, the objective's inverse negative Hessian."""

    coefficients: np.ndarray
    covariance: np.ndarray


def fit_logistic(
    grouped_counts: DataFrame, features: list[str], penalty: float = 1.0
) -> LogisticFit:
    """Maximise the log-likelihood minus ``penalty`` times half the sum of squared coefficients.

    ``grouped_counts`` is a materialized table with the ``features``, the number ``n`` of
    observations with those values, and the number ``n_true`` with a positive outcome. The L2 penalty
    keeps the solution finite even with no rows, constant features or perfect separation.

    Each Newton step is one scan, which returns a single row of sums. A step that does not improve
    the objective is halved.
    """
    upper_indices = np.triu_indices(len(features))
    feature_pairs = combinations_with_replacement(features, 2)
    aggregations = [
        F.sum("log_likelihood"),
        *(F.sum(col("residual") * col(feature)) for feature in features),
        *(F.sum(col("variance") * col(a) * col(b)) for a, b in feature_pairs),
    ]

    def evaluate(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        # Pass the coefficients as row data, not literals, so the generated code stays the same.
        beta_column = explode(lit([beta.tolist()]))
        z = sum(
            col("coefficients")[n] * col(feature) for n, feature in enumerate(features)
        )
        scored = grouped_counts.withColumn("coefficients", beta_column).withColumn(
            "z", z
        )
        softplus = expr("greatest(z, 0) + log1p(exp(-abs(z)))")
        scored = scored.withColumn("softplus", softplus).selectExpr(
            *features,
            "n_true * z - n * softplus AS log_likelihood",
            "n_true - n * exp(z - softplus) AS residual",
            "n * exp(z - 2 * softplus) AS variance",
        )
        totals = np.array([total or 0.0 for total in scored.agg(*aggregations).first()])
        neg_hessian = np.zeros((len(features), len(features)))
        neg_hessian[upper_indices] = neg_hessian.T[upper_indices] = totals[
            1 + len(features) :
        ]
        return (
            totals[0] - penalty * beta @ beta / 2,
            totals[1 : 1 + len(features)] - penalty * beta,
            np.linalg.inv(neg_hessian + penalty * np.eye(len(features))),
        )

    coefficients = np.zeros(len(features))
    step = 0.0
    best_objective = -np.inf
    for _ in range(MAX_ITERATIONS):
        objective, gradient, covariance = evaluate(coefficients + step)
        if objective < best_objective - TOLERANCE * abs(best_objective):
            step /= 2
            continue
        coefficients = coefficients + step
        step = covariance @ gradient
        best_objective = objective
        if np.abs(step).max() < TOLERANCE:
            return LogisticFit(coefficients + step, covariance)
    raise ArithmeticError(f"the regression did not converge in {MAX_ITERATIONS} passes")
