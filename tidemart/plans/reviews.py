"""How delay, freight and price bear on review scores, each with the others held equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import sql

TERMS = ("delay_days", "freight_value", "price")
RESULT = "term string, coefficient double, std_error double, total_orders bigint"


def order_observations(fct: DataFrame) -> DataFrame:
    """One row per order with score, delay, freight and price, if all of them are known."""
    orders = fct.groupBy("order_id").agg(
        sql("any_value(review_score)", "review_score"),
        sql("any_value(delivery_days - estimated_delivery_days)", "delay_days"),
        sql("CASE WHEN count(freight_value) = count(1) THEN sum(freight_value) END", "freight_value"),
        sql("CASE WHEN count(price) = count(1) THEN sum(price) END", "price"),
    )
    return orders.dropna(subset=["review_score", *TERMS])


def review_drivers(observations: DataFrame) -> DataFrame:
    """Ordinary least squares of ``review_score`` on ``TERMS``: ``term, coefficient, std_error, total_orders``.

    The executors reduce all orders to means and covariances, from which the four
    coefficients follow. They are NULL if the orders don't determine them, for
    instance when all prices are equal.
    """
    columns = ("review_score", *TERMS)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = observations.agg(
        F.count("*"), *[F.avg(c) for c in columns], *[F.covar_pop(a, b) for a, b in pairs]
    ).first()
    n, names = sums[0], ("intercept", *TERMS)
    fitted = [(None, None)] * len(names)
    if n:
        mean, covariance = np.array(sums[1:5]), np.zeros((4, 4))
        for (a, b), value in zip(pairs, sums[5:]):
            i, j = columns.index(a), columns.index(b)
            covariance[i, j] = covariance[j, i] = value
        fitted = _solve(n, mean, covariance) or fitted
    rows = [(name, coefficient, error, n) for name, (coefficient, error) in zip(names, fitted)]
    return observations.sparkSession.createDataFrame(rows, RESULT)


def _solve(n: int, mean: np.ndarray, covariance: np.ndarray) -> list[tuple[float, float | None]] | None:
    """Coefficient and standard error of the constant and each term, from moments of score and terms."""
    spread = np.sqrt(np.diag(covariance)[1:])
    if n < 4 or not (spread > 1e-9 * np.maximum(1, np.abs(mean[1:]))).all():
        return None
    correlation = covariance[1:, 1:] / np.outer(spread, spread)
    if np.linalg.matrix_rank(correlation, tol=1e-9) < len(spread):
        return None
    inverse = np.linalg.inv(correlation) / np.outer(spread, spread)
    slopes = inverse @ covariance[1:, 0]
    errors = [None] * 4
    if n > 4:
        residual = max(0.0, covariance[0, 0] - slopes @ covariance[1:, 0]) * n / (n - 4)
        variances = np.append((1 + mean[1:] @ inverse @ mean[1:]) / n, np.diag(inverse) / n) * residual
        errors = np.sqrt(variances).tolist()
    return list(zip([float(mean[0] - slopes @ mean[1:]), *slopes.tolist()], errors))
