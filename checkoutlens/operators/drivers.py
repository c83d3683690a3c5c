"""What drives purchases: a logistic regression on visit attributes.

Visits with the same attributes are one weighted observation, so Spark reduces
the sessions to one row per combination of attribute values.  The model is fitted
on those rows; the matrix of second derivatives, which any exact fit needs, has
one row and column per value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkoutlens.functions.columns import digits
from checkoutlens.functions.stats import Z_975
from checkoutlens.operators.cleaning import TEST_ARMS

FACTORS = ("variant", "channel", "is_new_user", "city_tier")
UNKNOWN = "unknown"
MAX_STEPS = 100


def fit_logistic(x: np.ndarray, n: np.ndarray, successes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and their standard errors for ``n`` trials with ``successes`` per row of
    ``x``, whose first column is the intercept.

    Half the sum of the squared coefficients, without the intercept, is added to the
    negative log-likelihood, so a value whose visits all buy has a finite effect."""
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    beta[0] = np.log(successes.sum() / (n.sum() - successes.sum()))

    def loss(b):
        return (n * np.logaddexp(0, x @ b) - successes * (x @ b)).sum() + b @ penalty @ b / 2

    def curvature(p):
        return (x.T * (n * p * (1 - p))) @ x + penalty

    for _ in range(MAX_STEPS):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve(curvature(p), x.T @ (successes - n * p) - penalty @ beta)
        # Far from the minimum a whole step can overshoot.
        while np.abs(step).max() > 1e-6 and loss(beta + step) > loss(beta):
            step /= 2
        beta = beta + step
        if np.abs(step).max() < 1e-8:
            p = 1 / (1 + np.exp(-x @ beta))
            return beta, np.sqrt(np.diag(np.linalg.inv(curvature(p))))
    raise ArithmeticError("the regression did not converge")


def conversion_drivers(master: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Per value of each factor but its first: the odds of a purchase against that first
    value with the other factors held equal, and their 95 % interval.

    Covers the visits of both test arms.  A missing attribute is the value
    ``unknown``.  Without both outcomes among the visits there is no row."""
    values = [F.coalesce(digits(f), F.lit(UNKNOWN)).alias(f) for f in factors]
    cells = master.where(F.col("variant").isin(*TEST_ARMS)).groupBy(*values).agg(F.count("*").alias("n"), F.sum("has_purchase").alias("bought")).collect()
    n, bought = (np.array([r[c] for r in cells], float) for c in ("n", "bought"))
    rows = []
    if 0 < bought.sum() < n.sum():
        terms = [(f, v) for f in factors for v in sorted({r[f] for r in cells})[1:]]
        x = np.array([[1.0, *(float(r[f] == v) for f, v in terms)] for r in cells])
        beta, error = fit_logistic(x, n, bought)
        low, high = np.exp(beta - Z_975 * error), np.exp(beta + Z_975 * error)
        rows = [(f, v, int(n @ x[:, i]), *(float(c[i]) for c in (np.exp(beta), low, high))) for i, (f, v) in enumerate(terms, 1)]
    return master.sparkSession.createDataFrame(rows, "factor string, value string, sessions bigint, odds_ratio double, odds_low double, odds_high double")
