"""Distribution functions and two-sample tests as Spark column expressions.

Spark SQL has no error function or incomplete beta, so the tail
probabilities call the special functions of Apache Commons Math, which ships
with Spark, through ``try_reflect``.  They are meant for aggregated rows (one
per metric and segment), never for raw data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL = "org.apache.commons.math3.special"

# Two-sided 95% normal critical value, the 0.975 quantile of N(0, 1).
Z_975 = 1.959963984540054


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(
        F.lit(f"{_SPECIAL}.{cls}"), F.lit(method), *[a.cast("double") for a in args]
    ).cast("double")


def erfc(x: Column) -> Column:
    """Complementary error function; null for null input."""
    return _reflect("Erf", "erfc", x)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularized incomplete beta function I_x(a, b)."""
    return _reflect("Beta", "regularizedBeta", x, a, b)


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Upper regularized gamma function Q(a, x)."""
    return _reflect("Gamma", "regularizedGammaQ", a, x)


def log_gamma(x: Column) -> Column:
    return _reflect("Gamma", "logGamma", x)


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for standard normal Z."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    return regularized_beta(df / (df + t * t), df / F.lit(2.0), F.lit(0.5))


def chi2_1df_upper(x: Column) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return regularized_gamma_q(F.lit(0.5), x / F.lit(2.0))


def t_quantile_975(df: Column) -> Column:
    """0.975 quantile of Student's t with ``df`` degrees of freedom.

    Starts from the four-term Cornish-Fisher expansion about the normal
    quantile (Abramowitz and Stegun 26.7.5) and applies one Newton step on the
    exact distribution function, which leaves an error far below 1e-10 for
    df >= 29 (the smallest arm the tests accept gives df = 29).
    """
    z = Z_975
    g1 = (z**3 + z) / 4.0
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96.0
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384.0
    g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160.0
    v = df.cast("double")
    t0 = F.lit(z) + g1 / v + g2 / (v * v) + g3 / (v * v * v) + g4 / (v * v * v * v)
    upper_tail = regularized_beta(v / (v + t0 * t0), v / 2.0, F.lit(0.5)) / 2.0
    log_density = (
        log_gamma((v + 1.0) / 2.0)
        - log_gamma(v / 2.0)
        - F.log(v * F.lit(math.pi)) / 2.0
        - (v + 1.0) / 2.0 * F.log(F.lit(1.0) + t0 * t0 / v)
    )
    # F(t0) - 0.975 = (1 - upper_tail) - 0.975
    return t0 - (F.lit(0.025) - upper_tail) / F.exp(log_density)
