"""Tail probabilities and quantiles of the t, F and chi-square laws.

Spark SQL has no statistical distributions, but the Apache Commons Math
library that ships with Spark does.  ``reflect`` calls its static
regularised incomplete beta and log-gamma functions on the JVM, so the
inference columns stay in the JVM.  These expressions are evaluated on model
rows (one per series and term), never on observation rows.

Each function returns Spark SQL text over the SQL expressions it is given,
so that a whole inference projection is parsed once (``F.expr``) instead of
being assembled from thousands of small Column calls.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def regularized_beta_sql(x: str, a: str, b: str) -> str:
    """I(x; a, b); NULL when any argument is NULL or out of range."""
    return (f"(CASE WHEN ({x}) IS NOT NULL AND ({a}) > 0 AND ({b}) > 0 "
            f"AND ({x}) >= 0 AND ({x}) <= 1 THEN CAST(reflect('{_BETA}', 'regularizedBeta', "
            f"CAST({x} AS DOUBLE), CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS DOUBLE) END)")


def log_gamma_sql(x: str) -> str:
    return (f"(CASE WHEN ({x}) > 0 THEN CAST(reflect('{_GAMMA}', 'logGamma', "
            f"CAST({x} AS DOUBLE)) AS DOUBLE) END)")


def t_two_sided_p_sql(t: str, dof: str) -> str:
    """Two-sided p-value of a t statistic with ``dof`` degrees of freedom."""
    v = f"CAST({dof} AS DOUBLE)"
    x = f"{v} / ({v} + ({t}) * ({t}))"
    return f"(CASE WHEN ({t}) IS NOT NULL AND {v} > 0 THEN {regularized_beta_sql(x, f'{v} / 2', '0.5D')} END)"


def f_upper_tail_sql(f: str, d1: str, d2: str) -> str:
    """P(F > f) for an F law with (d1, d2) degrees of freedom."""
    a, b = f"CAST({d1} AS DOUBLE)", f"CAST({d2} AS DOUBLE)"
    x = f"{b} / ({b} + {a} * ({f}))"
    return (f"(CASE WHEN ({f}) >= 0 AND {a} > 0 AND {b} > 0 "
            f"THEN {regularized_beta_sql(x, f'{b} / 2', f'{a} / 2')} END)")


def chi2_2df_upper_tail_sql(x: str) -> str:
    """P(X > x) for a chi-square law with 2 degrees of freedom."""
    return f"exp(-({x}) / 2)"


def t_quantile_sql(dof: str, prob: float = 0.975, iterations: int = 8) -> str:
    """The ``prob`` quantile of Student's t with ``dof`` degrees of freedom.

    Newton's method on the upper tail inside one higher-order ``aggregate``,
    so the expression does not grow with the number of steps.  It starts
    from the Cornish-Fisher expansion around the normal quantile, which lies
    at or below the root for every ``dof >= 1``; the tail is convex there,
    so the steps rise monotonically to the root.
    """
    z = _normal_quantile(prob)
    alpha = 1.0 - prob
    v = f"CAST({dof} AS DOUBLE)"
    start = (f"({z!r}D + {z ** 3 + z!r}D / (4 * {v}) "
             f"+ {5 * z ** 5 + 16 * z ** 3 + 3 * z!r}D / (96 * {v} * {v}) "
             f"+ {3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z!r}D / (384 * {v} * {v} * {v}))")
    tail = f"0.5D * {regularized_beta_sql(f'{v} / ({v} + t * t)', f'{v} / 2', '0.5D')}"
    dens = (f"exp({log_gamma_sql(f'({v} + 1) / 2')} - {log_gamma_sql(f'{v} / 2')} "
            f"- 0.5D * ln({v} * {math.pi!r}D) - ({v} + 1) / 2 * ln(1 + t * t / {v}))")
    newton = (f"aggregate(sequence(1, {iterations}), {start}, "
              f"(t, i) -> t + ({tail} - {alpha!r}D) / {dens})")
    return f"(CASE WHEN {v} >= 1 THEN {newton} END)"


def with_t_quantile(df: DataFrame, dof: str, out: str, prob: float = 0.975,
                    iterations: int = 8) -> DataFrame:
    """Add the ``prob`` quantile of Student's t with ``dof`` degrees of freedom."""
    return df.withColumn(out, F.expr(t_quantile_sql(f"`{dof}`", prob, iterations)))


def _normal_quantile(p: float) -> float:
    """Standard normal quantile by bisection on ``erfc`` (driver constant)."""
    lo, hi = -10.0, 10.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if 0.5 * math.erfc(-mid / math.sqrt(2)) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2
