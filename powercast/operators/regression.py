"""Grouped ordinary least squares as Spark aggregates and projections.

One ``groupBy(keys)`` reduces every series to its count, means and the upper
triangle of the population covariance matrix of (regressors, target).  The
state per series is O(p^2) however many rows it has, the reduction is
combined map-side, and no observation ever leaves the executors.  The normal
equations are then solved with the sweep operator (Goodnight, 1979) on the
one-row-per-series moments table, inside one higher-order ``aggregate``.

Sweeping pivot ``k`` of a symmetric matrix ``A`` with ``D = A[k,k]``::

    A[k,k] <- -1/D;  A[i,k] <- A[i,k]/D;  A[i,j] <- A[i,j] - A[i,k] A[k,j] / D

After sweeping every regressor of ``[[C, c], [c', s_yy]]`` the regressor block
holds ``-inv(C)``, the target column holds the slopes ``inv(C) c`` and the
corner holds ``SSR / n``.  Centred moments avoid the cancellation of raw sums
of products.

The model table has one row per series: ``keys``, ``n_obs``, ``n_dropped``,
``status`` ('ok', 'insufficient', 'singular'), ``df_resid``, ``ssr``, ``tss``,
``coef__<term>``, ``se__<term>`` for the terms ``const`` and each regressor,
``xtx`` (the uncentred ``X'X / n`` with the ones column, row-major), ``centre``
(the regressors' means) and ``spread`` (the inverse of their covariances,
row-major), from which the uncertainty of a prediction follows.

Projections are written as Spark SQL text and parsed once per column: the
same plan as the equivalent Column calls, built without thousands of round
trips between Python and the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from powercast.functions.distributions import (
    chi2_2df_upper_tail_sql, f_upper_tail_sql, t_quantile_sql, t_two_sided_p_sql)

CONST = "const"
TERM_STATS = ("estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high")


def terms_of(regressors: Sequence[str]) -> list[str]:
    return [CONST, *regressors]


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _sel(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    return df.select(*[F.expr(e) for e in exprs])


def complete_rows_sql(target: str, regressors: Sequence[str]) -> str:
    return "(" + " AND ".join(f"{q(c)} IS NOT NULL AND NOT isnan({q(c)})"
                              for c in [target, *regressors]) + ")"


def complete_rows(target: str, regressors: Sequence[str]) -> Column:
    """True where the target and every regressor are present and not NaN."""
    return F.expr(complete_rows_sql(target, regressors))


def fit_ols(design: DataFrame, target: str, regressors: Sequence[str],
            keys: Sequence[str] = (), tol: float = 1e-10) -> DataFrame:
    """Fit ``target ~ 1 + regressors`` separately for every key; see module doc.

    Rows with a missing target or regressor are left out of the fit and
    counted in ``n_dropped``.  A series with ``n_obs - p - 1 < 1`` is
    'insufficient'; one whose design is singular (a pivot at most ``tol``
    times that regressor's own variance) is 'singular'.  Both get NULL
    coefficients, so one bad series never fails a panel.
    """
    keys, regs = list(keys), list(regressors)
    p = len(regs)
    size = p + 1                            # regressors, then the target
    ok = complete_rows_sql(target, regs)
    xs = [f"(CASE WHEN {ok} THEN CAST({q(c)} AS DOUBLE) END)" for c in [*regs, target]]

    aggs = ["count(1) AS _n_rows", f"count(CASE WHEN {ok} THEN 1 END) AS _n"]
    aggs += [f"avg({xs[j]}) AS _m_{j}" for j in range(size)]
    aggs += [f"covar_pop({xs[i]}, {xs[j]}) AS _c_{i}_{j}"
             for i in range(size) for j in range(i, size)]
    grouped = design.groupBy(*keys) if keys else design.groupBy()
    mom = grouped.agg(*[F.expr(a) for a in aggs])

    def c(i: int, j: int) -> str:
        return f"_c_{min(i, j)}_{max(i, j)}"

    # The covariance matrix as a row-major array, swept once per regressor
    # inside one higher-order aggregate: the plan stays one projection.
    cov = "array(" + ", ".join(c(i, j) for i in range(size) for j in range(size)) + ")"
    diag = "array(" + ", ".join(c(k, k) for k in range(size)) + ")"
    i, j = f"CAST(floor(idx / {size}) AS INT)", f"CAST(idx % {size} AS INT)"
    piv = f"acc.a[k * {size} + k]"
    cell = (f"CASE WHEN {i} = k AND {j} = k THEN try_divide(-1.0D, {piv}) "
            f"WHEN {i} = k THEN try_divide(acc.a[k * {size} + {j}], {piv}) "
            f"WHEN {j} = k THEN try_divide(acc.a[{i} * {size} + k], {piv}) "
            f"ELSE acc.a[idx] - try_divide(acc.a[{i} * {size} + k] * "
            f"acc.a[k * {size} + {j}], {piv}) END")
    bad = f"({piv} IS NULL OR {piv} <= 0 OR {piv} <= {tol!r}D * acc.d[k])"
    step = (f"named_struct('a', transform(sequence(0, {size * size - 1}), idx -> {cell}), "
            f"'d', acc.d, 's', acc.s OR {bad})")
    start = f"named_struct('a', {cov}, 'd', {diag}, 's', false)"
    swept = (f"aggregate(sequence(0, {p - 1}), {start}, (acc, k) -> {step})" if p else start)
    base = [*[q(k) for k in keys], "_n_rows", "_n", *[f"_m_{j}" for j in range(size)],
            f"{cov} AS _c", f"{swept} AS _s"]
    mom = _sel(mom, base)

    def sw(i: int, j: int) -> str:
        return f"_s.a[{i * size + j}]"

    n = "CAST(_n AS DOUBLE)"
    v = f"(_n - {size})"
    status = (f"(CASE WHEN {v} < 1 THEN 'insufficient' WHEN _s.s THEN 'singular' "
              f"ELSE 'ok' END)")
    keep = f"{status} = 'ok'"
    slopes = [sw(j, p) for j in range(p)]
    ssr = f"({n} * greatest({sw(p, p)}, 0.0D))"
    tss = f"({n} * _c[{p * size + p}])"
    b0 = f"(_m_{p}" + "".join(f" - _m_{j} * {slopes[j]}" for j in range(p)) + ")"
    quad = "(0.0D" + "".join(f" - _m_{i} * _m_{j} * {sw(i, j)}"
                             for i in range(p) for j in range(p)) + ")"
    s2 = f"try_divide({ssr}, CAST({v} AS DOUBLE))"
    ses = [f"sqrt({s2} * (1.0D + {quad}) / {n})"] + [f"sqrt(-{s2} * {sw(j, j)} / {n})"
                                                     for j in range(p)]
    coefs = [b0] + slopes

    def xtx(i: int, j: int) -> str:
        # Uncentred X'X / n with the ones column: [[1, m'], [m, C + m m']].
        if i == 0 and j == 0:
            return "1.0D"
        if i == 0 or j == 0:
            return f"_m_{max(i, j) - 1}"
        a, b = i - 1, j - 1
        return f"_c[{a * size + b}] + _m_{a} * _m_{b}"

    terms = terms_of(regs)
    # one model over all rows may have more of them than an INT holds
    count = "INT" if keys else "BIGINT"
    out = [*[q(k) for k in keys],
           f"CAST(_n AS {count}) AS n_obs",
           f"CAST(_n_rows - _n AS {count}) AS n_dropped",
           f"{status} AS status",
           f"CAST({v} AS {count}) AS df_resid",
           f"CASE WHEN {keep} THEN {ssr} END AS ssr",
           f"CASE WHEN {keep} THEN {tss} END AS tss",
           f"_m_{p} AS mean_y",
           *[f"CASE WHEN {keep} THEN {e} END AS {q('coef__' + t)}" for e, t in zip(coefs, terms)],
           *[f"CASE WHEN {keep} THEN {e} END AS {q('se__' + t)}" for e, t in zip(ses, terms)],
           "array(" + ", ".join(xtx(i, j) for i in range(size) for j in range(size)) + ") AS xtx",
           "CAST(array(" + ", ".join(f"_m_{j}" for j in range(p)) + ") AS ARRAY<DOUBLE>) AS centre",
           f"CASE WHEN {keep} THEN CAST(array("
           + ", ".join(f"-{sw(i, j)}" for i in range(p) for j in range(p))
           + ") AS ARRAY<DOUBLE>) END AS spread"]
    return _sel(mom, out)


def model_terms(model: DataFrame, regressors: Sequence[str], keys: Sequence[str] = (),
                prob: float = 0.975) -> DataFrame:
    """One row per series and term: estimate, std_error, t_value, p_value and
    the two-sided ``prob`` interval, with the series' n_obs, n_dropped, status.

    Statistics are NULL unless the series' status is 'ok'.
    """
    keys, terms = list(keys), terms_of(regressors)
    kq = [q(k) for k in keys]
    rows = "array(" + ", ".join(
        f"named_struct('term', '{t}', 'estimate', {q('coef__' + t)}, "
        f"'std_error', {q('se__' + t)})" for t in terms) + ")"
    m = _sel(model, [*kq, "n_obs", "n_dropped", "status", "df_resid",
                     f"{t_quantile_sql('df_resid', prob)} AS _tq", f"inline({rows})"])
    return _sel(m, [*kq, *inference_sql("status = 'ok'"), "n_obs", "n_dropped", "status"])


def inference_sql(ok: str) -> list[str]:
    """``term`` with its statistics, from its estimate, std_error, ``df_resid`` and t quantile ``_tq``."""
    tv = "try_divide(estimate, std_error)"
    return ["term", "estimate", "std_error", f"CASE WHEN {ok} THEN {tv} END AS t_value",
            f"CASE WHEN {ok} THEN {t_two_sided_p_sql(tv, 'df_resid')} END AS p_value",
            f"CASE WHEN {ok} THEN estimate - _tq * std_error END AS ci_low",
            f"CASE WHEN {ok} THEN estimate + _tq * std_error END AS ci_high"]


def linear_predictor_sql(regressors: Sequence[str]) -> str:
    """``coef__const + sum(coef__x * x)`` over the columns of a scored row."""
    return "(" + q(f"coef__{CONST}") + "".join(
        f" + {q('coef__' + r)} * {q(r)}" for r in regressors) + ")"


def predict(rows: DataFrame, model: DataFrame, regressors: Sequence[str], out: str,
            keys: Sequence[str] = (), require_status: bool = True) -> DataFrame:
    """Score ``rows`` with the model of their series, matching terms by name.

    The model table is joined on ``keys`` (a left join, so every row is kept)
    and the planner picks the join method from its measured size, since it
    grows with the number of series.  With no keys the model is one row.
    ``out`` is NULL where a regressor is NULL or the series is not 'ok'.
    """
    keys = list(keys)
    coef_cols = [f"coef__{t}" for t in terms_of(regressors)]
    m = model.select(*keys, F.col("status").alias("_model_status"), *coef_cols)
    if keys:
        joined = rows.join(m, on=keys, how="left")
    else:
        # A model without keys is the result of one global aggregate, so it
        # is exactly one row: broadcast it and attach it by a constant key.
        one = F.lit(1).alias("_one")
        joined = rows.select("*", one).join(
            F.broadcast(m.select("*", one)), on="_one", how="left").drop("_one")
    pred = linear_predictor_sql(regressors)
    if require_status:
        pred = f"CASE WHEN _model_status = 'ok' THEN {pred} END"
    return joined.withColumn(out, F.expr(pred)).drop("_model_status", *coef_cols)


def predict_interval(rows: DataFrame, model: DataFrame, regressors: Sequence[str], predicted: str,
                     keys: Sequence[str], prob: float = 0.975) -> DataFrame:
    """``rows`` with ``half``, half the width of each prediction's two-sided interval.

    The variance of a new observation at ``x`` is ``s2 (1 + x' inv(X'X) x)``; with
    centred regressors the quadratic form is ``(1 + (x - m)' inv(C) (x - m)) / n``.
    NULL where ``predicted`` is.
    """
    keys, p = list(keys), len(regressors)
    m = _sel(model, [*[q(k) for k in keys], "n_obs AS _n", "ssr / df_resid AS _s2", "centre AS _centre",
                     "spread AS _spread", f"{t_quantile_sql('df_resid', prob)} AS _tq"])
    away = [f"({q(r)} - _centre[{i}])" for i, r in enumerate(regressors)]
    form = " + ".join(f"{away[i]} * {away[j]} * _spread[{i * p + j}]" for i in range(p) for j in range(p))
    half = f"CASE WHEN {q(predicted)} IS NOT NULL THEN _tq * sqrt(_s2 * (1 + (1 + {form}) / _n)) END"
    return rows.join(m, on=keys, how="left").withColumn("half", F.expr(half)).drop(
        "_n", "_s2", "_centre", "_spread", "_tq")


def fit_statistics(model: DataFrame, n_regressors: int, keys: Sequence[str] = ()) -> DataFrame:
    """Per series: n_obs, df_model, df_resid, r2, adj_r2, F and its p-value,
    log-likelihood, AIC and BIC.  NULL where undefined (e.g. TSS = 0)."""
    p = n_regressors
    kq = [q(k) for k in keys]
    n, v = "CAST(n_obs AS DOUBLE)", "CAST(df_resid AS DOUBLE)"
    m = _sel(model, [*kq, "n_obs", "df_resid", "ssr", "status",
                     "CASE WHEN tss > 0 THEN 1.0D - ssr / tss END AS r2"])
    fval = f"try_divide(r2 / {p}, (1.0D - r2) / {v})"
    ll = f"CASE WHEN ssr > 0 THEN -{n} / 2 * (ln({2 * math.pi!r}D * ssr / {n}) + 1) END"
    m = _sel(m, ["*", f"1.0D - (1.0D - r2) * ({n} - 1) / {v} AS adj_r2",
                 f"{fval} AS f_value", f"{ll} AS log_lik"])
    return _sel(m, [*kq, "n_obs", f"{p} AS df_model", "df_resid", "r2", "adj_r2", "f_value",
                    f"{f_upper_tail_sql('f_value', str(p), 'df_resid')} AS f_p_value",
                    "log_lik", f"{2.0 * (p + 1)!r}D - 2 * log_lik AS aic",
                    f"{p + 1.0!r}D * ln({n}) - 2 * log_lik AS bic", "status"])


def residual_diagnostics(resid: DataFrame, keys: Sequence[str], order: str,
                         residual: str = "residual") -> DataFrame:
    """Per series: n, population skew and kurtosis (normal = 3), Jarque-Bera,
    D'Agostino-Pearson omnibus (NULL if n < 8) with p-values, and the
    Durbin-Watson ratio over rows in ``order``.

    The lag runs in a window partitioned by the series keys, so each series'
    residuals are ordered within their own task.
    """
    keys = list(keys)
    kq = [q(k) for k in keys]
    w = Window.partitionBy(*keys).orderBy(order)
    e = F.col(residual)
    d = resid.select(*keys, e.alias("_e"), (e - F.lag(e).over(w)).alias("_de"))
    # Spark's skewness and kurtosis are population moment ratios computed
    # with numerically stable central-moment updates; kurtosis is excess.
    s = d.groupBy(*keys).agg(*[F.expr(x) for x in [
        "count(_e) AS n_obs", "sum(_e * _e) AS _see", "sum(_de * _de) AS _sdd",
        "var_pop(_e) AS _m2", "skewness(_e) AS _skew", "kurtosis(_e) AS _exkurt"]])
    s = _sel(s, [*kq, "n_obs", "_see", "_sdd", "CASE WHEN _m2 > 0 THEN _skew END AS skew",
                 "CASE WHEN _m2 > 0 THEN _exkurt + 3 END AS kurtosis"])
    n = "CAST(n_obs AS DOUBLE)"
    s = _sel(s, ["*", f"{n} / 6 * (skew * skew + (kurtosis - 3) * (kurtosis - 3) / 4) AS jb",
                 f"{_omnibus_sql('skew', 'kurtosis', n)} AS omnibus"])
    return _sel(s, [
        *kq, "CAST(n_obs AS INT) AS n_obs", "skew", "kurtosis", "jb",
        f"{chi2_2df_upper_tail_sql('jb')} AS jb_p_value", "omnibus",
        f"{chi2_2df_upper_tail_sql('omnibus')} AS omnibus_p_value",
        "CASE WHEN _see > 0 THEN _sdd / _see END AS dw"])


def _omnibus_sql(skew: str, kurt: str, n: str) -> str:
    """K2 = Z1^2 + Z2^2 of D'Agostino and Pearson (1973); NULL if n < 8."""
    y = f"({skew} * sqrt(({n} + 1) * ({n} + 3) / (6 * ({n} - 2))))"
    beta2 = (f"(3 * ({n} * {n} + 27 * {n} - 70) * ({n} + 1) * ({n} + 3) / "
             f"(({n} - 2) * ({n} + 5) * ({n} + 7) * ({n} + 9)))")
    w2 = f"(sqrt(2 * ({beta2} - 1)) - 1)"
    delta = f"(1 / sqrt(ln(sqrt({w2}))))"
    alpha = f"sqrt(2 / ({w2} - 1))"
    ya = f"({y} / {alpha})"
    z1 = f"({delta} * ln({ya} + sqrt({ya} * {ya} + 1)))"
    e = f"(3 * ({n} - 1) / ({n} + 1))"
    var = f"(24 * {n} * ({n} - 2) * ({n} - 3) / (({n} + 1) * ({n} + 1) * ({n} + 3) * ({n} + 5)))"
    x = f"(({kurt} - {e}) / sqrt({var}))"
    sb1 = (f"(6 * ({n} * {n} - 5 * {n} + 2) / (({n} + 7) * ({n} + 9)) * "
           f"sqrt(6 * ({n} + 3) * ({n} + 5) / ({n} * ({n} - 2) * ({n} - 3))))")
    a = f"(6 + 8 / {sb1} * (2 / {sb1} + sqrt(1 + 4 / ({sb1} * {sb1}))))"
    denom = f"(1 + {x} * sqrt(2 / ({a} - 4)))"
    inner = f"((1 - 2 / {a}) / {denom})"
    cbrt = f"(CASE WHEN {denom} <> 0 THEN signum({inner}) * pow(abs({inner}), 1.0D / 3) END)"
    z2 = f"((1 - 2 / (9 * {a}) - {cbrt}) / sqrt(2 / (9 * {a})))"
    return (f"(CASE WHEN {n} >= 8 AND {skew} IS NOT NULL AND {kurt} IS NOT NULL "
            f"THEN {z1} * {z1} + {z2} * {z2} END)")


@F.pandas_udf(T.DoubleType())
def _gram_condition(xtx: pd.Series) -> pd.Series:
    """sqrt(largest / smallest eigenvalue) of each row-major square matrix.

    Matrices of one Arrow batch are stacked and solved in one batched
    ``eigvalsh`` call.  NULL when a matrix has a missing entry or its
    smallest eigenvalue is not positive (numerically: at most k * eps times
    the largest).
    """
    out = np.full(len(xtx), np.nan)
    arrs = [None if a is None else np.asarray(a, dtype=float) for a in xtx]
    sizes = {a.size for a in arrs if a is not None and a.size and not np.isnan(a).any()}
    for size in sizes:
        idx = [n for n, a in enumerate(arrs)
               if a is not None and a.size == size and not np.isnan(a).any()]
        k = int(round(np.sqrt(size)))
        ev = np.linalg.eigvalsh(np.stack([arrs[n] for n in idx]).reshape(-1, k, k))
        lo, hi = ev[:, 0], ev[:, -1]
        good = (hi > 0) & (lo > k * np.finfo(float).eps * hi)
        out[np.asarray(idx)[good]] = np.sqrt(hi[good] / lo[good])
    return pd.Series(out).where(~np.isnan(out), None)


def condition_numbers(model: DataFrame, regressors: Sequence[str], keys: Sequence[str] = (),
                      threshold: float = 1000.0) -> DataFrame:
    """Condition number of each series' uncentred design ``X'X`` (ones column
    included) and a collinearity flag (cond above ``threshold``, or cond
    undefined because the matrix is not positive definite).

    Only the k x k moment matrix of each model row reaches Python, in Arrow
    batches solved by one batched eigenvalue call; observations never do.
    """
    kq = [q(x) for x in keys]
    m = model.filter(F.col("n_obs") > 0).select(*keys, _gram_condition("xtx").alias("cond"))
    return _sel(m, [*kq, "cond", f"(cond IS NULL OR cond > {threshold!r}D) AS collinear"])
