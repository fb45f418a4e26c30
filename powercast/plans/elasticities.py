"""Estimates over many areas, and what the forecasts owe to each driver.

The pooled estimates need no second pass over the rows: one aggregate reduces
them to counts, means and covariances, and a table of at most one row per area
or year is left to solve.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercast.functions.distributions import t_quantile_sql
from powercast.operators.regression import complete_rows, inference_sql, predict_interval
from powercast.plans.outlook import ACTIVITY, DEMAND, PRICE, SCEN_KEYS, Chain

#: A pivot this small against its own variance makes a design singular.
SINGULAR = 1e-10


def moments_of(names: Sequence[str]) -> list[F.Column]:
    """Count, means and population covariances (upper triangle) of some columns."""
    pairs = [F.covar_pop(a, b) for i, a in enumerate(names) for b in names[i:]]
    return [F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in names]).alias("means"),
            F.array(*pairs).alias("covariances")]


def square(upper: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper
    return matrix + np.triu(matrix, 1).T


def solve(moments: np.ndarray, given: int) -> tuple[np.ndarray, float] | None:
    """Slopes and residual sum of squares of the last variable on the ``given`` first ones.

    ``moments`` are centred sums of products.  None if the design is singular.
    """
    swept, own = moments.copy(), np.diag(moments).copy()
    for k in range(given):
        if not swept[k, k] > SINGULAR * own[k] > 0:
            return None
        row = swept[k] / swept[k, k]
        others = np.arange(len(swept)) != k
        swept[others] -= np.outer(swept[others, k], row)
        swept[k] = row
    return swept[:given, -1], max(swept[-1, -1], 0.0)


def two_stage(moments: np.ndarray, terms: list[int], instruments: list[int], target: int):
    """Two-stage least squares from centred sums of products.

    Returns estimates, the residual sum of squares with the actual regressors
    and the diagonal of the inverse moments of the fitted ones; None if the
    instruments do not identify the terms.  Redundant instruments do no harm.
    """
    scale = np.sqrt(np.diag(moments))
    if (scale[terms] == 0).any():
        return None
    scale = np.where(scale > 0, scale, 1.0)
    unit = moments / np.outer(scale, scale)
    from_instruments = unit[np.ix_(terms, instruments)] @ np.linalg.pinv(
        unit[np.ix_(instruments, instruments)], rcond=SINGULAR, hermitian=True)
    fitted = from_instruments @ unit[np.ix_(instruments, terms)]
    fitted = (fitted + fitted.T) / 2
    values = np.linalg.eigvalsh(fitted)
    if not values[0] > SINGULAR * values[-1]:
        return None
    inverse = np.linalg.inv(fitted)
    slopes = inverse @ from_instruments @ unit[instruments, target]
    left = np.append(-slopes, 1.0)
    actual = unit[np.ix_([*terms, target], [*terms, target])]
    ssr = max(left @ actual @ left, 0.0) * scale[target] ** 2
    return slopes * scale[target] / scale[terms], ssr, np.diag(inverse) / scale[terms] ** 2


IV_TERMS = ("ln_ipi", "ln_price", "d_break")
IV_INSTRUMENTS = ("gdp_growth", "ln_gas", "ln_co2", "ln_coal", "d_ln_coal", "d_break")


def demand_iv_model(chain: Chain) -> DataFrame:
    """Demand elasticities over all areas by two-stage least squares with area effects.

    Activity and power price react to demand, so both are explained by GDP
    growth and fuel prices first.  Unlike the chained fits per area, the standard
    errors use the residuals of the actual regressors.  Subtracting an area's
    means from its rows leaves its covariances, so areas are reduced to moments
    first and these are added up.  Statistics are NULL without degrees of freedom
    or if the instruments do not identify the terms.
    """
    names = [*dict.fromkeys([*IV_TERMS, *IV_INSTRUMENTS, "ln_demand"])]
    size = len(names)
    by_area = chain.joint_design().filter(complete_rows("ln_demand", names[:-1])).groupBy("area_code").agg(
        *moments_of(names))
    total = by_area.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_obs"), F.count(F.lit(1)).alias("n_areas"),
        F.array(*[F.coalesce(F.sum(F.col("n") * F.col("covariances")[i]), F.lit(0.0))
                  for i in range(size * (size + 1) // 2)]).alias("moments"))
    at = {n: i for i, n in enumerate(names)}

    @F.pandas_udf("array<struct<term:string,estimate:double,std_error:double>>")
    def estimates(moments: pd.Series, df_resid: pd.Series) -> pd.Series:
        found = []
        for upper, v in zip(moments, df_resid, strict=True):
            solved = v >= 1 and two_stage(square(upper, size), [at[t] for t in IV_TERMS],
                                          [at[i] for i in IV_INSTRUMENTS], at["ln_demand"])
            slopes, ssr, spread = solved or ([None] * len(IV_TERMS), 0.0, [None] * len(IV_TERMS))
            found.append([{"term": t, "estimate": b, "std_error": None if b is None else float(np.sqrt(ssr / v * d))}
                          for t, b, d in zip(IV_TERMS, slopes, spread, strict=True)])
        return pd.Series(found)

    v = (F.col("n_obs") - F.col("n_areas") - len(IV_TERMS)).alias("df_resid")
    rows = total.select("n_obs", "n_areas", "moments", v).select(
        "n_obs", "n_areas", "df_resid", F.expr(t_quantile_sql("df_resid")).alias("_tq"),
        F.inline(estimates("moments", "df_resid")))
    return rows.select(*[F.expr(e) for e in inference_sql("estimate IS NOT NULL")], "n_obs", "n_areas")


def break_year_scan(chain: Chain) -> DataFrame:
    """The pooled activity model with the structural break in every possible year.

    A dummy that is 1 from some year on has moments that follow from the counts
    and means of the years, so one aggregate by year serves all candidates.  The
    smallest residual sum of squares marks the best one, the earliest on ties.
    Statistics are NULL for a singular fit or fewer than six rows.
    """
    names = ["gdp_growth", "ln_gas", "ln_co2", ACTIVITY.target]
    size = len(names)
    by_year = chain.activity_design().filter(complete_rows(names[-1], names[:-1])).groupBy("year").agg(
        *moments_of(names))

    def scan(years: pd.DataFrame) -> pd.DataFrame:
        years = years.sort_values("year")
        counts = years["n"].to_numpy(np.float64)
        n, means = counts.sum(), np.stack(years["means"])
        away = means - counts @ means / n
        inside = np.stack([square(c, size) for c in years["covariances"]])
        total = np.einsum("t,tij->ij", counts, inside) + (away.T * counts) @ away
        plain = solve(total, size - 1)
        rows = []
        for i in range(1, len(years)):
            after = counts[i:].sum()
            moments = np.zeros((size + 1, size + 1))
            moments[1:, 1:] = total
            moments[0, 0] = after * (n - after) / n
            moments[0, 1:] = moments[1:, 0] = counts[i:] @ away[i:]
            fit = solve(moments, size) if n >= 6 and plain else None
            slope, ssr = (fit[0][0], fit[1]) if fit else (None, None)
            f = (plain[1] - ssr) / (ssr / (n - size - 1)) if ssr else None
            rows.append((int(years["year"].iloc[i]), slope, ssr, f, False, int(n)))
        known = [r for r in rows if r[2] is not None]
        best = min(known, key=lambda r: (r[2], r[0]))[0] if known else None
        return pd.DataFrame([(*r[:4], r[0] == best, r[5]) for r in rows],
                            columns=["break_year", "break_estimate", "ssr", "f_value", "is_best", "n_obs"]).astype(
            {"break_estimate": float, "ssr": float, "f_value": float})

    found = by_year.groupBy().applyInPandas(
        scan, "break_year int, break_estimate double, ssr double, f_value double, is_best boolean, n_obs long")
    stats = [F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("break_estimate", "ssr", "f_value")]
    return found.select("break_year", *stats, "is_best", "n_obs")


def demand_forecast_intervals(chain: Chain) -> DataFrame:
    """Forecast demand with its 95 % prediction interval per area, scenario and year.

    Covers the demand model's own error and that of its estimates; the two first
    stages' uncertainty is ignored, as in the model itself.  Levels are plain
    ``exp``; a bound too large for a double is infinite.
    """
    rows = chain.demand_forecast().filter("hat_ln_demand IS NOT NULL").withColumn("d_break", F.lit(1))
    f = predict_interval(rows, chain.model(DEMAND), DEMAND.regressors, "hat_ln_demand", ["area_code"])
    low, high = F.col("hat_ln_demand") - F.col("half"), F.col("hat_ln_demand") + F.col("half")
    return f.select(*SCEN_KEYS, "hat_ln_demand", low.alias("ln_low"), high.alias("ln_high"),
                    F.exp("hat_ln_demand").alias("demand"), F.exp(low).alias("demand_low"),
                    F.exp(high).alias("demand_high"))


def demand_change_drivers(chain: Chain, base_year: int = 2025) -> DataFrame:
    """Forecast demand change since ``base_year``, split by what causes it.

    All models are linear in logs, so a driver's part is its change times its
    slope in the first stage times that stage's slope in the demand model, and
    the parts add up to the whole change.  The assumed exchange rate is constant
    and drops out.
    """
    def slopes(spec, prefix):
        return chain.model(spec).select("area_code", *[
            F.col(f"coef__{r}").alias(f"{prefix}_{r}") for r in spec.regressors])

    values = ["hat_ln_demand", "gdp_growth", "ln_gas", "ln_co2", "ln_coal"]
    rows = chain.demand_forecast().filter("hat_ln_demand IS NOT NULL").select(*SCEN_KEYS, "hat_ln_demand").join(
        chain.scenario_drivers(), on=SCEN_KEYS)
    base = rows.filter(F.col("year") == base_year).select(
        "area_code", "scenario", *[F.col(c).alias(f"base_{c}") for c in values])
    r = rows.filter(F.col("year") > base_year).join(base, on=["area_code", "scenario"])
    for spec, prefix in ((ACTIVITY, "a"), (PRICE, "p"), (DEMAND, "b")):
        r = r.join(slopes(spec, prefix), on="area_code")
    change = {c: F.col(c) - F.col(f"base_{c}") for c in values}
    by_ipi, by_price = F.col("b_hat_ln_ipi"), F.col("b_hat_ln_price")

    def fuel(name):
        return ((by_ipi * F.col(f"a_{name}") + by_price * F.col(f"p_{name}")) * change[name]).alias(f"from_{name[3:]}")

    return r.select(
        *SCEN_KEYS, (by_ipi * F.col("a_gdp_growth") * change["gdp_growth"]).alias("from_gdp"),
        fuel("ln_gas"), fuel("ln_co2"),
        (by_price * (F.col("p_ln_coal") + F.col("p_d_ln_coal")) * change["ln_coal"]).alias("from_coal"),
        change["hat_ln_demand"].alias("total"))


def price_elasticity_by_zone(chain: Chain, areas: DataFrame) -> DataFrame:
    """Price elasticity of industrial demand per bidding zone, from the estimates of its areas.

    Areas are taken as independent with one common elasticity, so each counts by
    the inverse of its estimate's variance.  The interval covers 95 %.
    """
    counting = chain.terms(DEMAND).filter(
        "term = 'hat_ln_price' AND status = 'ok' AND estimate IS NOT NULL AND std_error > 0")
    weight = 1 / (F.col("std_error") * F.col("std_error"))
    pooled = counting.join(areas.select("area_code", "bidding_zone"), on="area_code").groupBy("bidding_zone").agg(
        (F.sum(weight * F.col("estimate")) / F.sum(weight)).alias("price_elasticity"),
        (1 / F.sqrt(F.sum(weight))).alias("std_error"), F.count(F.lit(1)).alias("n_areas"))
    return pooled.select("bidding_zone", "price_elasticity", "std_error",
                         (F.col("price_elasticity") - 1.96 * F.col("std_error")).alias("ci_low"),
                         (F.col("price_elasticity") + 1.96 * F.col("std_error")).alias("ci_high"), "n_areas")
