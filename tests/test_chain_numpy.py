"""The three chained models per area against pandas and numpy.

The designs are rebuilt here with pandas straight from the Parquet files
(deduplication, joins, logs, GDP growth, exchange rates) and each area is
solved with ``numpy.linalg.lstsq``, independently of the Spark operators.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from powercast import jobs


def _read(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


def _ln(s):
    s = s.astype(float)
    return np.where(s > 0, np.log(s.where(s > 0, 1.0)), np.nan)


@pytest.fixture(scope="module")
def designs(sf001):
    mf = _read(sf001, "market_features").drop_duplicates(["area_code", "year"])
    dt = _read(sf001, "demand_targets").drop_duplicates(["area_code", "year"])
    p = dt.merge(mf, on=["area_code", "year"], how="left").sort_values(["area_code", "year"])
    macro = _read(sf001, "macro_observations")
    m = macro[(macro.measure.str.strip().str.upper() == "GDP") & macro.scenario.isna()].copy()
    m["value"] = m.obs_value * 10.0 ** m.unit_mult
    m["nn"] = m.obs_value.notna()
    m = m.sort_values(["ref_area", "time_period", "last_update", "nn", "obs_value"])
    m = m.groupby(["ref_area", "time_period"]).tail(1)
    m = m[m.time_period <= 2024].sort_values(["ref_area", "time_period"])
    prev = m.groupby("ref_area")["value"].transform(lambda s: s.ffill().shift(1))
    m["gdp_growth"] = np.where((prev != 0) & prev.notna() & m.value.notna(),
                               m.value / prev - 1, np.nan)
    g = m.rename(columns={"ref_area": "area_code", "time_period": "year"})[
        ["area_code", "year", "gdp_growth"]]
    fx = _read(sf001, "fx_daily")
    fx = fx[fx.series_id == "USD_PER_EUR"]
    fx = fx.groupby(pd.to_datetime(fx.obs_date).dt.year)["value"].mean().rename("fx")
    p = p.merge(g, on=["area_code", "year"], how="left").merge(
        fx, left_on="year", right_index=True, how="left")
    p["ln_ipi"] = _ln(p.production_index)
    p["ln_price"] = _ln(p.power_price)
    p["ln_demand"] = _ln(p.power_demand)
    p["ln_gas"] = _ln(p.gas_price)
    p["ln_co2"] = _ln(p.co2_price)
    p["ln_coal"] = _ln(p.coal_price * p.fx)
    p["d_break"] = (p.year >= 2022).astype(float)
    p["d_ln_coal"] = np.where(p.year >= 2022, p.ln_coal, np.where(p.ln_coal.notna(), 0.0, np.nan))
    return p


def _fit(df, y, xs):
    """Per area: {area: (status, coef, se)} with numpy."""
    out = {}
    for area, g in df.groupby("area_code"):
        c = g.dropna(subset=[y, *xs])
        X = np.column_stack([np.ones(len(c))] + [c[x].to_numpy(float) for x in xs])
        yy = c[y].to_numpy(float)
        if len(c) - X.shape[1] < 1:
            out[area] = ("insufficient", None, None, c)
            continue
        if np.linalg.matrix_rank(X) < X.shape[1]:
            out[area] = ("singular", None, None, c)
            continue
        b, *_ = np.linalg.lstsq(X, yy, rcond=None)
        e = yy - X @ b
        s2 = e @ e / (len(yy) - X.shape[1])
        se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
        out[area] = ("ok", b, se, c.assign(_fit=X @ b))
    return out


def _check(spark_terms, ref, xs):
    t = spark_terms.toPandas()
    for area, (status, b, se, _) in ref.items():
        rows = t[t.area_code == area].set_index("term")
        assert (rows.status == status).all(), (area, rows.status.unique(), status)
        if status == "ok":
            got = rows.loc[["const", *xs]]
            np.testing.assert_allclose(got.estimate.to_numpy(), b, rtol=1e-7, atol=1e-9)
            np.testing.assert_allclose(got.std_error.to_numpy(), se, rtol=1e-6)
        else:
            assert rows.estimate.isna().all()


ACT = ["gdp_growth", "ln_gas", "ln_co2", "d_break"]
PRI = ["ln_coal", "ln_gas", "ln_co2", "d_ln_coal"]
DEM = ["hat_ln_ipi", "hat_ln_price", "d_break"]


def test_activity_and_price_models(spark, sf001, designs):
    _check(jobs.activity_model(spark, sf001), _fit(designs, "ln_ipi", ACT), ACT)
    _check(jobs.price_model(spark, sf001), _fit(designs, "ln_price", PRI), PRI)


def test_demand_model_on_fitted_first_stages(spark, sf001, designs):
    keys = ["area_code", "year"]
    act = _fit(designs, "ln_ipi", ACT)
    pri = _fit(designs, "ln_price", PRI)
    hat_i = pd.concat([r[3][keys + ["_fit"]] for r in act.values() if r[0] == "ok"]).rename(
        columns={"_fit": "hat_ln_ipi"})
    hat_p = pd.concat([r[3][keys + ["_fit"]] for r in pri.values() if r[0] == "ok"]).rename(
        columns={"_fit": "hat_ln_price"})
    d = designs.merge(hat_i, on=keys, how="left").merge(hat_p, on=keys, how="left")
    _check(jobs.demand_model(spark, sf001), _fit(d, "ln_demand", DEM), DEM)
    ctrl = [*DEM, "ln_gas", "ln_co2"]
    _check(jobs.demand_model_controls(spark, sf001), _fit(d, "ln_demand", ctrl), ctrl)
