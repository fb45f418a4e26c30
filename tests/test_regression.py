"""Grouped least squares against an independent numpy solver."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from powercast.operators.regression import (
    condition_numbers, fit_ols, fit_statistics, model_terms, predict)


def _panel(seed: int = 7) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    rows = []
    for key in ["a", "b", "c"]:
        n = 40
        x1 = rng.normal(size=n)
        x2 = rng.normal(size=n) * 3 + 1
        x3 = (np.arange(n) >= 25).astype(float)
        y = 1.5 + 0.5 * x1 - 2.0 * x2 + 0.7 * x3 + rng.normal(scale=0.3, size=n)
        rows.append(pd.DataFrame({"k": key, "t": np.arange(n), "x1": x1, "x2": x2,
                                  "x3": x3, "y": y}))
    return pd.concat(rows, ignore_index=True)


def _lstsq(pdf: pd.DataFrame, regs):
    X = np.column_stack([np.ones(len(pdf))] + [pdf[r].to_numpy() for r in regs])
    y = pdf["y"].to_numpy()
    b, *_ = np.linalg.lstsq(X, y, rcond=None)
    e = y - X @ b
    v = len(y) - X.shape[1]
    s2 = e @ e / v
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    ev = np.linalg.eigvalsh(X.T @ X)
    return b, se, e, np.sqrt(ev[-1] / ev[0])


def test_grouped_fit_matches_numpy(spark):
    pdf = _panel()
    df = spark.createDataFrame(pdf)
    regs = ["x1", "x2", "x3"]
    model = fit_ols(df, "y", regs, ["k"])
    terms = model_terms(model, regs, ["k"]).toPandas()
    cond = condition_numbers(model, regs, ["k"]).toPandas().set_index("k")
    for key, g in pdf.groupby("k"):
        b, se, _, cn = _lstsq(g, regs)
        got = terms[terms.k == key].set_index("term").loc[["const", *regs]]
        np.testing.assert_allclose(got["estimate"].to_numpy(), b, rtol=1e-9, atol=1e-10)
        np.testing.assert_allclose(got["std_error"].to_numpy(), se, rtol=1e-8)
        assert (got["status"] == "ok").all()
        assert cond.loc[key, "cond"] == pytest.approx(cn, rel=1e-6)


def test_t_inference_values(spark):
    # t with 6 degrees of freedom: two-sided p of 1.369 is about 0.220 and the
    # 0.975 quantile is 2.446912.
    from pyspark.sql import functions as F

    from powercast.functions.distributions import t_two_sided_p_sql, with_t_quantile
    df = spark.createDataFrame([(1.369, 6), (2.785, 7), (0.0, 3), (5.0, 1)], "t double, v int")
    out = with_t_quantile(df.withColumn("p", F.expr(t_two_sided_p_sql("t", "v"))), "v", "q")
    r = {row.v: row for row in out.collect()}
    assert r[6].p == pytest.approx(0.220, abs=5e-4)
    assert r[7].p == pytest.approx(0.027, abs=5e-4)
    assert r[3].p == pytest.approx(1.0)
    assert r[6].q == pytest.approx(2.446911851, rel=1e-8)
    assert r[1].q == pytest.approx(12.70620474, rel=1e-8)
    assert r[3].q == pytest.approx(3.182446305, rel=1e-8)


def test_singular_and_insufficient(spark):
    pdf = _panel()
    pdf["x4"] = pdf["x1"] * 2.0          # repeated regressor
    df = spark.createDataFrame(pdf)
    m = fit_ols(df, "y", ["x1", "x4"], ["k"]).toPandas()
    assert set(m.status) == {"singular"}
    assert m.coef__const.isna().all()
    few = spark.createDataFrame(pdf[pdf.t < 3])
    m2 = fit_ols(few, "y", ["x1", "x2", "x3"], ["k"]).toPandas()
    assert set(m2.status) == {"insufficient"}


def test_incomplete_rows_are_dropped_and_counted(spark):
    pdf = _panel()
    pdf.loc[pdf.index[:5], "x1"] = np.nan
    df = spark.createDataFrame(pdf)
    m = fit_ols(df, "y", ["x1", "x2"], ["k"]).toPandas().set_index("k")
    assert m.loc["a", "n_dropped"] == 5 and m.loc["a", "n_obs"] == 35
    b, *_ = _lstsq(pdf[(pdf.k == "a")].dropna(), ["x1", "x2"])
    assert m.loc["a", "coef__const"] == pytest.approx(b[0], rel=1e-9)


def test_predict_and_fit_statistics(spark):
    pdf = _panel()
    df = spark.createDataFrame(pdf)
    regs = ["x1", "x2", "x3"]
    model = fit_ols(df, "y", regs, ["k"])
    scored = predict(df, model, regs, "fit", ["k"]).toPandas()
    stats = fit_statistics(model, 3, ["k"]).toPandas().set_index("k")
    for key, g in scored.groupby("k"):
        b, _, e, _ = _lstsq(g, regs)
        np.testing.assert_allclose(g["y"] - g["fit"], e, atol=1e-9)
        ssr, tss = e @ e, ((g.y - g.y.mean()) ** 2).sum()
        n = len(g)
        assert stats.loc[key, "r2"] == pytest.approx(1 - ssr / tss, rel=1e-9)
        ll = -n / 2 * (np.log(2 * np.pi * ssr / n) + 1)
        assert stats.loc[key, "log_lik"] == pytest.approx(ll, rel=1e-9)
        assert stats.loc[key, "aic"] == pytest.approx(2 * 4 - 2 * ll, rel=1e-9)


def test_global_fit_without_keys(spark):
    pdf = _panel()
    df = spark.createDataFrame(pdf)
    m = fit_ols(df, "y", ["x1", "x2"]).toPandas()
    b, *_ = _lstsq(pdf, ["x1", "x2"])
    assert len(m) == 1
    assert m.coef__x2[0] == pytest.approx(b[2], rel=1e-9)


def test_predict_with_one_global_model(spark):
    pdf = _panel()
    pdf.loc[3, "x1"] = np.nan
    df = spark.createDataFrame(pdf)
    regs = ["x1", "x2"]
    model = fit_ols(df, "y", regs)
    scored = predict(df, model, regs, "fit").toPandas().sort_values(["k", "t"])
    assert len(scored) == len(pdf)
    b, *_ = _lstsq(pdf.dropna(), regs)
    want = b[0] + b[1] * scored.x1 + b[2] * scored.x2
    np.testing.assert_allclose(scored.fit.dropna(), want.dropna(), rtol=1e-9)
    assert scored.fit.isna().sum() == 1
