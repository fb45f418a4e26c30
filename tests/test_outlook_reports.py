"""Outlook roll-ups against pandas recomputations from their component queries."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from powercast import jobs


@pytest.fixture(scope="module")
def parts(spark, sf001):
    return {
        "forecast": jobs.forecast_series(spark, sf001).toPandas(),
        "observed": jobs.observed_series(spark, sf001).toPandas(),
        "in_sample": jobs.in_sample_series(spark, sf001).toPandas(),
        "areas": pd.read_parquet(f"{sf001}/areas.parquet"),
    }


def test_forecast_levels_are_exp_of_logs(spark, sf001, parts):
    f = parts["forecast"]
    d = jobs.demand_forecast(spark, sf001).toPandas()
    comp = f[(f.indicator == "power_demand") & (f.origin == "computed")].merge(
        d, on=["area_code", "scenario", "year"])
    assert len(comp) == len(d) == len(f) / 4
    np.testing.assert_allclose(comp.value, np.exp(comp.hat_ln_demand), rtol=1e-12)
    assert set(f.label) == {"prediction_out_of_sample"}


def test_scenario_comparison(spark, sf001, parts):
    f = parts["forecast"]
    d = f[(f.indicator == "power_demand") & (f.origin == "computed")]
    ref = d[d.scenario == "reference"][["area_code", "year", "value"]].rename(
        columns={"value": "reference_demand"})
    exp = d[d.scenario != "reference"].merge(ref, on=["area_code", "year"])
    got = jobs.scenario_comparison(spark, sf001).toPandas()
    assert len(got) == len(exp)
    m = got.merge(exp, on=["area_code", "scenario", "year"])
    np.testing.assert_allclose(m.demand, m.value, rtol=1e-12)
    np.testing.assert_allclose(m["diff"], m.value - m.reference_demand_y, rtol=1e-9, atol=1e-9)


def test_zone_outlook(spark, sf001, parts):
    f, a = parts["forecast"], parts["areas"]
    d = f[(f.indicator == "power_demand") & (f.origin == "computed")].merge(
        a[["area_code", "bidding_zone"]], on="area_code")
    exp = d.groupby(["bidding_zone", "scenario", "year"]).agg(
        demand=("value", lambda s: s.sum(min_count=1)), n_areas=("value", "count"),
        n_missing=("value", lambda s: s.isna().sum())).reset_index()
    got = jobs.zone_outlook(spark, sf001).toPandas()
    m = got.merge(exp, on=["bidding_zone", "scenario", "year"])
    assert len(m) == len(exp) == len(got)
    np.testing.assert_allclose(m.demand_x, m.demand_y, rtol=1e-12)
    assert (m.n_areas_x == m.n_areas_y).all() and (m.n_missing_x == m.n_missing_y).all()


def test_mape_by_indicator(spark, sf001, parts):
    o, i = parts["observed"], parts["in_sample"]
    p = o.merge(i, on=["area_code", "indicator", "year"])
    exp = p.groupby(["area_code", "indicator"]).apply(
        lambda g: pd.Series({"mape": 100 * np.mean(np.abs((g.value_x - g.value_y) / g.value_x))
                             if g.value_x.notna().all() else np.nan, "n_pairs": len(g)}),
        include_groups=False).reset_index()
    got = jobs.mape_by_indicator(spark, sf001).toPandas()
    m = got.merge(exp, on=["area_code", "indicator"])
    assert len(m) == len(exp) == len(got)
    np.testing.assert_allclose(m.mape_x, m.mape_y, rtol=1e-9)


def test_outlook_traces_and_indicators_round_trip(spark, sf001):
    outlook = jobs.demand_outlook(spark, sf001).toPandas()
    traces = jobs.series_traces(spark, sf001).toPandas()
    n_points = traces.points.map(len).sum()
    assert n_points == len(outlook)
    for pts in traces.points:
        years = [p["year"] for p in pts]
        assert years == sorted(years)
    ind = jobs.distinct_indicators(spark, sf001).toPandas().set_index("indicator")
    assert ind.n_rows.to_dict() == outlook.groupby("indicator").size().to_dict()
    keys = ["area_code", "scenario", "year", "indicator", "label", "origin"]
    assert not outlook.duplicated(keys).any()


def test_model_status_covers_every_area(spark, sf001, parts):
    st = jobs.model_status(spark, sf001).toPandas()
    assert len(st) == 4 * parts["areas"].area_code.nunique()
    assert set(st.status) <= {"ok", "insufficient", "singular", "no_rows"}
    act = jobs.activity_model(spark, sf001).toPandas().drop_duplicates("area_code")
    m = st[st.model == "activity"].merge(act, on="area_code")
    assert (m.status_x == m.status_y).all() and (m.n_obs_x == m.n_obs_y).all()
