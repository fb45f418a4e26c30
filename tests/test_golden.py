"""The published German activity model, refitted end to end from tables.

The inputs below are the annual history that the original single-country
forecast was estimated on (industrial production index, gas and CO2 prices,
GDP in euros), and the expected numbers are its saved OLS summary, compared
to the printed precision.  They go through the same jobs as any panel: the
tables are written as Parquet, one area, and read back by the jobs.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from powercast import jobs
from powercast.sources.tables import SCHEMAS

YEARS = list(range(2014, 2025))
# Industrial production index, TTF gas and EUA CO2 prices, 2014-2024.
IPI = [99.73, 100.65, 102.15, 105.38, 106.31, 103.87, 95.91, 99.33, 98.7, 96.94, 92.71]
GAS = [20.92, 19.80, 14.01, 17.30, 22.80, 13.55, 9.40, 46.36, 122.88, 40.74, 34.35]
CO2 = [5.94, 7.63, 5.29, 5.75, 15.72, 24.70, 24.62, 52.85, 79.89, 83.29, 64.94]
POWER = [32.76, 31.63, 28.98, 34.19, 44.47, 37.67, 30.47, 96.85, 235.45, 95.18, 79.62]
COAL = [74.96, 55.88, 59.20, 83.07, 91.64, 62.27, 51.43, 116.08, 277.45, 124.60, 111.79]
DEMAND = [242, 238, 240, 240, 239, 229, 217, 225, 212, 201, 204]
# Observed GDP in millions of euros, 2008-2024, and the projection for 2025-2026.
GDP_OBS = {2008: 2589680, 2009: 2494870, 2010: 2616060, 2011: 2747810, 2012: 2800380,
           2013: 2867280, 2014: 2985170, 2015: 3085650, 2016: 3196110, 2017: 3331110,
           2018: 3431130, 2019: 3534880, 2020: 3449620, 2021: 3676460, 2022: 3953850,
           2023: 4185550, 2024: 4305260}
GDP_PROJ = {2025: 4361651.00235622, 2026: 4490404}

AREA = "DE.IND.0001"


@pytest.fixture(scope="module")
def golden_dir(spark):
    d = tempfile.mkdtemp(prefix="golden-")
    rel = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = {
        "market_features": [(AREA, y, POWER[i], GAS[i], CO2[i], COAL[i])
                            for i, y in enumerate(YEARS)],
        "demand_targets": [(AREA, y, float(DEMAND[i]), IPI[i]) for i, y in enumerate(YEARS)],
        "macro_observations": [(AREA, "GDP", None, y, float(v), 6, "A", rel)
                               for y, v in GDP_OBS.items()]
        + [(AREA, "GDP", "REFERENCE", y, float(v), 6, "F", rel) for y, v in GDP_PROJ.items()],
        "areas": [(AREA, "DE_LU", "DE", "IND", "Industry Germany", 2014, None)],
        "fx_daily": [("USD_PER_EUR", dt.date(y, 6, 1), 1.1) for y in YEARS],
        "scenario_features": [("reference", AREA, 2025, 88.86, 44.44, 68.62, 127.93)],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(
            os.path.join(d, f"{name}.parquet"))
    return d


def test_activity_coefficients(spark, golden_dir):
    t = jobs.activity_model(spark, golden_dir).toPandas().set_index("term")
    expected = {  # estimate, std error, t, p, 2.5%, 97.5%
        "const": (4.6524, 0.088, 53.018, 0.000, 4.438, 4.867),
        "gdp_growth": (0.9936, 0.843, 1.179, 0.283, -1.068, 3.055),
        "ln_gas": (-0.0160, 0.041, -0.386, 0.713, -0.117, 0.085),
        "ln_co2": (-0.0064, 0.017, -0.383, 0.715, -0.047, 0.034),
        "d_break": (-0.0492, 0.039, -1.261, 0.254, -0.145, 0.046),
    }
    for term, (b, se, tv, p, lo, hi) in expected.items():
        row = t.loc[term]
        assert row.estimate == pytest.approx(b, abs=5e-5)
        assert row.std_error == pytest.approx(se, abs=5e-4)
        assert row.t_value == pytest.approx(tv, abs=5e-4)
        assert row.p_value == pytest.approx(p, abs=5e-4)
        assert row.ci_low == pytest.approx(lo, abs=5e-4)
        assert row.ci_high == pytest.approx(hi, abs=5e-4)
        assert row.status == "ok" and row.n_obs == 11 and row.n_dropped == 0


def test_activity_fit_statistics_and_diagnostics(spark, golden_dir):
    st = jobs.ols_fit_statistics(spark, golden_dir).toPandas().set_index("model").loc["activity"]
    assert st.r2 == pytest.approx(0.611, abs=5e-4)
    assert st.adj_r2 == pytest.approx(0.351, abs=5e-4)
    assert st.f_value == pytest.approx(2.352, abs=5e-4)
    assert st.f_p_value == pytest.approx(0.167, abs=5e-4)
    assert st.log_lik == pytest.approx(25.150, abs=5e-4)
    assert st.aic == pytest.approx(-40.30, abs=5e-3)
    assert st.bic == pytest.approx(-38.31, abs=5e-3)
    nm = jobs.residual_normality(spark, golden_dir).toPandas().set_index("model").loc["activity"]
    assert nm["skew"] == pytest.approx(0.549, abs=5e-4)
    assert nm["kurtosis"] == pytest.approx(2.461, abs=5e-4)
    assert nm.omnibus == pytest.approx(1.018, abs=5e-4)
    assert nm.omnibus_p_value == pytest.approx(0.601, abs=5e-4)
    assert nm.jb == pytest.approx(0.686, abs=5e-4)
    assert nm.jb_p_value == pytest.approx(0.710, abs=5e-4)
    dw = jobs.durbin_watson(spark, golden_dir).toPandas().set_index("model").loc["activity"]
    assert dw.dw == pytest.approx(1.189, abs=5e-4)
    cn = jobs.condition_number(spark, golden_dir).toPandas().set_index("model").loc["activity"]
    assert cn.cond == pytest.approx(394, abs=0.5)
    assert not cn.collinear


def test_growth_across_the_seam(spark, golden_dir):
    g = jobs.gdp_series(spark, golden_dir).toPandas().set_index("year")
    assert g.loc[2023, "gdp_growth"] == pytest.approx(0.058601110310203985, rel=1e-12)
    assert g.loc[2024, "gdp_growth"] == pytest.approx(0.02860078125933274, rel=1e-12)
    assert g.loc[2025, "gdp_growth"] == pytest.approx(0.013098164188973582, rel=1e-9)
    assert g.loc[2026, "gdp_growth"] == pytest.approx(0.029519325955750686, rel=1e-9)
    assert g.loc[2025, "segment"] == "forecast" and g.loc[2024, "segment"] == "history"
    assert g.loc[2025, "scenario"] == "reference"
