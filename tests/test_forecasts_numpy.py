"""Forecasts, pooled estimates and reports against pandas and numpy, from the Parquet files on."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from powercast import jobs
from powercast.plans.grid import load_profile, zone_hourly_outlook
from tests.test_chain_numpy import ACT, DEM, PRI, _fit, _ln, _read, designs  # the fixture is used below

KEYS, SCEN = ["area_code", "year"], ["area_code", "scenario", "year"]
#: 0.975 quantiles of Student's t for 1, 2, ... degrees of freedom.
T975 = [12.706204736, 4.30265273, 3.182446305, 2.776445105, 2.570581836, 2.446911851, 2.364624252, 2.306004135]


@pytest.fixture(scope="module")
def fits(designs):
    found = {"a": _fit(designs, "ln_ipi", ACT), "p": _fit(designs, "ln_price", PRI)}
    d = designs
    for name, hat in (("a", "hat_ln_ipi"), ("p", "hat_ln_price")):
        rows = pd.concat([r[3][[*KEYS, "_fit"]] for r in found[name].values() if r[0] == "ok"])
        d = d.merge(rows.rename(columns={"_fit": hat}), on=KEYS, how="left")
    return found | {"b": _fit(d, "ln_demand", DEM)}


@pytest.fixture(scope="module")
def scenarios(sf001, fits):
    """Scenario rows with their drivers and the three forecast logs."""
    m = _read(sf001, "macro_observations")
    m = m[m.measure.str.strip().str.upper() == "GDP"].copy()
    m["scenario"], m["gdp"] = m.scenario.str.strip().str.lower(), m.obs_value * 10.0 ** m.unit_mult
    m["known"] = m.obs_value.notna()
    m = m.sort_values(["last_update", "known", "obs_value"]).groupby(
        ["ref_area", "scenario", "time_period"], dropna=False).tail(1)
    s = _read(sf001, "scenario_features")
    s["scenario"] = s.scenario.str.strip().str.lower()
    s = s.drop_duplicates(SCEN).copy()
    series = {k: g.sort_values("time_period") for k, g in m.groupby(["ref_area", "scenario"], dropna=False)}
    by_area = {k[0]: g for k, g in series.items() if pd.isna(k[1])}

    def growth(r):
        ahead = series.get((r.area_code, r.scenario))
        if ahead is None or not (ahead.time_period == r.year).any():
            return np.nan
        before = pd.concat([by_area.get(r.area_code, ahead[:0]).query("time_period <= 2024"),
                            ahead.query("2024 < time_period < @r.year")]).gdp.dropna()
        now = ahead.gdp[ahead.time_period == r.year].iloc[0]
        return now / before.iloc[-1] - 1 if len(before) else np.nan

    s["gdp_growth"] = [growth(r) for r in s.itertuples()]
    s["ln_gas"], s["ln_co2"], s["ln_coal"] = _ln(s.gas_price), _ln(s.co2_price), _ln(s.coal_price * 1.1)
    s["d_ln_coal"], s["d_break"] = s.ln_coal, 1.0

    def score(name, xs, out):
        coef = s.area_code.map(lambda a: fits[name][a][1] if a in fits[name] else None)
        x = np.column_stack([np.ones(len(s)), s[xs].to_numpy(float)])
        s[out] = [np.nan if c is None else float(np.dot(c, r)) for c, r in zip(coef, x, strict=True)]

    score("a", ACT, "hat_ln_ipi")
    score("p", PRI, "hat_ln_price")
    score("b", DEM, "hat_ln_demand")
    return s


def same(got, expected, keys, columns, rtol=1e-6):
    got = got.toPandas() if hasattr(got, "toPandas") else got
    both = got.merge(expected, on=keys, suffixes=("", "_want"))
    assert len(both) == len(got) == len(expected) > 0
    for c in columns:
        np.testing.assert_allclose(both[c].astype(float), both[f"{c}_want"].astype(float), rtol=rtol, atol=1e-7, err_msg=c)


def test_forecasts(spark, sf001, scenarios):
    same(jobs.activity_forecast(spark, sf001), scenarios, SCEN, ["hat_ln_ipi"])
    same(jobs.price_forecast(spark, sf001), scenarios, SCEN, ["hat_ln_price"])
    same(jobs.demand_forecast(spark, sf001), scenarios, SCEN, ["hat_ln_demand"])


def test_prediction_intervals(spark, sf001, fits, scenarios):
    rows = scenarios.dropna(subset=["hat_ln_demand"]).copy()

    def half(r):
        _, _, _, used = fits["b"][r.area_code]
        x = np.column_stack([np.ones(len(used)), used[DEM].to_numpy(float)])
        v, at = len(used) - 4, np.array([1.0, r.hat_ln_ipi, r.hat_ln_price, 1.0])
        s2 = ((used.ln_demand - used._fit) ** 2).sum() / v
        return T975[v - 1] * np.sqrt(s2 * (1 + at @ np.linalg.inv(x.T @ x) @ at))

    width = np.array([half(r) for r in rows.itertuples()])
    rows["ln_low"], rows["ln_high"] = rows.hat_ln_demand - width, rows.hat_ln_demand + width
    rows["demand"] = np.exp(rows.hat_ln_demand)
    got = jobs.demand_forecast_intervals(spark, sf001).toPandas()
    same(got, rows, SCEN, ["hat_ln_demand", "ln_low", "ln_high", "demand"], 1e-5)
    assert ((got.demand_low <= got.demand) & (got.demand <= got.demand_high)).all()


def test_change_drivers_add_up(spark, sf001, fits, scenarios):
    rows = scenarios.dropna(subset=["hat_ln_demand"])
    rows = rows[rows.year > 2025].merge(rows[rows.year == 2025], on=["area_code", "scenario"], suffixes=("", "_0"))
    a, p, b = (np.stack([fits[k][r][1] for r in rows.area_code]) for k in "apb")
    change = {c: rows[c] - rows[f"{c}_0"] for c in ["gdp_growth", "ln_gas", "ln_co2", "ln_coal", "hat_ln_demand"]}
    rows = rows.assign(
        from_gdp=b[:, 1] * a[:, 1] * change["gdp_growth"], total=change["hat_ln_demand"],
        from_gas=(b[:, 1] * a[:, 2] + b[:, 2] * p[:, 2]) * change["ln_gas"],
        from_co2=(b[:, 1] * a[:, 3] + b[:, 2] * p[:, 3]) * change["ln_co2"],
        from_coal=b[:, 2] * (p[:, 1] + p[:, 4]) * change["ln_coal"])
    parts = ["from_gdp", "from_gas", "from_co2", "from_coal"]
    got = jobs.demand_change_drivers(spark, sf001).toPandas()
    same(got, rows[["area_code", "scenario", "year", *parts, "total"]], SCEN, [*parts, "total"], 1e-5)
    np.testing.assert_allclose(got[parts].sum(axis=1), got.total, atol=1e-9)


def test_instrumental_estimates(spark, sf001, designs):
    names = ["ln_demand", "ln_ipi", "ln_price", "d_break", "gdp_growth", "ln_gas", "ln_co2", "ln_coal", "d_ln_coal"]
    rows = designs.dropna(subset=names)
    within = rows[names] - rows.groupby("area_code")[names].transform("mean")
    y, x = within["ln_demand"].to_numpy(), within[names[1:4]].to_numpy()
    z = within[names[3:]].to_numpy()
    fitted = z @ np.linalg.lstsq(z, x, rcond=None)[0]
    slopes = np.linalg.lstsq(fitted, y, rcond=None)[0]
    v = len(rows) - rows.area_code.nunique() - 3
    errors = np.sqrt(np.diag(((y - x @ slopes) ** 2).sum() / v * np.linalg.inv(fitted.T @ fitted)))
    got = jobs.demand_iv_model(spark, sf001).toPandas().set_index("term").loc[names[1:4]]
    np.testing.assert_allclose(got.estimate, slopes, rtol=1e-6)
    np.testing.assert_allclose(got.std_error, errors, rtol=1e-6)
    np.testing.assert_allclose((got.ci_high - got.estimate) / got.std_error, 1.97, atol=0.02)
    assert set(got.n_obs) == {len(rows)} and set(got.n_areas) == {rows.area_code.nunique()}


def test_break_years_and_pooled_model(spark, sf001, designs):
    rows = designs.dropna(subset=["ln_ipi", "gdp_growth", "ln_gas", "ln_co2"])
    y = rows.ln_ipi.to_numpy()

    def fit(*more):
        x = np.column_stack([np.ones(len(rows)), rows[["gdp_growth", "ln_gas", "ln_co2"]].to_numpy(float), *more])
        b = np.linalg.lstsq(x, y, rcond=None)[0]
        return b, ((y - x @ b) ** 2).sum(), x

    plain = fit()[1]
    expected = []
    for year in sorted(rows.year.unique())[1:]:
        b, ssr, _ = fit(rows.year >= year)
        expected.append((year, b[-1], ssr, (plain - ssr) / (ssr / (len(rows) - 5))))
    expected = pd.DataFrame(expected, columns=["break_year", "break_estimate", "ssr", "f_value"])
    got = jobs.break_year_scan(spark, sf001).toPandas()
    same(got, expected, ["break_year"], ["break_estimate", "ssr", "f_value"])
    assert got.break_year[got.is_best].tolist() == [expected.break_year[expected.ssr.idxmin()]]
    b, ssr, x = fit(rows.year >= 2022)
    pooled = jobs.pooled_activity_model(spark, sf001).toPandas().set_index("term").loc[["const", *ACT]]
    np.testing.assert_allclose(pooled.estimate, b, rtol=1e-6)
    np.testing.assert_allclose(pooled.std_error, np.sqrt(np.diag(ssr / (len(rows) - 5) * np.linalg.inv(x.T @ x))), rtol=1e-6)


def test_elasticities_per_area_and_zone(spark, sf001, fits):
    areas = _read(sf001, "areas")
    ok = pd.DataFrame([(a, b[1], b[2], se[2]) for a, (status, b, se, _) in fits["b"].items() if status == "ok"],
                      columns=["area_code", "ipi_elasticity", "price_elasticity", "se"])
    same(jobs.elasticities(spark, sf001), ok, ["area_code"], ["ipi_elasticity", "price_elasticity"])
    ok = ok.merge(areas, on="area_code").assign(w=lambda d: d.se ** -2.0)
    zones = ok.groupby("bidding_zone").apply(lambda g: pd.Series({
        "price_elasticity": np.average(g.price_elasticity, weights=g.w), "std_error": g.w.sum() ** -0.5,
        "n_areas": len(g)}), include_groups=False).reset_index()
    same(jobs.price_elasticity_by_zone(spark, sf001), zones, ["bidding_zone"], ["price_elasticity", "std_error", "n_areas"])


def test_sector_and_cost_outlooks(spark, sf001, designs, scenarios):
    areas = _read(sf001, "areas")[["area_code", "sector", "country"]]
    ahead = scenarios.assign(demand=np.exp(scenarios.hat_ln_demand), price=np.exp(scenarios.hat_ln_price))
    known = designs.dropna(subset=["power_demand"]).sort_values("year").groupby("area_code").tail(1)
    sector = ahead.merge(areas, on="area_code").merge(
        known[["area_code", "power_demand"]].rename(columns={"power_demand": "last"}), on="area_code", how="left")
    sector["last"] = sector["last"].where(sector.demand.notna())
    group = ["sector", "country", "scenario", "year"]
    expected = sector.groupby(group).agg(forecast_demand=("demand", lambda s: s.sum(min_count=1)),
                                         last_observed=("last", lambda s: s.sum(min_count=1))).reset_index()
    same(jobs.sector_outlook(spark, sf001), expected, group, ["forecast_demand", "last_observed"])

    past = designs.assign(scenario="", demand=designs.power_demand, price=designs.power_price)
    rows = pd.concat([past, ahead])[[*SCEN, "demand", "price"]].dropna().merge(areas, on="area_code")
    rows["cost"] = rows.demand * rows.price / 1000
    cost = rows.groupby(group).agg(demand_gwh=("demand", "sum"), cost_meur=("cost", "sum"), n_areas=("cost", "size")).reset_index()
    cost["mean_price"] = 1000 * cost.cost_meur / cost.demand_gwh
    got = jobs.power_cost_outlook(spark, sf001).toPandas().fillna({"scenario": ""})
    same(got, cost, group, ["demand_gwh", "cost_meur", "mean_price", "n_areas"])


def test_backtest_refits_on_earlier_years(spark, sf001, designs):
    rows = designs.dropna(subset=["ln_ipi", *ACT])
    expected = []
    for origin in range(2019, 2024):
        for area, (status, b, _, _) in _fit(rows[rows.year <= origin], "ln_ipi", ACT).items():
            later = rows[(rows.area_code == area) & (rows.year > origin)]
            if status == "ok":
                x = np.column_stack([np.ones(len(later)), later[ACT].to_numpy(float)])
                expected += [(area, origin, y, p) for y, p in zip(later.year, np.exp(x @ b), strict=True)]
    expected = pd.DataFrame(expected, columns=["area_code", "origin", "year", "predicted"])
    same(jobs.rolling_origin_backtest(spark, sf001), expected, ["area_code", "origin", "year"], ["predicted"], 1e-5)


def test_years_left_out_are_predicted_unseen(spark, sf001, designs):
    expected, one_stage = [], ["ln_price", "ln_gas", "ln_co2", "ln_coal", "ln_ipi"]
    for area, year in designs[designs.power_demand > 0][KEYS].itertuples(index=False):
        own = designs[designs.area_code == area]
        rest, new = own[own.year != year].copy(), own[own.year == year].copy()

        def predicted(y, xs, name):
            status, b, _, used = _fit(rest, y, xs)[area]
            new[name] = np.nan if status != "ok" else float(np.r_[1.0, new[xs].iloc[0].to_numpy(float)] @ b)
            rest[name] = used["_fit"] if status == "ok" else np.nan

        predicted("ln_ipi", ACT, "hat_ln_ipi")
        predicted("ln_price", PRI, "hat_ln_price")
        predicted("ln_demand", DEM, "chain")
        predicted("ln_demand", one_stage, "benchmark")
        expected.append((area, year, np.exp(new.chain.iloc[0]), np.exp(new.benchmark.iloc[0])))
    expected = pd.DataFrame(expected, columns=[*KEYS, "chain_gwh", "benchmark_gwh"])
    assert expected.chain_gwh.notna().sum() > 100
    same(jobs.chain_vs_benchmark(spark, sf001), expected, KEYS, ["chain_gwh", "benchmark_gwh"], 1e-4)


def test_hourly_outlook_adds_up(spark):
    # loads and forecasts are made up for the test
    zones = spark.createDataFrame([("FR", "Europe/Paris"), ("BE", "Europe/Brussels")], "bidding_zone string, time_zone string")
    hours = spark.range(366 * 24).selectExpr("timestamp_seconds(1577833200 + id * 3600) AS ts", "id").selectExpr(
        "id AS reading_id", "'s' AS series_code", "'FR' AS bidding_zone", "'actual_load' AS quantity", "'MW' AS unit", "60 AS resolution_min",
        "ts", "100D + hour(ts) AS value", "ts AS received_at", "'' AS note")
    profile = load_profile(hours, zones)
    ahead = spark.createDataFrame([("FR", "r", 2028, 50.0, 2), ("FR", "r", 2029, None, 0), ("BE", "r", 2028, 9.0, 1)],
                                  "bidding_zone string, scenario string, year int, demand double, n_areas int")
    got = zone_hourly_outlook(ahead, profile).toPandas()
    assert len(got) == 288 and got.energy_gwh.sum() == pytest.approx(50.0)
    february = got[got.month == 2]
    np.testing.assert_allclose(february.mean_mw, 1000 * february.energy_gwh / 29)
    assert zone_hourly_outlook(ahead, load_profile(hours.filter("month(ts) < 9"), zones)).count() == 0


def test_side_by_side_summaries(spark, sf001):
    got = jobs.describe_side_by_side(spark, sf001).toPandas()
    stats = {"count": "count", "mean": "mean", "std": "std", "min": "min", "max": "max"}
    for table, columns in (("market_features", ["power_price", "coal_price"]), ("demand_targets", ["power_demand"])):
        raw = _read(sf001, table).drop_duplicates(KEYS)
        for stat, how in stats.items():
            expected = raw.groupby("area_code")[columns].agg(how).reset_index()
            part = got[got.stat == stat][["area_code", *columns]]
            assert len(part) > 0
            same(part, expected[expected.area_code.isin(part.area_code)], ["area_code"], columns)


def test_report_holds_every_statistic_once(spark, sf001, fits):
    report = jobs.model_report(spark, sf001).toPandas()
    assert not report.duplicated(["model", "area_code", "term", "statistic"]).any()
    r = report[(report.model == "demand") & (report.statistic == "estimate")]
    expected = pd.DataFrame([(a, t, v) for a, (status, b, _, _) in fits["b"].items() if status == "ok"
                             for t, v in zip(["const", *DEM], b, strict=True)], columns=["area_code", "term", "value"])
    same(r[r.value.notna()], expected, ["area_code", "term"], ["value"])
    n = report[(report.model == "activity") & (report.statistic == "n_obs")].set_index("area_code").value
    assert n.to_dict() == {a: len(f[3]) for a, f in fits["a"].items() if f[0] == "ok"}
