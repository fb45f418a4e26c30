"""National forecasts against dummy-variable fits, and replayed releases against runs on the older feed."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from powercast import jobs
from powercast.plans.national import fit_shared_slopes
from powercast.plans.outlook import Chain
from powercast.plans.revisions import known_at
from powercast.sources.tables import Tables
from tests.test_chain_numpy import ACT, DEM, PRI, _read, designs  # the fixtures are used below
from tests.test_forecasts_numpy import KEYS, SCEN, fits, same, scenarios


def shared_fit(rows, y, xs):
    """{area: (constant, slopes)} and fitted rows by least squares with one dummy per area."""
    coefs, fitted = {}, []
    for _, g in rows.dropna(subset=[y, *xs]).groupby("country"):
        dummies = pd.get_dummies(g.area_code).astype(float)
        x = np.column_stack([dummies, g[xs].to_numpy(float)])
        if len(g) - x.shape[1] < 1 or np.linalg.matrix_rank(x) < x.shape[1]:
            continue
        b = np.linalg.lstsq(x, g[y].to_numpy(float), rcond=None)[0]
        coefs |= {a: np.append(b[i], b[len(dummies.columns):]) for i, a in enumerate(dummies.columns)}
        fitted.append(g[KEYS].assign(fit=x @ b))
    return coefs, pd.concat(fitted)


def test_national_outlook(spark, sf001, designs, scenarios):
    rows = designs.merge(_read(sf001, "areas")[["area_code", "country"]], on="area_code")
    s = scenarios.merge(_read(sf001, "areas")[["area_code", "country"]], on="area_code")

    def score(coefs, xs):
        x = np.column_stack([np.ones(len(s)), s[xs].to_numpy(float)])
        return [np.dot(coefs[a], r) if a in coefs else np.nan for a, r in zip(s.area_code, x, strict=True)]

    for y, xs, hat in (("ln_ipi", ACT, "hat_ln_ipi"), ("ln_price", PRI, "hat_ln_price"),
                       ("ln_demand", DEM, "hat_ln_demand")):
        coefs, fitted = shared_fit(rows, y, xs)
        rows = rows.merge(fitted.rename(columns={"fit": hat}), on=KEYS, how="left")
        s[hat] = score(coefs, xs)
    s["level"] = np.exp(s.hat_ln_demand)
    want = s.groupby(["country", "scenario", "year"]).agg(
        demand_gwh=("level", lambda v: v.sum(min_count=1)), n_areas=("level", "count"), rows=("level", "size"))
    want["n_missing"] = want.pop("rows") - want.n_areas
    got = jobs.national_outlook(spark, sf001).toPandas()
    same(got, want.reset_index(), ["country", "scenario", "year"], ["demand_gwh", "n_areas", "n_missing"], 1e-5)
    assert (got.n_areas > 1).any()


def test_one_area_gets_its_own_forecast(spark, sf001, scenarios):
    areas = _read(sf001, "areas")
    alone = areas.groupby("country").filter(lambda g: len(g) == 1)[["area_code", "country"]]
    own = scenarios.merge(alone, on="area_code").assign(demand_gwh=lambda d: np.exp(d.hat_ln_demand))
    got = jobs.national_outlook(spark, sf001).toPandas()
    same(got[got.country.isin(alone.country)], own, ["country", "scenario", "year"], ["demand_gwh"], 1e-6)


def test_shared_slopes_without_a_solution(spark):
    rows = [("a", 1.0, 1.0), ("a", 2.0, 1.0), ("a", 4.0, 1.0), ("b", 1.0, 1.0), ("b", 2.0, 2.0),
            ("c", 1.0, 1.0), ("c", 3.0, 2.0), ("d", 0.0, 1.0), ("d", 2.0, 2.0), ("e", 1.0, None), ("f", 1.0, 1.0)]
    groups = spark.createDataFrame([("a", "flat"), ("b", "few"), ("c", "two"), ("d", "two"), ("e", "two")],
                                   "area_code string, country string")
    design = spark.createDataFrame(rows, "area_code string, y double, x double")
    got = {r.area_code: r for r in fit_shared_slopes(design, groups, "y", ["x"]).collect()}
    assert {k: r.status for k, r in got.items()} == {"a": "singular", "b": "insufficient", "c": "ok", "d": "ok"}
    assert got["a"].coef__x is None and got["b"].coef__const is None
    assert [got[k][f"coef__{t}"] for k in "cd" for t in ("x", "const")] == pytest.approx([2, -1, 2, -2])


def test_releases_replay_the_older_feed(spark, sf001):
    got = jobs.demand_forecast_revisions(spark, sf001).toPandas()
    macro = Tables(spark, sf001).macro_observations
    revised = got[got.previous_gwh.notna()]
    assert len(revised) and not got.duplicated([*SCEN, "released_at"]).any()
    np.testing.assert_allclose(revised.revision_pct, 100 * (revised.demand_gwh / revised.previous_gwh - 1))
    # an early release, one with a predecessor, and the last
    times = got.released_at.sort_values()
    for at in (times.iloc[0], revised.released_at.iloc[0], times.iloc[-1]):
        older = Tables(spark, sf001)
        older.macro_observations = macro.filter(F.col("last_update") <= F.lit(at))
        want = Chain(older, materialize=True).demand_forecast().filter("hat_ln_demand IS NOT NULL").withColumn(
            "demand_gwh", F.exp("hat_ln_demand")).toPandas()
        mine = got[got.released_at == at]
        same(mine, want.merge(mine[["area_code", "scenario"]].drop_duplicates()), SCEN, ["demand_gwh"])


def test_a_release_counts_until_the_next(spark):
    macro = spark.sql("""
        SELECT 'a' AS ref_area, ' gdp' AS measure, s AS scenario, y AS time_period, v AS obs_value, 0 AS unit_mult,
               timestamp(t) AS last_update
        FROM VALUES (NULL, 2020, 1.0, '2021-01-01'), (NULL, 2020, 2.0, '2023-01-01'), ('Base ', 2030, 5.0, '2022-01-01'),
                    ('base', 2030, NULL, '2023-01-01'), ('base', 2031, 7.0, '2024-01-01') AS (s, y, v, t)""")
    vintages = spark.sql("""SELECT 'a' AS area_code, timestamp(t) AS released_at, t AS vintage
                            FROM VALUES ('2022-01-01'), ('2023-01-01') AS (t)""")
    got = {(r.ref_area, r.time_period, r.obs_value) for r in known_at(macro, vintages).collect()}
    assert got == {("2022-01-01", 2020, 1.0), ("2022-01-01", 2030, 5.0), ("2023-01-01", 2020, 2.0),
                   ("2023-01-01", 2030, None)}
