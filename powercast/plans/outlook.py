"""The chained demand models and the outlook built from them.

Three log-linear least-squares models are fitted per area:

* activity: ``ln_ipi ~ 1 + gdp_growth + ln_gas + ln_co2 + d_break``
* price:    ``ln_price ~ 1 + ln_coal + ln_gas + ln_co2 + d_ln_coal``
* demand:   ``ln_demand ~ 1 + hat_ln_ipi + hat_ln_price + d_break``

where ``d_break`` is 1 from 2022 on, coal is converted with the year's
dollar-per-euro rate, and the demand model uses the first two models'
fitted logs (its standard errors ignore their uncertainty).  A fourth fit
adds ``ln_gas`` and ``ln_co2`` to the demand model to test for direct fuel
effects.  The scenarios are then scored through the same chain and joined
with the history into one long outlook table.

``Chain`` builds every intermediate once per job; with ``materialize`` the
panel, designs and model tables are checkpointed to the shared work folder,
so that each model is fitted once however many outputs use it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercast.functions.columns import break_dummy, norm_code, safe_exp, safe_log
from powercast.operators.regression import (
    complete_rows, condition_numbers, fit_ols, fit_statistics, model_terms, predict,
    residual_diagnostics, terms_of)
from powercast.plans import fx as fxp
from powercast.plans import macro as mp
from powercast.plans.panel import BREAK_YEAR, PANEL_KEYS, annual_panel, observed_from_panel
from powercast.session import materialize
from powercast.sources.tables import Tables

SCEN_KEYS = ["area_code", "scenario", "year"]


@dataclass(frozen=True)
class ModelSpec:
    name: str
    target: str
    regressors: tuple[str, ...]

    @property
    def terms(self) -> list[str]:
        return terms_of(self.regressors)


ACTIVITY = ModelSpec("activity", "ln_ipi", ("gdp_growth", "ln_gas", "ln_co2", "d_break"))
PRICE = ModelSpec("price", "ln_price", ("ln_coal", "ln_gas", "ln_co2", "d_ln_coal"))
DEMAND = ModelSpec("demand", "ln_demand", ("hat_ln_ipi", "hat_ln_price", "d_break"))
DEMAND_CONTROLS = ModelSpec("demand_controls", "ln_demand",
                            ("hat_ln_ipi", "hat_ln_price", "d_break", "ln_gas", "ln_co2"))
ALL_MODELS = (ACTIVITY, PRICE, DEMAND, DEMAND_CONTROLS)
CHAINED_MODELS = (ACTIVITY, PRICE, DEMAND)


def scenario_rows(scenario_features: DataFrame) -> DataFrame:
    """Scenario inputs with the scenario name trimmed and lower-cased, once
    per (area, scenario, year)."""
    s = scenario_features.withColumn("scenario", norm_code("scenario"))
    return s.dropDuplicates(SCEN_KEYS)


class Chain:
    """Intermediates of the outlook for one set of input tables."""

    def __init__(self, tables: Tables, materialize: bool = False,
                 fx_assumption: float = 1.10, break_year: int = BREAK_YEAR):
        self.t = tables
        self.materialize = materialize
        self.fx_assumption = fx_assumption
        self.break_year = break_year

    def _keep(self, key: str, build) -> DataFrame:
        def built():
            df = build()
            if self.materialize:
                df = materialize(df, key.replace(":", "_"))
            return df
        return self.t.memo(key, built)

    # -- inputs ---------------------------------------------------------
    def panel(self) -> DataFrame:
        return self._keep("panel", lambda: annual_panel(
            self.t.market_features, self.t.demand_targets, with_flag=True))

    def macro(self) -> DataFrame:
        return self._keep("macro", lambda: mp.load_macro_observations(
            self.t.macro_observations))

    def fx_by_year(self) -> DataFrame:
        return self.t.memo("fx_by_year", lambda: fxp.annual_fx(self.t.fx_daily))

    def scenarios(self) -> DataFrame:
        return self.t.memo("scenarios", lambda: scenario_rows(self.t.scenario_features))

    def gdp_series(self) -> DataFrame:
        return self.t.memo("gdp_series", lambda: mp.gdp_series(self.macro()))

    # -- designs --------------------------------------------------------
    def activity_design(self) -> DataFrame:
        def build():
            growth = mp.gdp_growth_history(self.macro())
            return self.panel().join(growth, on=PANEL_KEYS, how="left").select(
                *PANEL_KEYS, safe_log("production_index").alias("ln_ipi"), "gdp_growth",
                safe_log("gas_price").alias("ln_gas"), safe_log("co2_price").alias("ln_co2"),
                break_dummy("year", self.break_year).alias("d_break"))
        return self._keep("activity_design", build)

    def price_design(self) -> DataFrame:
        def build():
            p = self.panel().join(self.fx_by_year().select("year", "fx"), on="year", how="left")
            ln_coal = safe_log(F.col("coal_price") * F.col("fx"))
            return p.select(
                *PANEL_KEYS, safe_log("power_price").alias("ln_price"), ln_coal.alias("ln_coal"),
                safe_log("gas_price").alias("ln_gas"), safe_log("co2_price").alias("ln_co2"),
                F.when(F.col("year") >= self.break_year, ln_coal)
                .otherwise(F.when(ln_coal.isNotNull(), F.lit(0.0))).alias("d_ln_coal"))
        return self._keep("price_design", build)

    def benchmark_design(self) -> DataFrame:
        p = self.panel().join(self.fx_by_year().select("year", "fx"), on="year", how="left")
        return p.select(
            *PANEL_KEYS, safe_log("power_demand").alias("ln_demand"),
            safe_log("power_price").alias("ln_price"), safe_log("gas_price").alias("ln_gas"),
            safe_log("co2_price").alias("ln_co2"),
            safe_log(F.col("coal_price") * F.col("fx")).alias("ln_coal"),
            safe_log("production_index").alias("ln_ipi"))

    def joint_design(self) -> DataFrame:
        """The variables of all models side by side, per area and year."""
        activity = self.activity_design().select(*PANEL_KEYS, "gdp_growth", "d_break")
        price = self.price_design().select(*PANEL_KEYS, "d_ln_coal")
        return self.benchmark_design().join(activity, PANEL_KEYS).join(price, PANEL_KEYS)

    def fitted_first_stage(self, spec: ModelSpec, out: str) -> DataFrame:
        """In-sample fitted log of a first-stage model on its complete rows."""
        design = self.activity_design() if spec is ACTIVITY else self.price_design()
        rows = design.filter(complete_rows(spec.target, spec.regressors))
        scored = predict(rows, self.model(spec), spec.regressors, out, ["area_code"])
        return scored.select(*PANEL_KEYS, out)

    def demand_design(self) -> DataFrame:
        def build():
            p = self.panel().select(
                *PANEL_KEYS, safe_log("power_demand").alias("ln_demand"),
                break_dummy("year", self.break_year).alias("d_break"),
                safe_log("gas_price").alias("ln_gas"), safe_log("co2_price").alias("ln_co2"))
            ipi = self.fitted_first_stage(ACTIVITY, "hat_ln_ipi")
            price = self.fitted_first_stage(PRICE, "hat_ln_price")
            return p.join(ipi, on=PANEL_KEYS, how="left").join(
                price, on=PANEL_KEYS, how="left").select(
                *PANEL_KEYS, "ln_demand", "hat_ln_ipi", "hat_ln_price", "d_break",
                "ln_gas", "ln_co2")
        return self._keep("demand_design", build)

    def design(self, spec: ModelSpec) -> DataFrame:
        if spec is ACTIVITY:
            return self.activity_design()
        if spec is PRICE:
            return self.price_design()
        return self.demand_design()

    # -- models ---------------------------------------------------------
    def model(self, spec: ModelSpec) -> DataFrame:
        return self._keep(f"model:{spec.name}", lambda: fit_ols(
            self.design(spec), spec.target, spec.regressors, ["area_code"]))

    def terms(self, spec: ModelSpec) -> DataFrame:
        return model_terms(self.model(spec), spec.regressors, ["area_code"])

    def fitted(self, spec: ModelSpec) -> DataFrame:
        """(area_code, year, actual, fitted, residual) over the rows used in the
        fit of each area whose status is ok."""
        rows = self.design(spec).filter(complete_rows(spec.target, spec.regressors))
        scored = predict(rows, self.model(spec), spec.regressors, "fitted", ["area_code"])
        return scored.filter(F.col("fitted").isNotNull()).select(
            *PANEL_KEYS, F.col(spec.target).alias("actual"), "fitted",
            (F.col(spec.target) - F.col("fitted")).alias("residual"))

    # -- forecasts ------------------------------------------------------
    def activity_forecast(self) -> DataFrame:
        def build():
            s = self.scenarios().select(*SCEN_KEYS, "gas_price", "co2_price")
            g = self.gdp_series().select(*SCEN_KEYS, "gdp_growth")
            rows = s.join(g, on=SCEN_KEYS, how="left").select(
                *SCEN_KEYS, "gdp_growth", safe_log("gas_price").alias("ln_gas"),
                safe_log("co2_price").alias("ln_co2"), F.lit(1).alias("d_break"))
            out = predict(rows, self.model(ACTIVITY), ACTIVITY.regressors, "hat_ln_ipi",
                          ["area_code"])
            return out.select(*SCEN_KEYS, "hat_ln_ipi")
        return self.t.memo("activity_forecast", build)

    def price_forecast(self) -> DataFrame:
        def build():
            s = self.scenarios().select(*SCEN_KEYS, "coal_price", "gas_price", "co2_price")
            path = fxp.assumption_path(self.t.scenario_features, self.fx_assumption)
            ln_coal = safe_log(F.col("coal_price") * F.col("fx"))
            rows = s.join(path, on=PANEL_KEYS, how="left").select(
                *SCEN_KEYS, ln_coal.alias("ln_coal"), safe_log("gas_price").alias("ln_gas"),
                safe_log("co2_price").alias("ln_co2"), ln_coal.alias("d_ln_coal"))
            out = predict(rows, self.model(PRICE), PRICE.regressors, "hat_ln_price",
                          ["area_code"])
            return out.select(*SCEN_KEYS, "hat_ln_price")
        return self.t.memo("price_forecast", build)

    def demand_forecast(self) -> DataFrame:
        def build():
            rows = self.activity_forecast().join(self.price_forecast(), on=SCEN_KEYS,
                                                 how="left").withColumn("d_break", F.lit(1))
            out = predict(rows, self.model(DEMAND), DEMAND.regressors, "hat_ln_demand",
                          ["area_code"])
            return out.select(*SCEN_KEYS, "hat_ln_ipi", "hat_ln_price", "hat_ln_demand")
        return self._keep("demand_forecast", build)

    def scenario_drivers(self) -> DataFrame:
        """What moves the forecasts: GDP growth and logs of the fuel prices per scenario row."""
        growth = self.gdp_series().select(*SCEN_KEYS, "gdp_growth")
        return self.scenarios().join(growth, on=SCEN_KEYS, how="left").select(
            *SCEN_KEYS, "gdp_growth", safe_log("gas_price").alias("ln_gas"),
            safe_log("co2_price").alias("ln_co2"), safe_log("coal_price").alias("ln_coal"))

    # -- long tables ----------------------------------------------------
    def observed_series(self) -> DataFrame:
        return observed_from_panel(self.panel())

    def in_sample_series(self) -> DataFrame:
        a = self.fitted(ACTIVITY).select(*PANEL_KEYS, F.col("fitted").alias("_ipi"))
        p = self.fitted(PRICE).select(*PANEL_KEYS, F.col("fitted").alias("_price"))
        d = self.fitted(DEMAND).select(*PANEL_KEYS, F.col("fitted").alias("_demand"))
        j = a.join(p, on=PANEL_KEYS).join(d, on=PANEL_KEYS).select(
            *PANEL_KEYS, safe_exp("_ipi").alias("production_index"),
            safe_exp("_price").alias("power_price"), safe_exp("_demand").alias("power_demand"))
        long = j.unpivot(PANEL_KEYS, ["production_index", "power_price", "power_demand"],
                         "indicator", "value")
        return long.select(*PANEL_KEYS, "indicator", "value",
                           F.lit("prediction_in_sample").alias("label"),
                           F.lit("computed").alias("origin"))

    def forecast_series(self) -> DataFrame:
        f = self.demand_forecast().join(
            self.scenarios().select(*SCEN_KEYS, F.col("power_price").alias("_given")),
            on=SCEN_KEYS, how="left")
        rows = F.array(
            F.struct(F.lit("production_index").alias("indicator"), F.lit("computed").alias("origin"),
                     safe_exp("hat_ln_ipi").alias("value")),
            F.struct(F.lit("power_price").alias("indicator"), F.lit("computed").alias("origin"),
                     safe_exp("hat_ln_price").alias("value")),
            F.struct(F.lit("power_demand").alias("indicator"), F.lit("computed").alias("origin"),
                     safe_exp("hat_ln_demand").alias("value")),
            F.struct(F.lit("power_price").alias("indicator"), F.lit("given").alias("origin"),
                     F.col("_given").alias("value")))
        return f.select(*SCEN_KEYS, F.inline(rows)).select(
            *SCEN_KEYS, "indicator", "origin", "value",
            F.lit("prediction_out_of_sample").alias("label"))

    def outlook(self) -> DataFrame:
        hist = self.observed_series().unionByName(self.in_sample_series()).withColumn(
            "scenario", F.lit(None).cast("string"))
        cols = ["area_code", "scenario", "year", "indicator", "label", "origin", "value"]
        return hist.select(*cols).unionByName(self.forecast_series().select(*cols))

    # -- diagnostics ----------------------------------------------------
    def fit_statistics(self, spec: ModelSpec) -> DataFrame:
        st = fit_statistics(self.model(spec), len(spec.regressors), ["area_code"])
        return st.filter(F.col("status") == "ok").drop("status")

    def residual_diagnostics(self, spec: ModelSpec) -> DataFrame:
        return residual_diagnostics(self.fitted(spec), ["area_code"], "year")

    def stacked_fitted(self, specs) -> DataFrame:
        """Fitted rows of several models, tagged with the model name."""
        return union_models([tag_model(self.fitted(s), s) for s in specs])

    def stacked_diagnostics(self, specs) -> DataFrame:
        """Residual diagnostics of several models in one window and aggregate,
        keyed by (model, area_code)."""
        return residual_diagnostics(self.stacked_fitted(specs), ["model", "area_code"], "year")

    def condition(self, spec: ModelSpec) -> DataFrame:
        return condition_numbers(self.model(spec), spec.regressors, ["area_code"])


def tag_model(df: DataFrame, spec: ModelSpec) -> DataFrame:
    return df.select(F.lit(spec.name).alias("model"), "*")


def union_models(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ln(c: str) -> str:
    return f"case when {c} > 0 then ln({c}) end"


def _designs_sql():
    from powercast.plans.fx import ANNUAL_FX_SQL
    from powercast.plans.macro import GDP_GROWTH_HISTORY_SQL
    from powercast.plans.panel import ANNUAL_PANEL_SQL
    activity = f"""
with p as ({ANNUAL_PANEL_SQL}), g as ({GDP_GROWTH_HISTORY_SQL})
select p.area_code, p.year, {_ln('production_index')} as ln_ipi, g.gdp_growth,
  {_ln('gas_price')} as ln_gas, {_ln('co2_price')} as ln_co2,
  cast(p.year >= 2022 as integer) as d_break
from p left join g on g.area_code = p.area_code and g.year = p.year
"""
    coal = _ln("coal_price * r.fx")
    price = f"""
with p as ({ANNUAL_PANEL_SQL}), r as ({ANNUAL_FX_SQL})
select p.area_code, p.year, {_ln('power_price')} as ln_price, {coal} as ln_coal,
  {_ln('gas_price')} as ln_gas, {_ln('co2_price')} as ln_co2,
  case when p.year >= 2022 then {coal} when {coal} is not null then 0.0 end as d_ln_coal
from p left join r on r.year = p.year
"""
    bench = f"""
with p as ({ANNUAL_PANEL_SQL}), r as ({ANNUAL_FX_SQL})
select p.area_code, p.year, {_ln('power_demand')} as ln_demand, {_ln('power_price')} as ln_price,
  {_ln('gas_price')} as ln_gas, {_ln('co2_price')} as ln_co2, {coal} as ln_coal,
  {_ln('production_index')} as ln_ipi
from p left join r on r.year = p.year
"""
    return activity, price, bench


ACTIVITY_DESIGN_SQL, PRICE_DESIGN_SQL, BENCHMARK_DESIGN_SQL = _designs_sql()
