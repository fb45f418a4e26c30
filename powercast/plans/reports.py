"""Reports over the fitted chain: inference tables, diagnostics, monitoring,
accuracy scores, scenario and zone roll-ups, chart data and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercast.operators.regression import (
    TERM_STATS, complete_rows, fit_ols, model_terms, predict)
from powercast.plans.outlook import (
    ACTIVITY, ALL_MODELS, CHAINED_MODELS, DEMAND, PANEL_KEYS, PRICE, SCEN_KEYS, Chain, tag_model,
    union_models)
from powercast.session import materialize

MODEL_LEVEL_STATS = ("n_obs", "r2", "adj_r2", "f_value", "f_p_value", "log_lik", "aic", "bic",
                     "dw", "skew", "kurtosis", "jb", "jb_p_value", "omnibus",
                     "omnibus_p_value", "cond")


def ols_fitted(chain: Chain) -> DataFrame:
    return chain.stacked_fitted(CHAINED_MODELS)


def ols_fit_statistics(chain: Chain) -> DataFrame:
    return union_models([tag_model(chain.fit_statistics(s), s) for s in ALL_MODELS])


def residual_normality(chain: Chain) -> DataFrame:
    return chain.stacked_diagnostics(CHAINED_MODELS).drop("dw")


def durbin_watson(chain: Chain) -> DataFrame:
    return chain.stacked_diagnostics(CHAINED_MODELS).select("model", "area_code", "dw")


def condition_number(chain: Chain) -> DataFrame:
    return union_models([tag_model(chain.condition(s), s) for s in ALL_MODELS])


def model_report(chain: Chain) -> DataFrame:
    """Every model's coefficients, fit statistics and diagnostics as one long
    table of (model, area_code, term, statistic, value).

    Model-level rows are built once for all models: the fit statistics and
    condition numbers are projections of the model tables, and the residual
    diagnostics run as one window and aggregate over the stacked residuals.
    """
    coef = union_models([tag_model(chain.terms(s), s) for s in ALL_MODELS]).unpivot(
        ["model", "area_code", "term"], list(TERM_STATS), "statistic", "value")
    stats = union_models([tag_model(chain.fit_statistics(s), s) for s in ALL_MODELS]).select(
        "model", "area_code", F.col("n_obs").cast("double").alias("n_obs"), "r2", "adj_r2",
        "f_value", "f_p_value", "log_lik", "aic", "bic")
    diag = chain.stacked_diagnostics(ALL_MODELS).select(
        "model", "area_code", "dw", "skew", "kurtosis", "jb", "jb_p_value", "omnibus",
        "omnibus_p_value")
    cond = union_models([tag_model(chain.condition(s), s) for s in ALL_MODELS]).select(
        "model", "area_code", "cond")
    level = stats.join(diag, on=["model", "area_code"], how="left").join(
        cond, on=["model", "area_code"], how="left")
    long = level.unpivot(["model", "area_code"], list(MODEL_LEVEL_STATS), "statistic", "value")
    return coef.select("model", "area_code", "term", "statistic", "value").unionByName(
        long.select("model", "area_code", F.lit("").alias("term"), "statistic", "value"))


def elasticities(chain: Chain, areas: DataFrame) -> DataFrame:
    """Demand elasticities to activity and price, with 95% intervals, per area."""
    t = chain.terms(DEMAND).filter(F.col("status") == "ok")

    def pick(term: str, col: str) -> F.Column:
        return F.max(F.when(F.col("term") == term, F.col(col)))

    e = t.groupBy("area_code").agg(
        pick("hat_ln_ipi", "estimate").alias("ipi_elasticity"),
        pick("hat_ln_ipi", "ci_low").alias("ipi_ci_low"),
        pick("hat_ln_ipi", "ci_high").alias("ipi_ci_high"),
        pick("hat_ln_price", "estimate").alias("price_elasticity"),
        pick("hat_ln_price", "ci_low").alias("price_ci_low"),
        pick("hat_ln_price", "ci_high").alias("price_ci_high"))
    a = areas.select("area_code", "bidding_zone", "sector")
    return e.join(a, on="area_code", how="left").select(
        "area_code", "bidding_zone", "sector", "ipi_elasticity", "ipi_ci_low", "ipi_ci_high",
        "price_elasticity", "price_ci_low", "price_ci_high")


def model_status(chain: Chain, areas: DataFrame) -> DataFrame:
    """Fit status of every area under every model, 'no_rows' without design rows."""
    names = F.array(*[F.lit(s.name) for s in ALL_MODELS])
    grid = areas.select("area_code").distinct().select(F.explode(names).alias("model"),
                                                       "area_code")
    fits = union_models([tag_model(chain.model(s).select("area_code", "status", "n_obs",
                                                         "n_dropped"), s) for s in ALL_MODELS])
    return grid.join(fits, on=["model", "area_code"], how="left").select(
        "model", "area_code", F.coalesce("status", F.lit("no_rows")).alias("status"),
        F.coalesce("n_obs", F.lit(0)).alias("n_obs"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"))


def pooled_activity_model(chain: Chain) -> DataFrame:
    """One activity model over all areas' complete rows, no area effects."""
    model = fit_ols(chain.activity_design(), ACTIVITY.target, ACTIVITY.regressors)
    t = model_terms(model, ACTIVITY.regressors)
    return t.select("term", *TERM_STATS, F.col("n_obs").cast("long").alias("n_obs"))


def rolling_origin_backtest(chain: Chain, first_origin: int = 2019, last_origin: int = 2023,
                            last_year: int = 2024) -> DataFrame:
    """Refit the activity model per area on the years up to each origin and
    score its forecasts of the later history.

    Each design row is copied to the origins whose training window holds it
    (at most one copy per origin), and the fits run as one grouped job keyed
    by (area, origin).
    """
    spec = ACTIVITY
    d = chain.activity_design().filter(complete_rows(spec.target, spec.regressors))
    origins = F.sequence(F.greatest(F.col("year"), F.lit(first_origin)), F.lit(last_origin))
    train = d.filter(F.col("year") <= last_origin).select("*", F.explode(origins).alias("origin"))
    model = fit_ols(train, spec.target, spec.regressors, ["area_code", "origin"])
    test_origins = F.sequence(F.lit(first_origin), F.least(F.col("year") - 1, F.lit(last_origin)))
    test = d.filter((F.col("year") > first_origin) & (F.col("year") <= last_year)).select(
        "*", F.explode(test_origins).alias("origin"))
    scored = predict(test, model, spec.regressors, "_hat", ["area_code", "origin"])
    scored = scored.filter(F.col("_hat").isNotNull())
    panel = chain.panel().select(*PANEL_KEYS, F.col("production_index").alias("actual"))
    out = scored.select(*PANEL_KEYS, "origin", F.exp("_hat").alias("predicted")).join(
        panel, on=PANEL_KEYS, how="left")
    ape = F.when(F.col("actual") != 0,
                 100 * F.abs(F.col("actual") - F.col("predicted")) / F.col("actual"))
    return out.select("area_code", "origin", "year", "actual", "predicted", ape.alias("ape"))


def mape_by_indicator(chain: Chain) -> DataFrame:
    """In-sample MAPE of each indicator per area.

    Observed and fitted rows are paired on (area, indicator, year).  A zero
    observed value stops the job with an error, as a percentage error is
    undefined there; a NULL observed value makes the area's score NULL.
    """
    obs = chain.observed_series().select("area_code", "indicator", "year",
                                         F.col("value").alias("_obs"))
    fit = chain.in_sample_series().select("area_code", "indicator", "year",
                                          F.col("value").alias("_fit"))
    pairs = obs.join(fit, on=["area_code", "indicator", "year"], how="inner")
    ape = F.when(F.col("_obs") == 0, F.raise_error(F.lit(
        "MAPE is undefined: an observed value is 0"))).otherwise(
        F.abs((F.col("_obs") - F.col("_fit")) / F.col("_obs")))
    agg = pairs.groupBy("area_code", "indicator").agg(
        F.avg(ape).alias("_m"), F.count(F.lit(1)).cast("int").alias("n_pairs"),
        F.count(F.when(F.col("_obs").isNull(), F.lit(1))).alias("_nulls"))
    return agg.select("area_code", "indicator",
                      F.when(F.col("_nulls") == 0, 100 * F.col("_m")).alias("mape"), "n_pairs")


def distinct_indicators(outlook: DataFrame) -> DataFrame:
    return outlook.groupBy("indicator").agg(F.count(F.lit(1)).alias("n_rows"))


def series_traces(outlook: DataFrame) -> DataFrame:
    """One year-ordered trace of (year, value) points per outlook series.

    A trace holds one series of one area (a few dozen points), so it is
    collected within its group after a shuffle on the series key.
    """
    keys = ["area_code", "scenario", "indicator", "label", "origin"]
    pts = F.array_sort(F.collect_list(F.struct("year", "value")))
    return outlook.groupBy(*keys).agg(pts.alias("points"))


def computed_demand(chain: Chain) -> DataFrame:
    return chain.forecast_series().filter(
        (F.col("indicator") == "power_demand") & (F.col("origin") == "computed")
    ).select(*SCEN_KEYS, F.col("value").alias("demand"))


def scenario_comparison(chain: Chain, reference: str = "reference") -> DataFrame:
    d = computed_demand(chain)
    ref = d.filter(F.col("scenario") == reference).select(
        "area_code", "year", F.col("demand").alias("reference_demand"))
    diff = F.col("demand") - F.col("reference_demand")
    return d.filter(F.col("scenario") != reference).join(ref, on=PANEL_KEYS, how="inner").select(
        *SCEN_KEYS, "demand", "reference_demand", diff.alias("diff"),
        F.when(F.col("reference_demand") != 0, 100 * diff / F.col("reference_demand"))
        .alias("pct_diff"))


def zone_outlook(chain: Chain, areas: DataFrame) -> DataFrame:
    d = computed_demand(chain).join(areas.select("area_code", "bidding_zone"), on="area_code",
                                    how="inner")
    return d.groupBy("bidding_zone", "scenario", "year").agg(
        F.sum("demand").alias("demand"),
        F.count("demand").cast("int").alias("n_areas"),
        F.count(F.when(F.col("demand").isNull(), F.lit(1))).cast("int").alias("n_missing"))


def sector_outlook(chain: Chain, areas: DataFrame) -> DataFrame:
    """Forecast demand per sector, country, scenario and year beside the last
    observed demand of the same areas, with growth from that level.

    The last observed level is the sum, over the sector's areas with a
    forecast, of each area's demand in its own latest reported year.
    """
    a = areas.select("area_code", "sector", "country")
    panel = chain.panel().filter(F.col("power_demand").isNotNull())
    last = panel.groupBy("area_code").agg(
        F.max_by("power_demand", "year").alias("last_demand"),
        F.max("year").alias("last_year"))
    d = computed_demand(chain).join(a, on="area_code", how="inner").join(
        last, on="area_code", how="left")
    g = d.groupBy("sector", "country", "scenario", "year").agg(
        F.sum("demand").alias("forecast_demand"),
        F.sum(F.when(F.col("demand").isNotNull(), F.col("last_demand"))).alias("last_observed"),
        F.max("last_year").alias("last_observed_year"),
        F.count("demand").cast("int").alias("n_areas"))
    return g.select("sector", "country", "scenario", "year", "forecast_demand", "last_observed",
                    "last_observed_year", "n_areas",
                    F.when(F.col("last_observed") != 0,
                           100 * (F.col("forecast_demand") / F.col("last_observed") - 1))
                    .alias("growth_pct"))


def power_cost_outlook(chain: Chain, areas: DataFrame) -> DataFrame:
    """Yearly power cost of industry per sector and country, observed and per scenario.

    An area's cost is its demand times its price, formed before summing, so the
    mean price is weighted by demand.  Forecasts use the computed price, not the
    one a scenario supplies.  Areas without demand or price do not count.
    """
    keys = ["area_code", "scenario", "year"]
    observed = chain.observed_series().withColumn("scenario", F.lit(None).cast("string"))
    computed = chain.forecast_series().filter(F.col("origin") == "computed")
    both = observed.select(*keys, "indicator", "value").unionByName(computed.select(*keys, "indicator", "value"))

    def of(indicator):
        return F.max(F.when(F.col("indicator") == indicator, F.col("value")))

    counting = both.groupBy(*keys).agg(of("power_demand").alias("demand"), of("power_price").alias("price")).filter(
        "demand IS NOT NULL AND price IS NOT NULL")
    g = counting.join(areas.select("area_code", "sector", "country"), on="area_code").groupBy(
        "sector", "country", "scenario", "year").agg(
        F.sum("demand").alias("demand_gwh"), (F.sum(F.col("demand") * F.col("price")) / 1000).alias("cost_meur"),
        F.count(F.lit(1)).alias("n_areas"))
    return g.select("sector", "country", "scenario", "year", "demand_gwh", "cost_meur",
                    F.when(F.col("demand_gwh") != 0, 1000 * F.col("cost_meur") / F.col("demand_gwh")).alias("mean_price"),
                    "n_areas")


BENCHMARK_REGRESSORS = ("ln_price", "ln_gas", "ln_co2", "ln_coal", "ln_ipi")


def chain_vs_benchmark(chain: Chain) -> DataFrame:
    """Predictions of each year's demand by models that never saw that year.

    The chained models and the one-stage benchmark are refitted per area without
    one year and applied to it.  A row is copied to the other years of its area,
    of which there are few, and all refits run as one grouped job each.
    """
    keys = ["area_code", "out"]
    known = chain.panel().filter(F.col("power_demand") > 0).select(*PANEL_KEYS, F.col("power_demand").alias("demand_gwh"))
    outs = known.select("area_code", F.col("year").alias("out"))

    def without_one(design: DataFrame) -> DataFrame:
        return design.join(outs, on="area_code").filter("year != out")

    def fitted(design: DataFrame, target: str, regressors, name: str) -> tuple[DataFrame, DataFrame]:
        """Fitted values of the rows used and the prediction of the year left out."""
        rows = without_one(design)
        model = materialize(fit_ols(rows, target, regressors, keys), f"without-one-{name}")
        used = predict(rows.filter(complete_rows(target, regressors)), model, regressors, name, keys)
        unseen = predict(design.withColumn("out", F.col("year")), model, regressors, name, keys)
        return used.select(*PANEL_KEYS, "out", name), unseen.select(*PANEL_KEYS, name)

    ipi, new_ipi = fitted(chain.activity_design(), ACTIVITY.target, ACTIVITY.regressors, "hat_ln_ipi")
    price, new_price = fitted(chain.price_design(), PRICE.target, PRICE.regressors, "hat_ln_price")
    own = chain.benchmark_design().join(chain.activity_design().select(*PANEL_KEYS, "d_break"), on=PANEL_KEYS)
    rows = without_one(own).join(ipi, [*PANEL_KEYS, "out"], "left").join(price, [*PANEL_KEYS, "out"], "left")
    demand = fit_ols(rows, DEMAND.target, DEMAND.regressors, keys)
    unseen = own.join(new_ipi, PANEL_KEYS).join(new_price, PANEL_KEYS).withColumn("out", F.col("year"))
    chained = predict(unseen, demand, DEMAND.regressors, "chain", keys).select(*PANEL_KEYS, "chain")
    _, benchmark = fitted(chain.benchmark_design(), DEMAND.target, BENCHMARK_REGRESSORS, "benchmark")
    both = known.join(chained, PANEL_KEYS).join(benchmark, PANEL_KEYS).withColumns(
        {f"{c}_gwh": F.exp(c) for c in ("chain", "benchmark")})
    errors = [(100 * F.abs(F.col(f"{c}_gwh") - F.col("demand_gwh")) / F.col("demand_gwh")).alias(f"{c}_error_pct")
              for c in ("chain", "benchmark")]
    return both.select(*PANEL_KEYS, "demand_gwh", "chain_gwh", "benchmark_gwh", *errors)
