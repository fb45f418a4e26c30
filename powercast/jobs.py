"""One job per query: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the input tables of ``tables_dir`` (one Parquet dataset per
table) and returns its result lazily, except where the job's purpose is to
write a table (curated loads, the outlook and its model report, the GDP
halves); those write below the shared work folder (``spark.checkpoint.dir``)
and return the written table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from powercast.plans import elasticities as el
from powercast.plans import flows as fl
from powercast.plans import fx as fxp
from powercast.plans import grid as gr
from powercast.plans import macro as mp
from powercast.plans import national as nt
from powercast.plans import panel as pn
from powercast.plans import reports as rp
from powercast.plans import revisions as rv
from powercast.plans.outlook import ACTIVITY, DEMAND, DEMAND_CONTROLS, PRICE, Chain
from powercast.session import output_path
from powercast.sources.tables import Tables, table_path
from powercast.streaming.grid import run_grid_stream


def _chain(spark: SparkSession, tables_dir: str, materialize: bool = True) -> Chain:
    """The model chain over one table folder.  Its shared intermediates (the
    panel, the designs, each fitted model, the demand forecast) are written
    once to the work folder, which cuts the lineage and keeps a query that
    needs them several times from recomputing the chain."""
    return Chain(Tables(spark, tables_dir), materialize=materialize)


def _out(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Output folder of a writing job, distinct per input folder."""
    slug = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, slug, name)


# -- panel and descriptives ---------------------------------------------------
def annual_panel(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return pn.annual_panel(t.market_features, t.demand_targets)


def describe_panel(spark, tables_dir):
    return pn.describe_panel(annual_panel(spark, tables_dir))


def describe_side_by_side(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return pn.describe_side_by_side(t.market_features, t.demand_targets)


def correlation_matrix(spark, tables_dir):
    return pn.correlation_matrix(annual_panel(spark, tables_dir))


def regime_summary(spark, tables_dir):
    return pn.regime_summary(annual_panel(spark, tables_dir))


def growth_rates(spark, tables_dir):
    return pn.growth_rates(Tables(spark, tables_dir).demand_targets)


def paired_series(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return pn.paired_series(t.market_features, t.demand_targets)


def observed_series(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return pn.observed_series(t.market_features, t.demand_targets)


def price_paths(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return pn.price_paths(t.market_features, t.scenario_features)


def sector_year_summary(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return pn.sector_year_summary(t.areas, t.demand_targets)


def area_directory(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return pn.area_directory(t.areas, t.demand_targets)


# -- exchange rates -----------------------------------------------------------
def annual_fx(spark, tables_dir):
    return fxp.annual_fx(Tables(spark, tables_dir).fx_daily)


def fx_filled_daily(spark, tables_dir):
    return fxp.fx_filled_daily(Tables(spark, tables_dir).fx_daily)


def convert_currency(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return fxp.convert_currency(t.market_features, fxp.annual_fx(t.fx_daily))


def assumption_path(spark, tables_dir):
    return fxp.assumption_path(Tables(spark, tables_dir).scenario_features)


# -- GDP ----------------------------------------------------------------------
def load_macro_observations(spark, tables_dir):
    return mp.load_macro_observations(Tables(spark, tables_dir).macro_observations)


def gdp_observed(spark, tables_dir):
    return mp.gdp_observed(load_macro_observations(spark, tables_dir))


def gdp_projected(spark, tables_dir):
    return mp.gdp_projected(load_macro_observations(spark, tables_dir))


def gdp_series(spark, tables_dir):
    """Splice, compute growth, save both halves, return the saved series."""
    path = _out(spark, tables_dir, "gdp_series")
    mp.write_gdp_halves(mp.gdp_series(load_macro_observations(spark, tables_dir)), path)
    return spark.read.parquet(path).select("area_code", "scenario", "year", "gdp",
                                           "gdp_growth", "segment")


def gdp_revisions(spark, tables_dir):
    return mp.gdp_revisions(Tables(spark, tables_dir).macro_observations)


# -- designs and models -------------------------------------------------------
def activity_design(spark, tables_dir):
    return _chain(spark, tables_dir).activity_design()


def price_design(spark, tables_dir):
    return _chain(spark, tables_dir).price_design()


def benchmark_design(spark, tables_dir):
    return _chain(spark, tables_dir).benchmark_design()


def demand_design(spark, tables_dir):
    return _chain(spark, tables_dir).demand_design()


def activity_model(spark, tables_dir):
    return _chain(spark, tables_dir).terms(ACTIVITY)


def price_model(spark, tables_dir):
    return _chain(spark, tables_dir).terms(PRICE)


def demand_model(spark, tables_dir):
    return _chain(spark, tables_dir).terms(DEMAND)


def demand_model_controls(spark, tables_dir):
    return _chain(spark, tables_dir).terms(DEMAND_CONTROLS)


def pooled_activity_model(spark, tables_dir):
    return rp.pooled_activity_model(_chain(spark, tables_dir))


def demand_iv_model(spark, tables_dir):
    return el.demand_iv_model(_chain(spark, tables_dir))


def break_year_scan(spark, tables_dir):
    return el.break_year_scan(_chain(spark, tables_dir))


def price_elasticity_by_zone(spark, tables_dir):
    c = _chain(spark, tables_dir)
    return el.price_elasticity_by_zone(c, c.t.areas)


def ols_fitted(spark, tables_dir):
    return rp.ols_fitted(_chain(spark, tables_dir))


def ols_fit_statistics(spark, tables_dir):
    return rp.ols_fit_statistics(_chain(spark, tables_dir))


def residual_normality(spark, tables_dir):
    return rp.residual_normality(_chain(spark, tables_dir))


def durbin_watson(spark, tables_dir):
    return rp.durbin_watson(_chain(spark, tables_dir))


def condition_number(spark, tables_dir):
    return rp.condition_number(_chain(spark, tables_dir))


def model_report(spark, tables_dir):
    """Write the long model report and return it."""
    path = _out(spark, tables_dir, "model_report")
    rp.model_report(_chain(spark, tables_dir)).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def elasticities(spark, tables_dir):
    c = _chain(spark, tables_dir)
    return rp.elasticities(c, c.t.areas)


def model_status(spark, tables_dir):
    c = _chain(spark, tables_dir)
    return rp.model_status(c, c.t.areas)


def chain_vs_benchmark(spark, tables_dir):
    return rp.chain_vs_benchmark(_chain(spark, tables_dir))


def rolling_origin_backtest(spark, tables_dir):
    return rp.rolling_origin_backtest(_chain(spark, tables_dir))


# -- forecasts and the outlook ------------------------------------------------
def activity_forecast(spark, tables_dir):
    return _chain(spark, tables_dir).activity_forecast()


def price_forecast(spark, tables_dir):
    return _chain(spark, tables_dir).price_forecast()


def demand_forecast(spark, tables_dir):
    return _chain(spark, tables_dir).demand_forecast().select(
        "area_code", "scenario", "year", "hat_ln_demand")


def demand_forecast_intervals(spark, tables_dir):
    return el.demand_forecast_intervals(_chain(spark, tables_dir))


def demand_change_drivers(spark, tables_dir):
    return el.demand_change_drivers(_chain(spark, tables_dir))


def in_sample_series(spark, tables_dir):
    return _chain(spark, tables_dir).in_sample_series()


def forecast_series(spark, tables_dir):
    return _chain(spark, tables_dir).forecast_series()


def demand_outlook(spark, tables_dir):
    """Run the whole chain with each model fitted once, write the outlook and
    the model report beside it, and return the written outlook."""
    chain = _chain(spark, tables_dir)
    out = _out(spark, tables_dir, "demand_outlook")
    chain.outlook().write.mode("overwrite").parquet(f"{out}/outlook")
    rp.model_report(chain).write.mode("overwrite").parquet(f"{out}/model_report")
    return spark.read.parquet(f"{out}/outlook")


def distinct_indicators(spark, tables_dir):
    return rp.distinct_indicators(_chain(spark, tables_dir).outlook())


def series_traces(spark, tables_dir):
    return rp.series_traces(_chain(spark, tables_dir).outlook())


def mape_by_indicator(spark, tables_dir):
    return rp.mape_by_indicator(_chain(spark, tables_dir))


def scenario_comparison(spark, tables_dir):
    return rp.scenario_comparison(_chain(spark, tables_dir))


def zone_outlook(spark, tables_dir):
    c = _chain(spark, tables_dir)
    return rp.zone_outlook(c, c.t.areas)


def sector_outlook(spark, tables_dir):
    c = _chain(spark, tables_dir)
    return rp.sector_outlook(c, c.t.areas)


def national_outlook(spark, tables_dir):
    tables = Tables(spark, tables_dir)
    return nt.national_outlook(nt.NationalChain(tables, tables.areas, materialize=True))


def demand_forecast_revisions(spark, tables_dir):
    return rv.demand_forecast_revisions(Tables(spark, tables_dir))


def power_cost_outlook(spark, tables_dir):
    c = _chain(spark, tables_dir)
    return rp.power_cost_outlook(c, c.t.areas)


# -- border flows -------------------------------------------------------------
def load_border_flows(spark, tables_dir):
    """Normalise the flow records, write them and return the written table."""
    path = _out(spark, tables_dir, "border_flows")
    fl.load_border_flows(Tables(spark, tables_dir).border_flows).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path).select(*fl.FLOW_COLUMNS)


def _flows(spark, tables_dir):
    return fl.load_border_flows(Tables(spark, tables_dir).border_flows)


def signed_flows(spark, tables_dir):
    return fl.signed_flows(_flows(spark, tables_dir))


def net_exports(spark, tables_dir):
    return fl.net_exports(fl.signed_flows(_flows(spark, tables_dir)))


def border_balance(spark, tables_dir):
    return fl.border_balance(_flows(spark, tables_dir))


def border_flow_match(spark, tables_dir):
    return fl.border_flow_match(_flows(spark, tables_dir))


def net_position_vs_flows(spark, tables_dir):
    return fl.net_position_vs_flows(*_grid(spark, tables_dir), _flows(spark, tables_dir))


# -- grid readings ------------------------------------------------------------
def load_grid_readings(spark, tables_dir):
    """Curate the raw feed into the readings table (rerun overwrites)."""
    out = _out(spark, tables_dir, "grid_readings")
    gr.load_grid_readings(Tables(spark, tables_dir).grid_readings, f"{out}/curated",
                          f"{out}/rejected")
    return gr.read_curated(spark, f"{out}/curated")


def _grid(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return t.grid_readings, t.bidding_zones


def scan_time_range(spark, tables_dir):
    return gr.scan_time_range(_grid(spark, tables_dir)[0])


def net_position_annual(spark, tables_dir):
    return gr.net_position_annual(*_grid(spark, tables_dir))


def align_price_load(spark, tables_dir):
    return gr.align_price_load(_grid(spark, tables_dir)[0])


def max_day_spread(spark, tables_dir):
    return gr.max_day_spread(*_grid(spark, tables_dir))


def daily_zone_stats(spark, tables_dir):
    return gr.daily_zone_stats(*_grid(spark, tables_dir))


def hourly_price_profile(spark, tables_dir):
    return gr.hourly_price_profile(*_grid(spark, tables_dir))


def zone_price_coupling(spark, tables_dir):
    return gr.zone_price_coupling(_grid(spark, tables_dir)[0])


def zone_hourly_outlook(spark, tables_dir):
    return gr.zone_hourly_outlook(zone_outlook(spark, tables_dir), gr.load_profile(*_grid(spark, tables_dir)))


def load_weighted_price(spark, tables_dir):
    return gr.load_weighted_price(*_grid(spark, tables_dir))


def negative_price_hours(spark, tables_dir):
    return gr.negative_price_hours(*_grid(spark, tables_dir))


def approx_price_quantiles(spark, tables_dir):
    return gr.approx_price_quantiles(*_grid(spark, tables_dir))


def resample_hourly(spark, tables_dir):
    return gr.resample_hourly(_grid(spark, tables_dir)[0])


def completeness_report(spark, tables_dir):
    return gr.completeness_report(_grid(spark, tables_dir)[0])


def late_arrival_report(spark, tables_dir):
    return gr.late_arrival_report(_grid(spark, tables_dir)[0])


def correction_audit(spark, tables_dir):
    return gr.correction_audit(_grid(spark, tables_dir)[0])


def grid_validation_report(spark, tables_dir):
    return gr.grid_validation_report(_grid(spark, tables_dir)[0])


def zone_demand_share(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return gr.zone_demand_share(t.grid_readings, t.bidding_zones, t.areas, t.demand_targets)


# -- streaming ----------------------------------------------------------------
def _stream(spark, tables_dir, name):
    return run_grid_stream(spark, table_path(tables_dir, "grid_readings"), _out(spark, tables_dir, name))


def stream_grid_upsert(spark, tables_dir):
    """Consume the readings table as a stream into the curated table."""
    return _stream(spark, tables_dir, "stream_grid_upsert").curated()


def stream_zone_hourly(spark, tables_dir):
    """Consume the readings stream and return its hourly zone means."""
    return _stream(spark, tables_dir, "stream_zone_hourly").hourly()
