"""Queries that SQL can state exactly, against DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from powercast import jobs
from powercast.plans import flows, fx, grid, macro, outlook, panel
from tests.oracle import assert_same_rows, duck

CASES = {
    "annual_panel": (jobs.annual_panel, panel.ANNUAL_PANEL_SQL),
    "observed_series": (jobs.observed_series, panel.OBSERVED_SERIES_SQL),
    "paired_series": (jobs.paired_series, panel.PAIRED_SERIES_SQL),
    "growth_rates": (jobs.growth_rates, panel.GROWTH_RATES_SQL),
    "regime_summary": (jobs.regime_summary, panel.REGIME_SUMMARY_SQL),
    "area_directory": (jobs.area_directory, panel.AREA_DIRECTORY_SQL),
    "sector_year_summary": (jobs.sector_year_summary, panel.SECTOR_YEAR_SUMMARY_SQL),
    "annual_fx": (jobs.annual_fx, fx.ANNUAL_FX_SQL),
    "fx_filled_daily": (jobs.fx_filled_daily, fx.FX_FILLED_DAILY_SQL),
    "convert_currency": (jobs.convert_currency, fx.CONVERT_CURRENCY_SQL),
    "assumption_path": (jobs.assumption_path, fx.ASSUMPTION_PATH_SQL),
    "load_macro_observations": (jobs.load_macro_observations, macro.LOAD_MACRO_OBSERVATIONS_SQL),
    "gdp_observed": (jobs.gdp_observed, macro.GDP_OBSERVED_SQL),
    "gdp_projected": (jobs.gdp_projected, macro.GDP_PROJECTED_SQL),
    "load_border_flows": (jobs.load_border_flows, flows.LOAD_BORDER_FLOWS_SQL),
    "signed_flows": (jobs.signed_flows, flows.SIGNED_FLOWS_SQL),
    "net_exports": (jobs.net_exports, flows.NET_EXPORTS_SQL),
    "border_balance": (jobs.border_balance, flows.BORDER_BALANCE_SQL),
    "zone_price_coupling": (jobs.zone_price_coupling, grid.ZONE_PRICE_COUPLING_SQL),
    "border_flow_match": (jobs.border_flow_match, flows.BORDER_FLOW_MATCH_SQL),
    "net_position_vs_flows": (jobs.net_position_vs_flows, flows.NET_POSITION_VS_FLOWS_SQL),
    "price_paths": (jobs.price_paths, panel.PRICE_PATHS_SQL),
    "load_grid_readings": (jobs.load_grid_readings, grid.VALID_READINGS_SQL),
    "scan_time_range": (jobs.scan_time_range, grid.SCAN_TIME_RANGE_SQL),
    "net_position_annual": (jobs.net_position_annual, grid.NET_POSITION_ANNUAL_SQL),
    "align_price_load": (jobs.align_price_load, grid.ALIGN_PRICE_LOAD_SQL),
    "daily_zone_stats": (jobs.daily_zone_stats, grid.DAILY_ZONE_STATS_SQL),
    "hourly_price_profile": (jobs.hourly_price_profile, grid.HOURLY_PRICE_PROFILE_SQL),
    "negative_price_hours": (jobs.negative_price_hours, grid.NEGATIVE_PRICE_HOURS_SQL),
    "resample_hourly": (jobs.resample_hourly, grid.RESAMPLE_HOURLY_SQL),
    "late_arrival_report": (jobs.late_arrival_report, grid.LATE_ARRIVAL_REPORT_SQL),
    "correction_audit": (jobs.correction_audit, grid.CORRECTION_AUDIT_SQL),
    "completeness_report": (jobs.completeness_report, grid.COMPLETENESS_REPORT_SQL),
    "load_weighted_price": (jobs.load_weighted_price, grid.LOAD_WEIGHTED_PRICE_SQL),
    "max_day_spread": (jobs.max_day_spread, grid.MAX_DAY_SPREAD_SQL),
    "describe_panel": (jobs.describe_panel, panel.DESCRIBE_PANEL_SQL),
    "correlation_matrix": (jobs.correlation_matrix, panel.CORRELATION_MATRIX_SQL),
    "gdp_series": (jobs.gdp_series, macro.GDP_SERIES_SQL),
    "gdp_revisions": (jobs.gdp_revisions, macro.GDP_REVISIONS_SQL),
    "activity_design": (jobs.activity_design, outlook.ACTIVITY_DESIGN_SQL),
    "price_design": (jobs.price_design, outlook.PRICE_DESIGN_SQL),
    "benchmark_design": (jobs.benchmark_design, outlook.BENCHMARK_DESIGN_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), duck(tables_dir, sql))
