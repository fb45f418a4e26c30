"""The annual panel of areas and the descriptive jobs over it.

Industrial areas report annual prices (``market_features``) and annual
demand and activity (``demand_targets``).  Both feeds repeat rows and miss
some years; the panel keeps every target year and attaches the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercast.functions.columns import collapse_ws, names_with, norm_code
from powercast.operators.series import dedup_on, growth

PANEL_KEYS = ["area_code", "year"]
PRICES = ["power_price", "gas_price", "co2_price", "coal_price"]
TARGETS = ["power_demand", "production_index"]
BREAK_YEAR = 2022


def clean_features(market_features: DataFrame) -> DataFrame:
    return dedup_on(market_features, PANEL_KEYS)


def clean_targets(demand_targets: DataFrame) -> DataFrame:
    return dedup_on(demand_targets, PANEL_KEYS)


def annual_panel(market_features: DataFrame, demand_targets: DataFrame,
                 with_flag: bool = False) -> DataFrame:
    """One row per (area, year) of the targets, with that year's prices.

    Both sides are deduplicated on (area_code, year), which hash-partitions
    them on the join keys, so the left join reuses that partitioning.  With
    ``with_flag`` a column ``has_features`` tells whether the year had a
    feature row, so rows reported in both feeds can be taken from the panel.
    """
    f = clean_features(market_features).withColumn("has_features", F.lit(True))
    t = clean_targets(demand_targets)
    extra = [F.coalesce("has_features", F.lit(False)).alias("has_features")] if with_flag else []
    return t.join(f, on=PANEL_KEYS, how="left").select(*PANEL_KEYS, *PRICES, *TARGETS, *extra)


ANNUAL_PANEL_SQL = """
with f as (select distinct * from market_features),
     t as (select distinct * from demand_targets)
select t.area_code, t.year, f.power_price, f.gas_price, f.co2_price, f.coal_price,
       t.power_demand, t.production_index
from t left join f on f.area_code = t.area_code and f.year = t.year
"""


def both_reported(market_features: DataFrame, demand_targets: DataFrame) -> DataFrame:
    """(area, year) rows present in both feeds, deduplicated."""
    return clean_targets(demand_targets).join(clean_features(market_features),
                                              on=PANEL_KEYS, how="inner")


def observed_series(market_features: DataFrame, demand_targets: DataFrame) -> DataFrame:
    """History of price, demand and activity as long rows tagged observed/given."""
    return observed_from_panel(annual_panel(market_features, demand_targets, with_flag=True))


def observed_from_panel(flagged_panel: DataFrame) -> DataFrame:
    """Observed long rows from a panel carrying ``has_features``."""
    both = flagged_panel.filter("has_features")
    long = both.unpivot(PANEL_KEYS, ["power_price", "power_demand", "production_index"],
                        "indicator", "value")
    return long.select(*PANEL_KEYS, "indicator", "value",
                       F.lit("observed").alias("label"), F.lit("given").alias("origin"))


OBSERVED_SERIES_SQL = """
with f as (select distinct * from market_features),
     t as (select distinct * from demand_targets),
     b as (select t.area_code, t.year, f.power_price, t.power_demand, t.production_index
           from t join f on f.area_code = t.area_code and f.year = t.year)
select area_code, year, 'power_price' as indicator, power_price as value,
       'observed' as label, 'given' as origin from b
union all select area_code, year, 'power_demand', power_demand, 'observed', 'given' from b
union all select area_code, year, 'production_index', production_index, 'observed', 'given' from b
"""


def paired_series(market_features: DataFrame, demand_targets: DataFrame) -> DataFrame:
    """Demand beside each driver (power price, production index) per area and year."""
    both = both_reported(market_features, demand_targets)
    long = both.unpivot([*PANEL_KEYS, "power_demand"], ["power_price", "production_index"],
                        "driver", "driver_value")
    return long.select(*PANEL_KEYS, "driver", "driver_value", "power_demand")


PAIRED_SERIES_SQL = """
with f as (select distinct * from market_features),
     t as (select distinct * from demand_targets),
     b as (select t.area_code, t.year, f.power_price, t.power_demand, t.production_index
           from t join f on f.area_code = t.area_code and f.year = t.year)
select area_code, year, 'power_price' as driver, power_price as driver_value, power_demand from b
union all
select area_code, year, 'production_index', production_index, power_demand from b
"""


def growth_rates(demand_targets: DataFrame) -> DataFrame:
    """Year-on-year growth in percent of demand and production index per area."""
    t = clean_targets(demand_targets)
    g = growth(t, ["area_code"], "year",
               {"demand_growth": "power_demand", "ipi_growth": "production_index"}, 100.0)
    return g.select(*PANEL_KEYS, "demand_growth", "ipi_growth")


GROWTH_RATES_SQL = """
with t as (select distinct * from demand_targets),
p as (
  select area_code, year, power_demand, production_index,
    last(power_demand ignore nulls) over (partition by area_code order by year
        rows between unbounded preceding and 1 preceding) as pd_prev,
    last(production_index ignore nulls) over (partition by area_code order by year
        rows between unbounded preceding and 1 preceding) as pi_prev
  from t)
select area_code, year,
  case when power_demand is not null and pd_prev is not null and pd_prev <> 0
       then 100 * (power_demand / pd_prev - 1) end as demand_growth,
  case when production_index is not null and pi_prev is not null and pi_prev <> 0
       then 100 * (production_index / pi_prev - 1) end as ipi_growth
from p
"""


def regime_summary(panel: DataFrame, break_year: int = BREAK_YEAR) -> DataFrame:
    """Mean and sample std of demand, activity and price before and after the break."""
    regime = F.when(F.col("year") < break_year, F.lit(f"Pre-{break_year}")) \
        .otherwise(F.lit(f"{break_year}+"))
    aggs = []
    for c in ["power_demand", "production_index", "power_price"]:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    return panel.groupBy("area_code", regime.alias("regime")).agg(*aggs)


REGIME_SUMMARY_SQL = """
with f as (select distinct * from market_features),
     t as (select distinct * from demand_targets),
     p as (select t.*, f.power_price from t left join f
           on f.area_code = t.area_code and f.year = t.year)
select area_code, case when year < 2022 then 'Pre-2022' else '2022+' end as regime,
  avg(power_demand) as power_demand_mean, stddev_samp(power_demand) as power_demand_std,
  avg(production_index) as production_index_mean,
  stddev_samp(production_index) as production_index_std,
  avg(power_price) as power_price_mean, stddev_samp(power_price) as power_price_std
from p group by 1, 2
"""


def area_directory(areas: DataFrame, demand_targets: DataFrame) -> DataFrame:
    """Areas with normalised names, reporting span and whether still open."""
    span = demand_targets.groupBy("area_code").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return areas.join(span, on="area_code", how="left").select(
        "area_code", "bidding_zone", "sector", collapse_ws("area_name").alias("name"),
        "first_year", "last_year", F.col("closed_year").isNull().alias("is_open"))


AREA_DIRECTORY_SQL = """
select a.area_code, a.bidding_zone, a.sector,
  regexp_replace(trim(a.area_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
                 '\\s+', ' ', 'g') as name,
  s.first_year, s.last_year, a.closed_year is null as is_open
from areas a left join (select area_code, min(year) as first_year, max(year) as last_year
                        from demand_targets group by 1) s on s.area_code = a.area_code
"""


def sector_year_summary(areas: DataFrame, demand_targets: DataFrame) -> DataFrame:
    """Total demand and mean production index per sector, country and year.

    After deduplication an area has one row per year, so counting rows
    counts distinct areas without a distinct aggregate.
    """
    t = clean_targets(demand_targets)
    a = areas.select("area_code", "sector", "country")
    return t.join(a, on="area_code", how="inner").groupBy("sector", "country", "year").agg(
        F.sum("power_demand").alias("total_demand"),
        F.avg("production_index").alias("mean_ipi"),
        F.count(F.lit(1)).alias("n_areas"))


SECTOR_YEAR_SUMMARY_SQL = """
with t as (select distinct * from demand_targets)
select a.sector, a.country, t.year, sum(t.power_demand) as total_demand,
  avg(t.production_index) as mean_ipi, count(distinct t.area_code) as n_areas
from t join areas a on a.area_code = t.area_code
group by 1, 2, 3
"""


PANEL_NUMERIC = ["year", *PRICES, *TARGETS]
CORR_MEASURES = ["power_demand", "production_index", "power_price", "gas_price", "co2_price",
                 "coal_price"]


def describe_panel(panel: DataFrame) -> DataFrame:
    """Summary statistics of every numeric panel column, per area."""
    from powercast.operators.descriptives import describe
    return describe(panel, PANEL_NUMERIC, ["area_code"])


def describe_side_by_side(market_features: DataFrame, demand_targets: DataFrame) -> DataFrame:
    """Feature and target summaries, each over its own deduplicated rows,
    next to each other by statistic name, per area."""
    from powercast.operators.descriptives import describe_wide
    f = describe_wide(clean_features(market_features), ["year", *PRICES], ["area_code"],
                      {"year": "year_features"})
    t = describe_wide(clean_targets(demand_targets), ["year", *TARGETS], ["area_code"],
                      {"year": "year_targets"})
    return f.join(t, on=["area_code", "stat"], how="inner").select(
        "area_code", "stat", "year_features", *PRICES, "year_targets", *TARGETS)


def correlation_matrix(panel: DataFrame) -> DataFrame:
    """Pairwise Pearson correlations of six measures per area."""
    from powercast.operators.descriptives import correlations
    return correlations(panel, CORR_MEASURES, ["area_code"])


DESCRIBE_PANEL_SQL = f"""
with p as ({ANNUAL_PANEL_SQL}),
w as (select area_code, cast(year as double) as year, power_price, gas_price, co2_price,
        coal_price, power_demand, production_index from p),
l as (select * from w unpivot include nulls (v for column_name in (
        year, power_price, gas_price, co2_price, coal_price, power_demand, production_index)))
select area_code, column_name, count(v) as count, avg(v) as mean, stddev_samp(v) as std,
  min(v) as min, quantile_cont(v, 0.25) as q25, quantile_cont(v, 0.5) as median,
  quantile_cont(v, 0.75) as q75, max(v) as max
from l group by 1, 2
"""

CORRELATION_MATRIX_SQL = f"""
with p as ({ANNUAL_PANEL_SQL}),
l as (select * from (select area_code, year, power_demand, production_index, power_price,
                            gas_price, co2_price, coal_price from p)
      unpivot include nulls (v for col in (power_demand, production_index, power_price,
                                           gas_price, co2_price, coal_price))),
j as (select a.area_code, a.col as col_a, b.col as col_b, a.v as va, b.v as vb
      from l a join l b on a.area_code = b.area_code and a.year = b.year),
s as (select area_code, col_a, col_b,
        count(*) filter (where va is not null and vb is not null) as n_pairs,
        covar_pop(va, vb) as c,
        var_pop(va) filter (where vb is not null) as v1,
        var_pop(vb) filter (where va is not null) as v2
      from j group by 1, 2, 3),
r as (select *, case when n_pairs >= 2 and v1 > 0 and v2 > 0
                     then greatest(least(c / sqrt(v1 * v2), 1.0), -1.0) end as corr from s)
select area_code, col_a, col_b, corr, round_even(corr, 2) as corr_rounded, n_pairs from r
"""


def price_paths(market_features: DataFrame, scenario_features: DataFrame, part: str = "_price") -> DataFrame:
    """History and scenarios of every column whose name contains ``part``, as long rows.

    ``part`` is plain text and its case counts.  Exact repeats count once, and the
    scenario is NULL for history.  Columns are taken from both tables as they are,
    so a new price needs no change here.
    """
    keys = ["area_code", "scenario", "year"]
    both = []
    for table, scenario in ((market_features, F.lit(None).cast("string")),
                            (scenario_features, norm_code("scenario"))):
        found = names_with(table, part, keys)
        rows = table.select("area_code", scenario.alias("scenario"), "year",
                            *[F.col(f"`{c}`").cast("double").alias(c) for c in found])
        both.append(rows.unpivot(keys, found, "indicator", "value") if found else rows.limit(0).select(
            *keys, F.lit("").alias("indicator"), F.lit(0.0).alias("value")))
    return both[0].unionByName(both[1]).distinct()


PRICE_PATHS_SQL = """
with h as (select area_code, cast(null as varchar) as scenario, year, power_price, gas_price, co2_price, coal_price
           from market_features
           union all
           select area_code, lower(trim(scenario)), year, power_price, gas_price, co2_price, coal_price
           from scenario_features)
select distinct area_code, scenario, year, indicator, value
from (select * from h unpivot include nulls (value for indicator in (
        power_price, gas_price, co2_price, coal_price)))
"""
