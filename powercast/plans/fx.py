"""Exchange rates: annual means, gap-filled daily rates, currency conversion
and constant assumption paths for forecast horizons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powercast.plans.panel import PANEL_KEYS, clean_features

USD_PER_EUR = "USD_PER_EUR"


def annual_fx(fx_daily: DataFrame, series: str = USD_PER_EUR) -> DataFrame:
    """Mean of the non-NULL daily rates of one series per calendar year.

    The result has one row per year, so it is small whatever the feed size;
    joins against it are left to the planner, which broadcasts it once the
    aggregate's measured size is known.
    """
    return (fx_daily.filter(F.col("series_id") == series)
            .groupBy(F.year("obs_date").cast("int").alias("year"))
            .agg(F.avg("value").alias("fx"), F.count("value").cast("int").alias("n_days")))


ANNUAL_FX_SQL = """
select cast(year(obs_date) as integer) as year, avg(value) as fx,
       cast(count(value) as integer) as n_days
from fx_daily where series_id = 'USD_PER_EUR' group by 1
"""


def fx_filled_daily(fx_daily: DataFrame) -> DataFrame:
    """Every calendar day of each series between its first and last date, with
    the last known rate carried over gaps and NULL days.

    The day grid comes from ``sequence`` over each series' span; the carry
    runs in a window per series, whose length is bounded by its span in days.
    """
    span = fx_daily.groupBy("series_id").agg(F.min("obs_date").alias("_lo"),
                                             F.max("obs_date").alias("_hi"))
    days = span.select("series_id", F.explode(
        F.sequence("_lo", "_hi", F.expr("interval 1 day"))).alias("day"))
    obs = fx_daily.select("series_id", F.col("obs_date").alias("day"), F.col("value").alias("_v"))
    w = (Window.partitionBy("series_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, 0))
    return days.join(obs, on=["series_id", "day"], how="left").select(
        "series_id", "day", F.last("_v", ignorenulls=True).over(w).alias("rate"),
        F.col("_v").isNull().alias("filled"))


FX_FILLED_DAILY_SQL = """
with span as (select series_id, min(obs_date) lo, max(obs_date) hi from fx_daily group by 1),
days as (select series_id, cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as day
         from span),
j as (select d.series_id, d.day, f.value from days d left join fx_daily f
      on f.series_id = d.series_id and f.obs_date = d.day)
select series_id, day,
  last(value ignore nulls) over (partition by series_id order by day
      rows between unbounded preceding and current row) as rate,
  value is null as filled
from j
"""


def convert_currency(market_features: DataFrame, fx_by_year: DataFrame,
                     divide: bool = False) -> DataFrame:
    """Coal price per area and year with that year's rate applied.

    Multiplies by default, as the model definition does with a dollars per
    euro rate; ``divide=True`` converts dollar quotes to euros instead.
    """
    f = clean_features(market_features).select(*PANEL_KEYS, "coal_price")
    r = fx_by_year.select("year", "fx")
    conv = F.col("coal_price") / F.col("fx") if divide else F.col("coal_price") * F.col("fx")
    return f.join(r, on="year", how="left").select(
        *PANEL_KEYS, "coal_price", "fx", conv.alias("coal_eur"))


CONVERT_CURRENCY_SQL = """
with f as (select distinct * from market_features),
r as (select cast(year(obs_date) as integer) as year, avg(value) as fx
      from fx_daily where series_id = 'USD_PER_EUR' group by 1)
select f.area_code, f.year, f.coal_price, r.fx, f.coal_price * r.fx as coal_eur
from f left join r on r.year = f.year
"""


def assumption_path(scenario_features: DataFrame, value: float = 1.10,
                    first_year: int = 2025, last_year: int = 2035) -> DataFrame:
    """A constant rate for every area of the scenarios and every horizon year."""
    areas = scenario_features.select("area_code").distinct()
    return areas.select("area_code", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
                        .alias("year"), F.lit(value).alias("fx"))


ASSUMPTION_PATH_SQL = """
select area_code, cast(y as integer) as year, 1.10 as fx
from (select distinct area_code from scenario_features), unnest(range(2025, 2036)) t(y)
"""
