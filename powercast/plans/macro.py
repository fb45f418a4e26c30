"""GDP from the statistical feed: curated latest releases, observed and
projected series, the spliced series with growth across the seam, and the
revisions between releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powercast.functions.columns import norm_code, pct_change
from powercast.operators.series import last_known_before

HISTORY_END = 2024
MACRO_KEYS = ["ref_area", "scenario", "time_period"]


def _gdp_rows(macro: DataFrame) -> DataFrame:
    """GDP rows with the scenario as a trimmed lower-case code (NULL for
    observations) and the value scaled to euros."""
    return macro.filter(F.upper(F.trim("measure")) == "GDP").select(
        "ref_area", norm_code("scenario").alias("scenario"), "time_period", "obs_value",
        "unit_mult", "obs_status", "last_update",
        (F.col("obs_value") * F.pow(F.lit(10.0), F.col("unit_mult"))).alias("value"))


def load_macro_observations(macro: DataFrame) -> DataFrame:
    """Latest release of every GDP observation and projection, in euros.

    One hash aggregate per (area, scenario, period): the winning row is the
    one with the latest ``last_update``, then a non-NULL value, then the
    larger value; exact repeats cannot change it.  ``n_releases`` counts the
    distinct release times.
    """
    g = _gdp_rows(macro)
    win = F.max_by(F.struct("value", "obs_status", "last_update"),
                   F.struct("last_update", F.col("obs_value").isNotNull(), "obs_value"))
    return g.groupBy(*MACRO_KEYS).agg(
        win.alias("_w"), F.count_distinct("last_update").cast("int").alias("n_releases")
    ).select(*MACRO_KEYS, "_w.value", "_w.obs_status", "_w.last_update", "n_releases")


LOAD_MACRO_OBSERVATIONS_SQL = """
with g as (
  select distinct ref_area, lower(trim(scenario)) as scenario, time_period, obs_value,
    obs_value * power(10.0, unit_mult) as value, obs_status, last_update
  from macro_observations where upper(trim(measure)) = 'GDP'),
r as (
  select *, row_number() over (partition by ref_area, scenario, time_period
     order by last_update desc, (obs_value is not null) desc, obs_value desc nulls last) as rn,
   count(distinct last_update) over (partition by ref_area, scenario, time_period) as nr
  from g)
select ref_area, scenario, time_period, value, obs_status, last_update,
       cast(nr as integer) as n_releases
from r where rn = 1
"""


def gdp_observed(curated: DataFrame) -> DataFrame:
    """Observed GDP in euros per area and year (latest release)."""
    return curated.filter(F.col("scenario").isNull()).select(
        F.col("ref_area").alias("area_code"), F.col("time_period").alias("year"),
        F.col("value").alias("gdp"))


def gdp_projected(curated: DataFrame, scenario: str = "reference",
                  cutoff: int = HISTORY_END) -> DataFrame:
    """Projected GDP of one scenario after the cutoff year, per area."""
    return curated.filter((F.col("scenario") == scenario.strip().lower())
                          & (F.col("time_period") > cutoff)).select(
        F.col("ref_area").alias("area_code"), F.col("time_period").alias("year"),
        F.col("value").alias("gdp"))


def gdp_series(curated: DataFrame, cutoff: int = HISTORY_END) -> DataFrame:
    """Observed GDP up to the cutoff spliced with each projection scenario after
    it, per area, with growth over the last known earlier value.

    Growth is taken after splicing and without rebasing, so the first
    projected year is compared with the last observed one.
    """
    obs = gdp_observed(curated).filter(F.col("year") <= cutoff)
    proj = curated.filter(F.col("scenario").isNotNull())
    scen = proj.select(F.col("ref_area").alias("area_code"), "scenario").distinct()
    hist = obs.join(scen, on="area_code", how="inner")
    fut = proj.filter(F.col("time_period") > cutoff).select(
        F.col("ref_area").alias("area_code"), "scenario", F.col("time_period").alias("year"),
        F.col("value").alias("gdp"))
    spliced = hist.select("area_code", "scenario", "year", "gdp").unionByName(fut)
    prev = last_known_before("gdp", ["area_code", "scenario"], "year")
    return spliced.select(
        "area_code", "scenario", "year", "gdp", pct_change(F.col("gdp"), prev).alias("gdp_growth"),
        F.when(F.col("year") <= cutoff, F.lit("history")).otherwise(F.lit("forecast"))
        .alias("segment"))


def gdp_growth_history(curated: DataFrame, cutoff: int = HISTORY_END) -> DataFrame:
    """Observed GDP growth per area and year up to the cutoff.

    Up to the cutoff the spliced series does not depend on the scenario, so
    the history is computed once rather than once per scenario.
    """
    obs = gdp_observed(curated).filter(F.col("year") <= cutoff)
    prev = last_known_before("gdp", ["area_code"], "year")
    return obs.select("area_code", "year", pct_change(F.col("gdp"), prev).alias("gdp_growth"))


def write_gdp_halves(series: DataFrame, path: str, fmt: str = "parquet",
                     sep: str = ",") -> None:
    """Save the history and forecast halves as separate partitions.

    ``fmt`` is ``parquet`` or ``csv``; CSV halves carry a header, for
    spreadsheet users downstream.
    """
    w = series.write.mode("overwrite").partitionBy("segment")
    if fmt == "csv":
        w.option("header", True).option("sep", sep).csv(path)
    elif fmt == "parquet":
        w.parquet(path)
    else:
        raise ValueError(f"unsupported format: {fmt}")


def gdp_revisions(macro: DataFrame) -> DataFrame:
    """Latest versus previous release of each projected GDP value.

    Releases are first reduced to one row per (key, release time) with the
    same tie rule as the curated table, then the two latest are compared in
    a window per key, which holds one key's releases only.
    """
    g = _gdp_rows(macro).filter(F.col("scenario").isNotNull())
    per_release = g.groupBy(*MACRO_KEYS, "last_update").agg(
        F.max_by("value", F.struct(F.col("obs_value").isNotNull(), "obs_value")).alias("value"))
    w = Window.partitionBy(*MACRO_KEYS).orderBy(F.col("last_update").desc())
    ranked = per_release.select("*", F.row_number().over(w).alias("_rn"))
    two = ranked.filter(F.col("_rn") <= 2).groupBy(*MACRO_KEYS).agg(
        F.max(F.when(F.col("_rn") == 1, F.col("value"))).alias("latest_value"),
        F.max(F.when(F.col("_rn") == 2, F.col("value"))).alias("previous_value"),
        F.max("_rn").alias("_k"))
    rev = F.col("latest_value") - F.col("previous_value")
    return two.filter(F.col("_k") >= 2).select(
        *MACRO_KEYS, "latest_value", "previous_value", rev.alias("revision"),
        F.when(F.col("previous_value") != 0, 100 * rev / F.col("previous_value"))
        .alias("pct_revision"))


GDP_OBSERVED_SQL = f"""
with c as ({LOAD_MACRO_OBSERVATIONS_SQL})
select ref_area as area_code, time_period as year, value as gdp from c where scenario is null
"""

GDP_PROJECTED_SQL = f"""
with c as ({LOAD_MACRO_OBSERVATIONS_SQL})
select ref_area as area_code, time_period as year, value as gdp from c
where scenario = 'reference' and time_period > 2024
"""

GDP_SERIES_SQL = f"""
with c as ({LOAD_MACRO_OBSERVATIONS_SQL}),
obs as (select ref_area as area_code, time_period as year, value as gdp from c
        where scenario is null and time_period <= 2024),
sc as (select distinct ref_area as area_code, scenario from c where scenario is not null),
u as (select o.area_code, s.scenario, o.year, o.gdp from obs o join sc s using (area_code)
      union all
      select ref_area, scenario, time_period, value from c
      where scenario is not null and time_period > 2024),
w as (select *, last(gdp ignore nulls) over (partition by area_code, scenario order by year
        rows between unbounded preceding and 1 preceding) as prev from u)
select area_code, scenario, year, gdp,
  case when gdp is not null and prev is not null and prev <> 0 then gdp / prev - 1 end
    as gdp_growth,
  case when year <= 2024 then 'history' else 'forecast' end as segment
from w
"""

GDP_REVISIONS_SQL = """
with g as (
  select distinct ref_area, lower(trim(scenario)) as scenario, time_period, obs_value,
    obs_value * power(10.0, unit_mult) as value, last_update
  from macro_observations
  where upper(trim(measure)) = 'GDP' and scenario is not null),
r as (select ref_area, scenario, time_period, last_update,
        arg_max_null(value, ((obs_value is not null), obs_value)) as value
      from g group by 1, 2, 3, 4),
k as (select *, row_number() over (partition by ref_area, scenario, time_period
                                   order by last_update desc) as rn from r),
t as (select ref_area, scenario, time_period,
        max(value) filter (where rn = 1) as latest_value,
        max(value) filter (where rn = 2) as previous_value, max(rn) as k
      from k where rn <= 2 group by 1, 2, 3)
select ref_area, scenario, time_period, latest_value, previous_value,
  latest_value - previous_value as revision,
  case when previous_value <> 0 then 100 * (latest_value - previous_value) / previous_value
  end as pct_revision
from t where k >= 2
"""

GDP_GROWTH_HISTORY_SQL = f"""
with c as ({LOAD_MACRO_OBSERVATIONS_SQL}),
o as (select ref_area as area_code, time_period as year, value as gdp from c
      where scenario is null and time_period <= 2024),
w as (select *, last(gdp ignore nulls) over (partition by area_code order by year
        rows between unbounded preceding and 1 preceding) as prev from o)
select area_code, year,
  case when gdp is not null and prev is not null and prev <> 0 then gdp / prev - 1 end
    as gdp_growth
from w
"""
