"""Monthly cross-border flow records: curation, signed flows, net exports, the
per-border balance as reported, and how the reports agree with each other and
with metered net positions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercast.functions.columns import norm_code
from powercast.plans.grid import NET, VALID_READINGS_SQL, valid_of, with_local_time

FLOW_COLUMNS = ["flow_id", "year", "month", "submitted_by", "border_with", "direction",
                "line_code", "value", "is_monthly_physical"]


def load_border_flows(raw: DataFrame) -> DataFrame:
    """One row per flow record with trimmed codes, a normalised direction
    ('Export', 'Import' or NULL) and a flag for monthly physical flows.

    Repeated ``flow_id`` rows are exact copies and are kept once; removing
    them as whole-row duplicates keeps the aggregate hash-based (string
    columns are grouping keys, not aggregation buffers).
    """
    d = norm_code("direction")
    return raw.distinct().select(
        "flow_id", "year", "month", F.trim("submitted_by").alias("submitted_by"),
        F.trim("border_with").alias("border_with"),
        F.when(d == "export", F.lit("Export")).when(d == "import", F.lit("Import"))
        .alias("direction"),
        "line_code", "value",
        ((norm_code("measure_time") == "monthly value")
         & (norm_code("measure_item") == "physical energy & power flows"))
        .alias("is_monthly_physical"))


LOAD_BORDER_FLOWS_SQL = """
select distinct flow_id, year, month, trim(submitted_by) as submitted_by,
  trim(border_with) as border_with,
  case lower(trim(direction)) when 'export' then 'Export' when 'import' then 'Import' end
    as direction,
  line_code, value,
  lower(trim(measure_time)) = 'monthly value'
    and lower(trim(measure_item)) = 'physical energy & power flows' as is_monthly_physical
from border_flows
"""


def signed_flows(curated: DataFrame) -> DataFrame:
    """Each monthly physical flow signed from both countries' side.

    Exports count positive for the reporter and negative for the neighbour,
    imports the other way round.  A record with the same country on both
    sides yields only the reporter's row.
    """
    f = curated.filter(F.col("is_monthly_physical") & F.col("direction").isNotNull())
    sign = F.when(F.col("direction") == "Export", F.lit(1.0)).otherwise(F.lit(-1.0))
    sides = F.filter(
        F.array(F.struct(F.col("submitted_by").alias("country"),
                         (sign * F.col("value")).alias("signed"), F.lit(True).alias("as_reporter")),
                F.struct(F.col("border_with").alias("country"),
                         (-sign * F.col("value")).alias("signed"),
                         F.lit(False).alias("as_reporter"))),
        lambda s: s["as_reporter"] | (F.col("border_with") != F.col("submitted_by")))
    return f.select("flow_id", "year", "month", F.inline(sides)).select(
        "flow_id", "country", "year", "month", "signed", "as_reporter")


SIGNED_FLOWS_SQL = f"""
with c as ({LOAD_BORDER_FLOWS_SQL}),
f as (select * from c where is_monthly_physical and direction is not null)
select flow_id, submitted_by as country, year, month,
  case when direction = 'Export' then value else -value end as signed, true as as_reporter
from f
union all
select flow_id, border_with, year, month,
  case when direction = 'Export' then -value else value end, false
from f where border_with <> submitted_by
"""


def net_exports(signed: DataFrame, first_year: int = 2014, last_year: int = 2018) -> DataFrame:
    """Annual net physical exports per country.  A border reported by both
    neighbours counts twice, as the source reports it."""
    s = signed.filter(F.col("year").between(first_year, last_year))
    return s.groupBy("country", "year").agg(
        F.coalesce(F.sum("signed"), F.lit(0.0)).alias("net_exports"),
        F.count(F.lit(1)).alias("n_records"))


NET_EXPORTS_SQL = f"""
with s as ({SIGNED_FLOWS_SQL})
select country, year, coalesce(sum(signed), 0) as net_exports, count(*) as n_records
from s where year between 2014 and 2018 group by 1, 2
"""


def border_balance(curated: DataFrame) -> DataFrame:
    """Exports and imports per reporter, neighbour and year, as reported."""
    f = curated.filter(F.col("is_monthly_physical"))
    return f.groupBy("submitted_by", "border_with", "year").agg(
        F.coalesce(F.sum(F.when(F.col("direction") == "Export", F.col("value"))), F.lit(0.0))
        .alias("exports"),
        F.coalesce(F.sum(F.when(F.col("direction") == "Import", F.col("value"))), F.lit(0.0))
        .alias("imports"),
        F.count(F.when(F.col("direction").isNull(), F.lit(1))).alias("n_unknown"))


BORDER_BALANCE_SQL = f"""
with c as ({LOAD_BORDER_FLOWS_SQL})
select submitted_by, border_with, year,
  coalesce(sum(case when direction = 'Export' then value end), 0) as exports,
  coalesce(sum(case when direction = 'Import' then value end), 0) as imports,
  count(*) filter (where direction is null) as n_unknown
from c where is_monthly_physical group by 1, 2, 3
"""


def reported_flows(curated: DataFrame) -> DataFrame:
    """Monthly physical flows between two countries with a known direction and value.

    ``net`` is positive for exports of the reporting country.
    """
    sign = F.when(F.col("direction") == "Export", F.lit(1.0)).otherwise(F.lit(-1.0))
    return curated.filter(F.col("is_monthly_physical") & F.col("direction").isNotNull()
                          & F.col("value").isNotNull() & (F.col("submitted_by") != F.col("border_with"))
                          ).withColumn("net", sign * F.col("value"))


def border_flow_match(curated: DataFrame) -> DataFrame:
    """Both neighbours' reports of each border and month, and one flow for the border.

    Flows are net and positive from ``country_a``, the first of the two in order
    of code points.  ``flow_gwh`` is the mean of both reports, or the only one, so
    no border counts twice.  One aggregate serves both sides.
    """
    a, b = F.least("submitted_by", "border_with"), F.greatest("submitted_by", "border_with")
    by_a = F.col("submitted_by") == a
    g = reported_flows(curated).groupBy(a.alias("country_a"), b.alias("country_b"), "year", "month").agg(
        F.sum(F.when(by_a, F.col("net"))).alias("a_report_gwh"),
        F.sum(F.when(~by_a, -F.col("net"))).alias("b_report_gwh"))
    ra, rb = F.col("a_report_gwh"), F.col("b_report_gwh")
    return g.select("*", (ra - rb).alias("gap_gwh"), F.coalesce((ra + rb) / 2, ra, rb).alias("flow_gwh"))


BORDER_FLOW_MATCH_SQL = f"""
with c as ({LOAD_BORDER_FLOWS_SQL}),
f as (select least(submitted_by, border_with) as country_a, greatest(submitted_by, border_with) as country_b,
        year, month, submitted_by < border_with as by_a,
        case when (direction = 'Export') = (submitted_by < border_with) then value else -value end as v
      from c where is_monthly_physical and direction is not null and value is not null
        and submitted_by <> border_with),
g as (select country_a, country_b, year, month, sum(v) filter (where by_a) as a_report_gwh,
        sum(v) filter (where not by_a) as b_report_gwh from f group by 1, 2, 3, 4)
select *, a_report_gwh - b_report_gwh as gap_gwh,
  coalesce((a_report_gwh + b_report_gwh) / 2, a_report_gwh, b_report_gwh) as flow_gwh from g
"""


def net_position_vs_flows(readings: DataFrame, zones: DataFrame, curated: DataFrame, first: str = "2014-01",
                          end: str = "2019-01", country: str | None = None) -> DataFrame:
    """Metered net position beside reported net exports per country and local month.

    Covers the months from ``first`` up to before ``end`` that have both.
    Positions are energy (GWh) over the country's zones; flows are the country's
    own reports.  ``metered_hours`` counts pairs of zone and UTC hour with a
    reading: months metered in part stay and are not scaled up.
    """
    def month(year, of_year):
        return year * 12 + of_year - 1

    low, high = (month(*map(int, m.split("-"))) for m in (first, end))
    start, stop = (datetime(m // 12, m % 12 + 1, 1, tzinfo=timezone.utc) for m in (low, high))
    day = timedelta(days=1)                                # local months begin within a day of UTC's
    if country is not None:
        zones, curated = zones.filter(F.col("country") == country), curated.filter(F.col("submitted_by") == country)
    valid = valid_of(readings, NET, start=start - day, end=stop + day).filter(F.col("value").isNotNull())
    local = with_local_time(valid, zones).join(zones.select("bidding_zone", "country"), on="bidding_zone")
    keys = ["country", "year", "month"]
    hourly = local.groupBy(
        "country", F.year("_local").alias("year"), F.month("_local").alias("month"), "bidding_zone",
        F.floor(F.unix_seconds("ts") / 3600).alias("hour")).agg(
        F.sum(F.col("value") * F.col("resolution_min") / 60000.0).alias("gwh"))
    metered = hourly.groupBy(*keys).agg(F.sum("gwh").alias("position_gwh"), F.count(F.lit(1)).alias("metered_hours"))
    reported = reported_flows(curated).groupBy(F.col("submitted_by").alias("country"), "year", "month").agg(
        F.sum("net").alias("flow_gwh"))
    at = month(F.col("year"), F.col("month"))
    return metered.join(reported, on=keys).filter((at >= low) & (at < high)).select(
        *keys, "position_gwh", "flow_gwh", (F.col("position_gwh") - F.col("flow_gwh")).alias("gap_gwh"),
        "metered_hours")


NET_POSITION_VS_FLOWS_SQL = f"""
with v as ({VALID_READINGS_SQL}),
m as (select z.country, timezone(z.time_zone, v.ts) as loc, v.* from v join bidding_zones z using (bidding_zone)
      where quantity = 'net_position' and value is not null),
p as (select country, cast(year(loc) as integer) as year, cast(month(loc) as integer) as month,
        sum(value * resolution_min / 60000.0) as position_gwh,
        count(distinct (bidding_zone, date_trunc('hour', ts))) as metered_hours from m group by 1, 2, 3),
c as ({LOAD_BORDER_FLOWS_SQL}),
f as (select submitted_by as country, year, month,
        sum(case when direction = 'Export' then value else -value end) as flow_gwh
      from c where is_monthly_physical and direction is not null and value is not null
        and submitted_by <> border_with group by 1, 2, 3)
select country, year, month, position_gwh, flow_gwh, position_gwh - flow_gwh as gap_gwh, metered_hours
from p join f using (country, year, month) where year between 2014 and 2018
"""
