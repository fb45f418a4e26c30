"""Intraday grid readings: curation of the raw feed and the zone analytics.

The raw feed resends readings (same ``reading_id``) and corrects intervals
(a new ``reading_id`` for the same series and start, received later).  The
valid reading of an interval is the one received last, ties going to the
larger id.  A series is known by its earliest received reading: readings of
another quantity, unit or resolution are rejected and count nowhere.  Every
analytic below starts from the valid readings; filters on quantity and time
reach the raw rows, so that the scan can skip row groups.  Local calendars come
from each zone's IANA time zone.

The analytics take either the raw feed or the curated table written by
``load_grid_readings`` (see ``valid_of``): at scale, curate once and point
the analytics at the curated table, whose zone partitions prune on read.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from powercast.functions.columns import local_wallclock, utc_wallclock
from powercast.session import materialize

PRICE, LOAD, NET = "day_ahead_price", "actual_load", "net_position"
INTERVAL = ["series_code", "ts"]
CURATED_COLUMNS = ["series_code", "ts", "bidding_zone", "quantity", "unit", "resolution_min",
                   "value", "received_at", "reading_id", "n_versions"]


#: What all readings of a series have in common.
KIND = ["quantity", "unit", "resolution_min"]


# Version order within an interval packed into one exact decimal: receipt
# time in microseconds times 2^64, plus the reading id shifted by 2^63 to be
# non-negative.  A missing receipt time takes the far past or far future.
_ID_SPAN, _ID_SHIFT, _NO_RECEIPT_US = 2 ** 64, 2 ** 63, 2 ** 62
_ORDER_TYPE = T.DecimalType(38, 0)


def version_order(missing_receipt_first: bool = True) -> Column:
    """(received_at, reading_id) as one number that sorts like the pair.

    ``max_by``/``min_by`` over a decimal keep the aggregates hash-based with
    map-side combining; ordering by a struct would force a sort-based
    aggregate.  A reading without a receipt time sorts before all others
    (or after, for ``missing_receipt_first=False``).
    """
    missing = -_NO_RECEIPT_US if missing_receipt_first else _NO_RECEIPT_US
    us = F.coalesce(F.unix_micros("received_at"), F.lit(missing)).cast(_ORDER_TYPE)
    rid = F.col("reading_id").cast(_ORDER_TYPE) + F.lit(Decimal(_ID_SHIFT))
    return us * F.lit(Decimal(_ID_SPAN)) + rid


def unusual_series(raw: DataFrame) -> DataFrame:
    """Kinds and zones of the series that come in more than one, written once.

    A row per series, zone and kind (quantity, unit, resolution), with ``foreign``
    true for every kind but that of the series' earliest received reading.  The
    feed is reduced to a few rows per series before the shuffle, and series with
    one kind and zone, normally all of them, have no row here.
    """
    kinds = raw.groupBy("series_code", "bidding_zone", *KIND).agg(
        F.min(version_order(missing_receipt_first=False)).alias("earliest"))
    series = Window.partitionBy("series_code")
    kind = F.struct(*KIND)
    found = kinds.select(
        "series_code", "bidding_zone", *KIND, F.count(F.lit(1)).over(series).alias("several"),
        (kind != F.first(kind).over(series.orderBy("earliest", *KIND))).alias("foreign"))
    return materialize(found.filter("several > 1").drop("several"), "unusual-series")


def _same_kind(a: str, b: str) -> Column:
    """Null-safe equality of series and kind."""
    same = F.lit(True)
    for c in ["series_code", *KIND]:
        same = same & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return same


def without_foreign(raw: DataFrame, unusual: DataFrame) -> DataFrame:
    """The readings that agree with their series."""
    return raw.alias("r").join(unusual.filter("foreign").alias("u"), _same_kind("r", "u"), "left_anti")


def _per_interval(unusual: DataFrame) -> tuple[list[str], list[str]]:
    """Grouping keys and payload of an interval.

    Strings as keys keep the aggregates hash-based.  The zone is a key unless
    some series really changes its zone.
    """
    moving = not unusual.filter("not foreign").groupBy("series_code").count().filter("count > 1").isEmpty()
    zone = ["bidding_zone"]
    return [*INTERVAL, *KIND, *([] if moving else zone)], ["value", "received_at", "reading_id", *(zone if moving else [])]


def _latest(payload: list[str]) -> list[Column]:
    """Aggregates that take the latest reading's columns."""
    k = version_order()
    return [F.max_by(c, k).alias(c) for c in payload]


def distinct_readings(raw: DataFrame) -> DataFrame:
    """One row per reading id.

    Resends are exact copies, so grouping by every column keeps one of each;
    the partial aggregate collapses copies map-side, before the shuffle, so
    even a reading resent as a large share of the feed never lands whole in
    one task.  Strings are grouping keys, so the aggregate stays hash-based.
    """
    return raw.groupBy(*INTERVAL, "bidding_zone", *KIND, "received_at", "reading_id").agg(
        F.max("value").alias("value"))


def valid_readings(raw: DataFrame, few_copies: bool = False) -> DataFrame:
    """One row per (series_code, ts): the valid reading and ``n_versions``.

    The latest ``received_at`` wins and ties go to the larger reading id.
    Two hash aggregates, each combined map-side: the first collapses resent
    copies to one row per reading, the second keeps the largest
    (received_at, reading_id) per interval and counts the readings.  The
    result does not depend on row order, and resends never count as
    versions.

    With ``few_copies``, for readings stored without resent copies, the rows are
    moved to their interval once and both aggregates run there, which shuffles
    about a third as much.
    """
    unusual = unusual_series(raw)
    keys, payload = _per_interval(unusual)
    usable = without_foreign(raw, unusual)
    if few_copies:
        usable = usable.repartition(*INTERVAL)
    return distinct_readings(usable).groupBy(*keys).agg(
        *_latest(payload), F.count(F.lit(1)).cast("int").alias("n_versions")).select(*CURATED_COLUMNS)


def valid_of(readings: DataFrame, *quantities: str, zone: str | None = None,
             start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """The valid readings of either the raw feed or the curated table.

    Only those of some quantities, of one zone and from ``start`` up to before
    ``end``, if given.  The curated table (recognised by its ``n_versions``
    column) already holds one valid row per interval, so analytics over it skip
    the aggregates over the feed.  The raw feed is curated on the fly: a resent
    copy cannot change which reading is the latest, so one aggregate is enough.
    """
    def chosen(rows: DataFrame) -> DataFrame:
        if quantities:
            rows = rows.filter(F.col("quantity").isin(*quantities))
        if start is not None:
            rows = rows.filter(F.col("ts") >= F.lit(start))
        return rows if end is None else rows.filter(F.col("ts") < F.lit(end))

    if "n_versions" in readings.columns:
        valid = chosen(readings)
    else:
        unusual = unusual_series(readings)
        keys, payload = _per_interval(unusual)
        valid = without_foreign(chosen(readings), unusual).groupBy(*keys).agg(*_latest(payload))
    return valid if zone is None else valid.filter(F.col("bidding_zone") == zone)


def rejected_readings(raw: DataFrame, unusual: DataFrame | None = None) -> DataFrame:
    """The readings that contradict their series."""
    unusual = unusual_series(raw) if unusual is None else unusual
    return raw.alias("r").join(unusual.filter("foreign").alias("u"), _same_kind("r", "u"), "left_semi")


def load_grid_readings(raw: DataFrame, path: str, quarantine_path: str | None = None) -> None:
    """Write the curated readings table (overwriting any earlier run) and,
    optionally, the rows rejected as inconsistent with their series.

    The table is partitioned by zone so that zone filters prune files, and each
    file is in order of time so that a time range skips row groups.
    """
    valid_readings(raw).sortWithinPartitions("bidding_zone", "ts").write.mode("overwrite").partitionBy(
        "bidding_zone").parquet(path)
    if quarantine_path:
        rejected_readings(raw).write.mode("overwrite").parquet(quarantine_path)


def read_curated(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CURATED_COLUMNS)


_ACCEPTED_SQL = """
with d as (select distinct reading_id, series_code, bidding_zone, quantity, unit,
             resolution_min, ts, value, received_at from grid_readings),
k as (select *, first_value({'q': quantity, 'u': unit, 'r': resolution_min}) over (
        partition by series_code order by received_at, reading_id
        rows between unbounded preceding and unbounded following) as kind from d),
a as (select * exclude (kind) from k
      where {'q': quantity, 'u': unit, 'r': resolution_min} is not distinct from kind)
"""

VALID_READINGS_SQL = _ACCEPTED_SQL + """,
r as (select *, row_number() over (partition by series_code, ts
                                   order by received_at desc, reading_id desc) as rn,
             count(*) over (partition by series_code, ts) as nv
      from a)
select series_code, ts, bidding_zone, quantity, unit, resolution_min, value, received_at,
       reading_id, cast(nv as integer) as n_versions
from r where rn = 1
"""


def with_local_time(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach each reading's local wall-clock time (``_local``) from its zone.

    The zone table is a fixed list of bidding zones, so the planner
    broadcasts it and the readings are not shuffled for this join.
    """
    z = zones.select("bidding_zone", "time_zone")
    return readings.join(z, on="bidding_zone", how="inner").withColumn(
        "_local", local_wallclock("ts", F.col("time_zone")))


def scan_time_range(raw: DataFrame, zone: str = "DE_LU", quantity: str = PRICE,
                    start: str = "2020-01-01T00:00:00Z",
                    end: str = "2021-01-01T00:00:00Z") -> DataFrame:
    """Valid readings of one zone and quantity with ``start <= ts < end``."""
    return valid_of(raw, quantity, zone=zone, start=_instant(start), end=_instant(end)).select(
        "series_code", "ts", "value", "resolution_min")


def _instant(iso: str) -> datetime:
    """An ISO-8601 instant, independent of the session's time zone."""
    return datetime.fromisoformat(iso.replace("Z", "+00:00"))


def net_position_annual(raw: DataFrame, zones: DataFrame, zone: str | None = None,
                        start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Plain sum of net-position readings per zone and local calendar year."""
    v = with_local_time(valid_of(raw, NET, zone=zone, start=start, end=end), zones)
    return v.groupBy("bidding_zone", F.year("_local").alias("local_year")).agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("net_position"),
        F.count("value").alias("n_readings"))


def align_price_load(raw: DataFrame, zone: str | None = None,
                     start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Day-ahead price beside load per zone at identical instants.

    One aggregate per (zone, ts) instead of a join: the mean of the price
    series and the sum of the load series at that instant, kept where both
    quantities have a valid reading.
    """
    v = valid_of(raw, PRICE, LOAD, zone=zone, start=start, end=end)
    is_p, is_l = F.col("quantity") == PRICE, F.col("quantity") == LOAD
    g = v.groupBy("bidding_zone", "ts").agg(
        F.avg(F.when(is_p, F.col("value"))).alias("price"),
        F.sum(F.when(is_l, F.col("value"))).alias("load"),
        F.max(is_p).alias("_hp"), F.max(is_l).alias("_hl"))
    return g.filter(F.col("_hp") & F.col("_hl")).select("bidding_zone", "ts", "price", "load")


def max_day_spread(raw: DataFrame, zones: DataFrame, zone: str | None = None,
                   start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Largest daily high-low price spread per zone and local year, the local
    day it occurred on (earliest on ties) and the number of priced days."""
    a = with_local_time(align_price_load(raw, zone, start, end).filter(
        F.col("price").isNotNull()), zones)
    days = a.groupBy("bidding_zone", F.to_date("_local").alias("local_day")).agg(
        (F.max("price") - F.min("price")).alias("spread"))
    return days.groupBy("bidding_zone", F.year("local_day").alias("local_year")).agg(
        F.max("spread").alias("max_spread"),
        F.min_by("local_day", F.struct(-F.col("spread"), F.col("local_day")))
        .alias("max_spread_day"),
        F.count(F.lit(1)).alias("n_days"))


def daily_zone_stats(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Daily price range and mean and load energy (MWh) per zone and local day."""
    v = valid_of(raw, PRICE, LOAD).filter(F.col("value").isNotNull())
    v = with_local_time(v, zones)
    p = F.when(F.col("quantity") == PRICE, F.col("value"))
    energy = F.when(F.col("quantity") == LOAD, F.col("value") * F.col("resolution_min") / 60.0)
    return v.groupBy("bidding_zone", F.to_date("_local").alias("local_day")).agg(
        F.min(p).alias("price_min"), F.max(p).alias("price_max"), F.avg(p).alias("price_mean"),
        F.sum(energy).alias("load_mwh"))


def _valid_prices(raw: DataFrame, zones: DataFrame) -> DataFrame:
    v = valid_of(raw, PRICE).filter(F.col("value").isNotNull())
    return with_local_time(v, zones)


def hourly_price_profile(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean day-ahead price by local hour of day, per zone and local year."""
    v = _valid_prices(raw, zones)
    return v.groupBy("bidding_zone", F.year("_local").alias("local_year"),
                     F.hour("_local").alias("local_hour")).agg(
        F.avg("value").alias("mean_price"), F.count(F.lit(1)).alias("n_readings"))


def load_weighted_price(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Load-weighted and plain mean day-ahead price per zone and local year."""
    a = align_price_load(raw).filter(F.col("price").isNotNull() & F.col("load").isNotNull())
    a = with_local_time(a, zones)
    g = a.groupBy("bidding_zone", F.year("_local").alias("local_year")).agg(
        F.sum(F.col("price") * F.col("load")).alias("_pl"), F.sum("load").alias("_l"),
        F.avg("price").alias("base_price"), F.count(F.lit(1)).alias("n_pairs"))
    return g.select("bidding_zone", "local_year",
                    F.when(F.col("_l") != 0, F.col("_pl") / F.col("_l")).alias("weighted_price"),
                    "base_price", "n_pairs")


def zone_price_coupling(raw: DataFrame, limit: float = 1.0) -> DataFrame:
    """How closely the day-ahead prices of every two zones follow each other, per UTC year.

    Hours in which both have a price are compared; hours whose prices differ by
    less than ``limit`` count as converged.  The readings are first reduced to a
    price per zone and hour; an hour then has one row per pair of zones, and zones
    are few however many readings there are.
    """
    hour = F.floor(F.unix_seconds("ts") / 3600)
    hourly = valid_of(raw, PRICE).filter(F.col("value").isNotNull()).groupBy(
        "bidding_zone", hour.alias("hour"), F.year(utc_wallclock("ts")).alias("year")).agg(F.avg("value").alias("price"))
    hourly = materialize(hourly, "hourly-prices")
    a, b = (hourly.select("hour", "year", F.col("bidding_zone").alias(f"zone_{x}"), F.col("price").alias(x)) for x in "ab")
    gap = F.col("b") - F.col("a")
    varies = (F.var_pop("a") > 0) & (F.var_pop("b") > 0)
    return a.join(b, on=["hour", "year"]).filter("zone_a < zone_b").groupBy("zone_a", "zone_b", "year").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg(gap).alias("mean_gap"), F.avg(F.abs(gap)).alias("mean_abs_gap"),
        F.count_if(F.round(F.abs(gap), 6) < limit).alias("n_converged"),
        F.when(varies, F.corr("a", "b")).alias("correlation"))


def load_profile(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean metered load per zone, local month and hour of the day, for zones that have all 288 above zero."""
    v = with_local_time(valid_of(raw, LOAD).filter(F.col("value").isNotNull()), zones)
    mean = v.groupBy("bidding_zone", F.month("_local").alias("month"), F.hour("_local").alias("local_hour")).agg(
        F.avg("value").alias("load"))
    zone = Window.partitionBy("bidding_zone")
    return mean.select("*", F.count_if(F.col("load") > 0).over(zone).alias("_n")).filter("_n = 288").drop("_n")


def zone_hourly_outlook(zone_outlook: DataFrame, profile: DataFrame) -> DataFrame:
    """Each zone's forecast demand spread over months and hours of the day along its load profile.

    The parts of a zone, scenario and year add up to its demand.  Every day has
    24 hours.
    """
    rows = zone_outlook.filter("n_areas > 0").join(profile, on="bidding_zone")
    days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    weight = F.col("load") * days
    whole = F.sum(weight).over(Window.partitionBy("bidding_zone", "scenario", "year"))
    energy = F.col("demand") * weight / whole
    return rows.select("bidding_zone", "scenario", "year", "month", "local_hour", energy.alias("energy_gwh"),
                       (1000 * energy / days).alias("mean_mw"))


def negative_price_hours(raw: DataFrame, zones: DataFrame, high: float = 500.0) -> DataFrame:
    """Counts of negative and extreme day-ahead prices per zone and local year."""
    v = _valid_prices(raw, zones)
    return v.groupBy("bidding_zone", F.year("_local").alias("local_year")).agg(
        F.count(F.when(F.col("value") < 0, F.lit(1))).alias("n_negative"),
        F.count(F.when(F.col("value") > high, F.lit(1))).alias("n_high"),
        F.count(F.lit(1)).alias("n_total"), F.min("value").alias("min_price"),
        F.max("value").alias("max_price"))


def approx_price_quantiles(raw: DataFrame, zones: DataFrame,
                           pcts: tuple[int, ...] = (1, 5, 10, 25, 50, 75, 90, 95, 99),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate price percentiles per zone and local year (rank error at
    most n / accuracy) with the exact number of readings.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a hot zone-year never has to be sorted in one task.
    """
    v = _valid_prices(raw, zones)
    probs = F.array(*[F.lit(p / 100.0) for p in pcts])
    g = v.groupBy("bidding_zone", F.year("_local").alias("local_year")).agg(
        F.percentile_approx("value", probs, accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n_readings"))
    pct = F.array(*[F.lit(p) for p in pcts])
    return g.select("bidding_zone", "local_year", "n_readings",
                    F.inline(F.arrays_zip(pct.alias("pct"), F.col("_q").alias("price")))
                    ).select("bidding_zone", "local_year", F.col("pct").cast("int"), "price",
                             "n_readings")


def _epoch_s(c: str | Column) -> Column:
    return F.unix_seconds(F.col(c) if isinstance(c, str) else c)


def resample_hourly(raw: DataFrame) -> DataFrame:
    """Every series on a UTC hourly grid: mean of the hour's non-NULL values."""
    v = valid_of(raw)
    hour = F.timestamp_seconds(F.floor(_epoch_s("ts") / 3600) * 3600)
    # a series has one resolution
    g = v.groupBy("series_code", hour.alias("hour"), "resolution_min").agg(
        F.avg("value").alias("value"), F.count("value").cast("int").alias("n_values"))
    return g.select("series_code", "hour", "value", "n_values",
                    (F.col("n_values") * F.col("resolution_min") == 60).alias("complete"))


def completeness_report(raw: DataFrame) -> DataFrame:
    """Expected versus received intervals per series and UTC year, with the
    longest gap between consecutive received intervals.

    Expected counts are arithmetic on the series' regular grid from its first
    to its last interval.  Gaps come from a lag in a window per series and
    year, which holds at most one year of one series.  The readings are
    aggregated once, to one row per series and year; the series' span and
    the years without any reading (rows with nothing received) come from
    small windows over that table, so the readings are scanned once.
    """
    v = valid_of(raw).withColumn("year", F.year(utc_wallclock("ts")))
    w = Window.partitionBy("series_code", "year").orderBy("ts")
    gap = (_epoch_s("ts") - _epoch_s(F.lag("ts").over(w))) / 60 - F.col("resolution_min")
    per_year = v.select("series_code", "year", "ts", "resolution_min", "value",
                        gap.alias("_gap")).groupBy("series_code", "year").agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("missing_value"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("longest_gap_min"),
        F.min("ts").alias("_yfirst"), F.max("ts").alias("_ylast"),
        F.min_by("resolution_min", "ts").alias("_yres"))
    series = Window.partitionBy("series_code")
    spanned = per_year.select(
        "*", F.min("_yfirst").over(series).alias("_first"),
        F.max("_ylast").over(series).alias("_last"),
        F.min_by("_yres", "_yfirst").over(series).alias("_res"),
        F.lead("year").over(series.orderBy("year")).alias("_next"))
    # Each year with readings also stands for the empty years up to the next.
    rows = spanned.select(
        "*", F.explode(F.sequence("year", F.coalesce(F.col("_next") - 1, "year"))).alias("_y"))
    step = F.nullif(F.col("_res") * 60, F.lit(0))
    y0 = F.unix_seconds(F.to_utc_timestamp(F.make_timestamp_ntz(
        F.col("_y"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)), "UTC"))
    y1 = F.unix_seconds(F.to_utc_timestamp(F.make_timestamp_ntz(
        F.col("_y") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)), "UTC")) - 1
    first, last = _epoch_s("_first"), _epoch_s("_last")
    lo, hi = F.greatest(first, y0), F.least(last, y1)
    k_hi = F.floor((hi - first) / step)
    k_lo = F.ceil((lo - first) / step)
    expected = F.when(hi >= lo, F.greatest(k_hi - k_lo + 1, F.lit(0))).otherwise(F.lit(0))
    same = F.col("_y") == F.col("year")
    return rows.select(
        "series_code", F.col("_y").alias("year"), expected.cast("long").alias("expected"),
        *[F.when(same, F.col(c)).otherwise(F.lit(0)).cast("long").alias(c)
          for c in ("received", "missing_value", "longest_gap_min")])


def late_arrival_report(raw: DataFrame, late_after_min: float = 1440.0) -> DataFrame:
    """Arrival delay of every distinct reading per zone, quantity and UTC month.

    Resent copies are collapsed to one row per reading (map-side, before the
    shuffle), then readings are counted per interval, then per month.  Each
    interval has exactly one first-received reading, so the readings that
    are not first are the readings minus the intervals; no step holds a
    whole zone-month in one task before its partial aggregate.
    """
    month = F.to_date(F.date_trunc("month", utc_wallclock("ts")))
    keys = ["bidding_zone", "quantity", "month", *INTERVAL]
    per_reading = raw.select(*keys[:2], month.alias("month"), *INTERVAL, "received_at",
                             "reading_id").distinct()
    lag = (_epoch_s("received_at") - _epoch_s("ts")) / 60.0
    per_interval = per_reading.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(lag > late_after_min, F.lit(1))).alias("_late"),
        F.max(lag).alias("_max"))
    g = per_interval.groupBy("bidding_zone", "quantity", "month").agg(
        F.sum("_n").alias("n_readings"), F.sum("_late").alias("n_late"),
        F.floor(F.max("_max")).cast("long").alias("max_lag_min"),
        F.count(F.lit(1)).alias("_intervals"))
    return g.select("bidding_zone", "quantity", "month", "n_readings", "n_late", "max_lag_min",
                    (F.col("n_readings") - F.col("_intervals")).alias("n_corrections"))


def correction_audit(raw: DataFrame) -> DataFrame:
    """Every corrected interval with its first and final reading.

    The first reading is the earliest received (ties: smaller id), the final
    one the valid reading; both come from the same two hash aggregates as
    the valid readings.
    """
    last, first = version_order(), version_order(missing_receipt_first=False)
    g = distinct_readings(without_foreign(raw, unusual_series(raw))).groupBy(*INTERVAL).agg(
        F.min_by("value", first).alias("first_value"),
        F.min_by("received_at", first).alias("first_received"),
        F.max_by("value", last).alias("final_value"),
        F.max_by("received_at", last).alias("final_received"),
        F.count(F.lit(1)).cast("int").alias("n_versions"))
    return g.filter(F.col("n_versions") > 1).select(
        *INTERVAL, "first_value", "first_received", "final_value", "final_received",
        "n_versions", (F.col("final_value") - F.col("first_value")).alias("change"))


# Plausibility limits: the harmonised day-ahead clearing price bounds in
# EUR/MWh, and the delay after which a reading counts as late (minutes).
PRICE_FLOOR, PRICE_CAP = -500.0, 4000.0
LATE_AFTER_MIN = 1440.0


def grid_validation_report(raw: DataFrame) -> DataFrame:
    """Flag implausible readings for review; one row per (reading, flag).

    Flags: ``inconsistent_series`` (quantity, unit or resolution differ from the
    series' earliest received reading; such rows are quarantined), ``missing_value``,
    ``price_out_of_bounds`` (outside the clearing price bounds),
    ``negative_load``, ``misaligned_ts`` (start not on the resolution grid),
    ``measured_before_end`` (load or net position received before the
    interval ended), ``late_arrival`` (more than a day after the interval)
    and ``superseded`` (a later correction replaced it).  ``quarantine`` is
    true for flags that make the reading unusable.
    """
    unusual = unusual_series(raw)
    foreign = unusual.filter("foreign").select("series_code", *KIND, F.lit(True).alias("_foreign")).distinct()
    readings = distinct_readings(raw).alias("r").join(foreign.alias("f"), _same_kind("r", "f"), "left").select(
        "r.*", F.coalesce("_foreign", F.lit(False)).alias("_foreign"))
    # The readings move to their interval once, and only then get their order,
    # which is as wide as the rest of a row.
    usable = F.when(~F.col("_foreign"), F.col("_order"))
    d = readings.repartition(*INTERVAL).withColumn("_order", version_order()).withColumn(
        "_latest", F.max(usable).over(Window.partitionBy(*INTERVAL)))
    known = F.col("series_code").isNotNull() & F.col("ts").isNotNull()
    lag_min = (_epoch_s("received_at") - _epoch_s("ts")) / 60.0
    measured = F.col("quantity").isin(LOAD, NET)
    flags = F.array(
        F.when(F.col("_foreign"), F.lit("inconsistent_series")),
        F.when(F.col("value").isNull(), F.lit("missing_value")),
        F.when((F.col("quantity") == PRICE)
               & ((F.col("value") < PRICE_FLOOR) | (F.col("value") > PRICE_CAP)),
               F.lit("price_out_of_bounds")),
        F.when((F.col("quantity") == LOAD) & (F.col("value") < 0), F.lit("negative_load")),
        F.when((_epoch_s("ts") % F.nullif(F.col("resolution_min") * 60, F.lit(0))) != 0, F.lit("misaligned_ts")),
        F.when(measured & (lag_min < F.col("resolution_min")), F.lit("measured_before_end")),
        F.when(lag_min > LATE_AFTER_MIN, F.lit("late_arrival")),
        F.when(known & ~F.col("_foreign") & (F.col("_order") < F.col("_latest")), F.lit("superseded")))
    flagged = d.select("reading_id", "series_code", "bidding_zone", "quantity", "ts", "value",
                       "received_at", F.explode(F.filter(flags, lambda x: x.isNotNull()))
                       .alias("flag"))
    severe = F.col("flag").isin("inconsistent_series", "price_out_of_bounds", "negative_load",
                                "misaligned_ts")
    return flagged.withColumn("quarantine", severe)


def zone_demand_share(raw: DataFrame, zones: DataFrame, areas: DataFrame,
                      demand_targets: DataFrame) -> DataFrame:
    """Share of each zone's load energy drawn by its reporting industrial areas,
    per local year (areas report GWh; load readings are MW over intervals)."""
    load = with_local_time(valid_of(raw, LOAD).filter(
        F.col("value").isNotNull()), zones)
    zl = load.groupBy("bidding_zone", F.year("_local").alias("year")).agg(
        (F.sum(F.col("value") * F.col("resolution_min") / 60.0) / 1000.0).alias("zone_load_gwh"),
        F.count(F.lit(1)).alias("n_load_readings"))
    t = demand_targets.dropDuplicates(["area_code", "year"]).join(
        areas.select("area_code", "bidding_zone"), on="area_code", how="inner")
    ind = t.groupBy("bidding_zone", "year").agg(
        F.sum("power_demand").alias("industrial_gwh"),
        F.count("power_demand").alias("n_areas"))
    j = ind.join(zl, on=["bidding_zone", "year"], how="inner")
    return j.select("bidding_zone", "year", "industrial_gwh", "zone_load_gwh",
                    F.when(F.col("zone_load_gwh") > 0,
                           F.col("industrial_gwh") / F.col("zone_load_gwh")).alias("share"),
                    "n_areas", "n_load_readings")


# DuckDB statements of the grid analytics, over the valid readings above.
_V = f"with v as ({VALID_READINGS_SQL}), " \
     "z as (select bidding_zone, time_zone from bidding_zones), " \
     "vl as (select v.*, timezone(z.time_zone, v.ts) as loc from v join z using (bidding_zone))"

SCAN_TIME_RANGE_SQL = _V + """
select series_code, ts, value, resolution_min from v
where bidding_zone = 'DE_LU' and quantity = 'day_ahead_price'
  and ts >= TIMESTAMPTZ '2020-01-01 00:00:00+00' and ts < TIMESTAMPTZ '2021-01-01 00:00:00+00'
"""

NET_POSITION_ANNUAL_SQL = _V + """
select bidding_zone, cast(year(loc) as integer) as local_year,
  coalesce(sum(value), 0) as net_position, count(value) as n_readings
from vl where quantity = 'net_position' group by 1, 2
"""

ALIGN_PRICE_LOAD_SQL = _V + """, a as (
select bidding_zone, ts,
  avg(value) filter (where quantity = 'day_ahead_price') as price,
  sum(value) filter (where quantity = 'actual_load') as load,
  bool_or(quantity = 'day_ahead_price') as hp, bool_or(quantity = 'actual_load') as hl
from v where quantity in ('day_ahead_price', 'actual_load') group by 1, 2)
select bidding_zone, ts, price, load from a where hp and hl
"""

DAILY_ZONE_STATS_SQL = _V + """
select bidding_zone, cast(loc as date) as local_day,
  min(value) filter (where quantity = 'day_ahead_price') as price_min,
  max(value) filter (where quantity = 'day_ahead_price') as price_max,
  avg(value) filter (where quantity = 'day_ahead_price') as price_mean,
  sum(value * resolution_min / 60.0) filter (where quantity = 'actual_load') as load_mwh
from vl where value is not null and quantity in ('day_ahead_price', 'actual_load')
group by 1, 2
"""

HOURLY_PRICE_PROFILE_SQL = _V + """
select bidding_zone, cast(year(loc) as integer) as local_year,
  cast(hour(loc) as integer) as local_hour, avg(value) as mean_price, count(*) as n_readings
from vl where quantity = 'day_ahead_price' and value is not null group by 1, 2, 3
"""

NEGATIVE_PRICE_HOURS_SQL = _V + """
select bidding_zone, cast(year(loc) as integer) as local_year,
  count(*) filter (where value < 0) as n_negative, count(*) filter (where value > 500) as n_high,
  count(*) as n_total, min(value) as min_price, max(value) as max_price
from vl where quantity = 'day_ahead_price' and value is not null group by 1, 2
"""

RESAMPLE_HOURLY_SQL = _V + """
select series_code, date_trunc('hour', ts) as hour, avg(value) as value,
  cast(count(value) as integer) as n_values,
  count(value) = 60.0 / any_value(resolution_min) as complete
from v group by 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = """
with d as (select distinct reading_id, series_code, bidding_zone, quantity, ts, received_at
           from grid_readings),
l as (select *, (epoch(received_at) - epoch(ts)) / 60.0 as lag from d)
select bidding_zone, quantity, cast(date_trunc('month', timezone('UTC', ts)) as date) as month,
  count(*) as n_readings, count(*) filter (where lag > 1440) as n_late,
  cast(floor(max(lag)) as bigint) as max_lag_min,
  count(*) - count(distinct (series_code, ts)) as n_corrections
from l group by 1, 2, 3
"""

CORRECTION_AUDIT_SQL = _ACCEPTED_SQL + """,
g as (select series_code, ts,
   arg_min_null(value, (received_at, reading_id)) as first_value, min(received_at) as first_received,
   arg_max_null(value, (received_at, reading_id)) as final_value, max(received_at) as final_received,
   cast(count(*) as integer) as n_versions
 from a group by 1, 2)
select series_code, ts, first_value, first_received, final_value, final_received, n_versions,
  final_value - first_value as change
from g where n_versions > 1
"""

COMPLETENESS_REPORT_SQL = _V + """,
s as (select series_code, min(ts) as f, max(ts) as l, any_value(resolution_min) as r
      from v group by 1),
y as (select series_code, f, l, r,
        unnest(generate_series(year(timezone('UTC', f)), year(timezone('UTC', l)))) as year
      from s),
e as (select series_code, year, epoch(f) as f0, r * 60 as st,
        greatest(epoch(f), epoch(make_date(cast(year as integer), 1, 1)::timestamp)) as lo,
        least(epoch(l), epoch(make_date(cast(year as integer) + 1, 1, 1)::timestamp) - 1) as hi
      from y),
x as (select series_code, year,
        case when hi >= lo then greatest(floor((hi - f0) / st) - ceil((lo - f0) / st) + 1, 0)
             else 0 end as expected from e),
g as (select series_code, year(timezone('UTC', ts)) as year, value, resolution_min,
        epoch(ts) - epoch(lag(ts) over (partition by series_code, year(timezone('UTC', ts))
                                        order by ts)) as gap_s
      from v),
a as (select series_code, year, count(*) as received,
        count(*) filter (where value is null) as missing_value,
        coalesce(max(gap_s / 60 - resolution_min), 0) as longest from g group by 1, 2)
select x.series_code, cast(x.year as integer) as year, cast(x.expected as bigint) as expected,
  coalesce(a.received, 0) as received, coalesce(a.missing_value, 0) as missing_value,
  cast(coalesce(a.longest, 0) as bigint) as longest_gap_min
from x left join a on a.series_code = x.series_code and a.year = x.year
"""

LOAD_WEIGHTED_PRICE_SQL = _V + """, a as (
select bidding_zone, ts,
  avg(value) filter (where quantity = 'day_ahead_price') as price,
  sum(value) filter (where quantity = 'actual_load') as load,
  bool_or(quantity = 'day_ahead_price') as hp, bool_or(quantity = 'actual_load') as hl
from v where quantity in ('day_ahead_price', 'actual_load') group by 1, 2),
p as (select a.*, timezone(z.time_zone, a.ts) as loc from a join z using (bidding_zone)
      where hp and hl and price is not null and load is not null)
select bidding_zone, cast(year(loc) as integer) as local_year,
  case when sum(load) <> 0 then sum(price * load) / sum(load) end as weighted_price,
  avg(price) as base_price, count(*) as n_pairs
from p group by 1, 2
"""

MAX_DAY_SPREAD_SQL = _V + """, a as (
select bidding_zone, ts,
  avg(value) filter (where quantity = 'day_ahead_price') as price,
  bool_or(quantity = 'day_ahead_price') as hp, bool_or(quantity = 'actual_load') as hl
from v where quantity in ('day_ahead_price', 'actual_load') group by 1, 2),
d as (select a.bidding_zone, cast(timezone(z.time_zone, a.ts) as date) as local_day,
        max(price) - min(price) as spread
      from a join z using (bidding_zone) where hp and hl and price is not null group by 1, 2)
select bidding_zone, cast(year(local_day) as integer) as local_year, max(spread) as max_spread,
  arg_min(local_day, (-spread, local_day)) as max_spread_day, count(*) as n_days
from d group by 1, 2
"""

ZONE_PRICE_COUPLING_SQL = _V + """,
h as (select bidding_zone, date_trunc('hour', ts) as hour, avg(value) as price from v
      where quantity = 'day_ahead_price' and value is not null group by 1, 2)
select a.bidding_zone as zone_a, b.bidding_zone as zone_b, cast(year(timezone('UTC', a.hour)) as integer) as year,
  count(*) as n_hours, avg(b.price - a.price) as mean_gap, avg(abs(b.price - a.price)) as mean_abs_gap,
  count(*) filter (where round(abs(b.price - a.price), 6) < 1) as n_converged,
  case when var_pop(a.price) > 0 and var_pop(b.price) > 0 then corr(a.price, b.price) end as correlation
from h a join h b on a.hour = b.hour and a.bidding_zone < b.bidding_zone group by 1, 2, 3
"""
