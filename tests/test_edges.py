"""Edge cases on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from powercast.operators.descriptives import correlations, describe
from powercast.operators.series import growth
from powercast.plans import flows as fl
from powercast.plans import grid as gr
from powercast.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def test_growth_bridges_gaps_and_nulls(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, None), ("a", 3, 2.0), ("a", 4, 0.0),
                                ("a", 5, 3.0), ("b", 1, 5.0)], "k string, t int, x double")
    got = {(r.k, r.t): r.g for r in growth(df, ["k"], "t", {"g": "x"}).collect()}
    assert got[("a", 1)] is None and got[("a", 2)] is None
    assert got[("a", 3)] == pytest.approx(1.0) and got[("a", 4)] == pytest.approx(-1.0)
    assert got[("a", 5)] is None and got[("b", 1)] is None


def test_describe_quartiles_and_single_row(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 8.0), ("b", 3.0),
                                ("c", None)], "k string, x double")
    d = {r.k: r for r in describe(df, ["x"], ["k"]).collect()}
    assert (d["a"].q25, d["a"].median, d["a"].q75) == (1.75, 3.0, 5.0)
    assert d["b"].std is None and d["b"]["count"] == 1
    assert d["c"]["count"] == 0 and d["c"].mean is None


def test_correlation_constant_column_and_half_even(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0, 1.0), ("a", 2.0, 5.0, 3.0), ("a", 3.0, 5.0, 2.0),
                                ("a", None, 5.0, 9.0)], "k string, x double, c double, y double")
    r = {(x.col_a, x.col_b): x for x in correlations(df, ["x", "c", "y"], ["k"]).collect()}
    assert r[("x", "c")].corr is None and r[("c", "c")].corr is None
    assert r[("x", "y")].n_pairs == 3 and r[("x", "y")].corr == pytest.approx(0.5)
    assert r[("x", "y")].corr == r[("y", "x")].corr
    half = spark.createDataFrame([(0.125,), (0.375,)], "v double").select(
        F.bround("v", 2).alias("r")).collect()
    assert [h.r for h in half] == [0.12, 0.38]


def _flows(spark, rows):
    base = {"year": 2015, "month": 1, "measure_time": "Monthly Value",
            "measure_item": "Physical Energy & Power Flows ", "line_code": "L1"}
    data = [{**base, **r} for r in rows]
    cols = [f.name for f in SCHEMAS["border_flows"].fields]
    return spark.createDataFrame([tuple(d.get(c) for c in cols) for d in data],
                                 SCHEMAS["border_flows"])


def test_net_exports_count_both_reports(spark):
    raw = _flows(spark, [
        {"flow_id": 1, "submitted_by": "DE", "border_with": "FR", "direction": "Export", "value": 10.0},
        {"flow_id": 2, "submitted_by": "FR", "border_with": "DE", "direction": " import", "value": 10.0},
        {"flow_id": 3, "submitted_by": "DE", "border_with": "FR", "direction": "Import", "value": 3.0},
        {"flow_id": 3, "submitted_by": "DE", "border_with": "FR", "direction": "Import", "value": 3.0},
        {"flow_id": 4, "submitted_by": "DE", "border_with": "DE", "direction": "Export", "value": 1.0},
        {"flow_id": 5, "submitted_by": "DE", "border_with": "FR", "direction": "Transit", "value": 7.0},
        {"flow_id": 6, "submitted_by": "DE", "border_with": "FR", "direction": "Export", "value": 2.0,
         "measure_time": "Daily Value"},
    ])
    signed = fl.signed_flows(fl.load_border_flows(raw))
    assert signed.filter("flow_id = 4").count() == 1
    net = {r.country: r for r in fl.net_exports(signed).collect()}
    assert net["DE"].net_exports == pytest.approx(10 + 10 - 3 + 1)
    assert net["FR"].net_exports == pytest.approx(-10 - 10 + 3)
    bal = {(r.submitted_by, r.border_with): r for r in fl.border_balance(
        fl.load_border_flows(raw)).collect()}
    assert bal[("DE", "FR")].exports == 10.0 and bal[("DE", "FR")].imports == 3.0
    assert bal[("DE", "FR")].n_unknown == 1


def _readings(spark, rows):
    cols = [f.name for f in SCHEMAS["grid_readings"].fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                                 SCHEMAS["grid_readings"])


def _zones(spark):
    return spark.createDataFrame([("DE_LU", "DE", "Europe/Berlin", "Germany")],
                                 SCHEMAS["bidding_zones"])


def _r(rid, q, ts, v, rcv=None, series=None, res=60):
    unit = "EUR/MWh" if q == gr.PRICE else "MW"
    return {"reading_id": rid, "series_code": series or f"DE_LU:{q}:000001",
            "bidding_zone": "DE_LU", "quantity": q, "unit": unit, "resolution_min": res,
            "ts": ts, "value": v, "received_at": rcv or ts + dt.timedelta(hours=1)}


def test_local_year_and_autumn_hour(spark):
    t = dt.datetime
    raw = _readings(spark, [
        _r(1, gr.NET, t(2023, 12, 31, 23, 30, tzinfo=UTC), 5.0, res=15),
        _r(2, gr.PRICE, t(2023, 10, 29, 0, 30, tzinfo=UTC), 10.0),
        _r(3, gr.PRICE, t(2023, 10, 29, 1, 30, tzinfo=UTC), 20.0),
        _r(4, gr.LOAD, t(2023, 10, 29, 0, 30, tzinfo=UTC), 100.0),
        _r(5, gr.LOAD, t(2023, 10, 29, 1, 30, tzinfo=UTC), 200.0),
    ])
    net = gr.net_position_annual(raw, _zones(spark)).collect()
    assert [(r.local_year, r.net_position) for r in net] == [(2024, 5.0)]
    assert gr.align_price_load(raw).count() == 2
    prof = {r.local_hour: r for r in gr.hourly_price_profile(raw, _zones(spark)).collect()}
    assert prof[2].n_readings == 2 and prof[2].mean_price == pytest.approx(15.0)


def _utc(ts: dt.datetime) -> dt.datetime:
    """Collected timestamps are naive wall-clock times of the UTC session."""
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def test_day_spread_and_corrections(spark):
    t = dt.datetime
    day = [t(2024, 3, 5, h, tzinfo=UTC) for h in (1, 5, 9)]
    rows = []
    for n, (ts, p) in enumerate(zip(day, (-5.0, 20.0, 40.0))):
        rows.append(_r(10 + n, gr.PRICE, ts, p))
        rows.append(_r(20 + n, gr.LOAD, ts, 1000.0))
    # A correction that arrives later wins; an older version arriving later does not.
    rows.append(_r(30, gr.PRICE, day[0], -50.0, rcv=day[0] - dt.timedelta(hours=30)))
    rows.append(_r(31, gr.PRICE, day[1], 25.0, rcv=day[1] + dt.timedelta(days=3)))
    rows.append(_r(31, gr.PRICE, day[1], 25.0, rcv=day[1] + dt.timedelta(days=3)))   # resend
    raw = _readings(spark, rows)
    s = gr.max_day_spread(raw, _zones(spark)).collect()[0]
    assert s.max_spread == pytest.approx(45.0) and s.max_spread_day == dt.date(2024, 3, 5)
    v = {_utc(r.ts): r for r in gr.valid_readings(raw).filter(f"quantity = '{gr.PRICE}'").collect()}
    assert v[day[0]].value == -5.0 and v[day[0]].n_versions == 2
    assert v[day[1]].value == 25.0 and v[day[1]].n_versions == 2
    audit = {_utc(r.ts): r for r in gr.correction_audit(raw).collect()}
    assert audit[day[1]].first_value == 20.0 and audit[day[1]].change == pytest.approx(5.0)
    assert audit[day[0]].first_value == -50.0 and audit[day[0]].final_value == -5.0


def test_approximate_quantiles_within_rank_error(spark, sf001):
    from powercast.sources.tables import read_table
    raw, zones = read_table(spark, sf001, "grid_readings"), read_table(spark, sf001,
                                                                         "bidding_zones")
    approx = gr.approx_price_quantiles(raw, zones).toPandas()
    prices = gr.with_local_time(gr.valid_readings(raw).filter(
        f"quantity = '{gr.PRICE}' AND value IS NOT NULL"), zones).select(
        "bidding_zone", F.year("_local").alias("local_year"), "value").toPandas()
    for (zone, year), g in prices.groupby(["bidding_zone", "local_year"]):
        vals = sorted(g.value)
        n = len(vals)
        rows = approx[(approx.bidding_zone == zone) & (approx.local_year == year)]
        assert len(rows) == 9 and (rows.n_readings == n).all()
        for r in rows.itertuples():
            lo = sum(v < r.price for v in vals)
            hi = sum(v <= r.price for v in vals)
            target = r.pct / 100 * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_completeness_across_an_empty_year(spark):
    t = dt.datetime
    s = "DE_LU:actual_load:000001"
    stamps = [t(2019, 12, 31, 22, 0, tzinfo=UTC), t(2019, 12, 31, 23, 0, tzinfo=UTC),
              t(2021, 1, 1, 0, 0, tzinfo=UTC), t(2021, 1, 1, 3, 0, tzinfo=UTC),
              t(2022, 6, 1, 0, 0, tzinfo=UTC)]
    rows = [_r(i + 1, gr.LOAD, ts, float(i), series=s) for i, ts in enumerate(stamps)]
    rows[1]["value"] = None
    # A later correction of the first interval and an exact resend of it.
    rows.append(_r(10, gr.LOAD, stamps[0], 5.0, rcv=stamps[0] + dt.timedelta(hours=3),
                   series=s))
    rows.append(dict(rows[-1]))
    got = {r.year: r for r in gr.completeness_report(_readings(spark, rows)).collect()}
    assert sorted(got) == [2019, 2020, 2021, 2022]
    # Brute force: every hourly start from the first to the last reading.
    starts, cur = {}, stamps[0]
    while cur <= stamps[-1]:
        starts[cur.year] = starts.get(cur.year, 0) + 1
        cur += dt.timedelta(hours=1)
    for year, r in got.items():
        assert r.expected == starts[year]
    assert (got[2019].received, got[2019].missing_value, got[2019].longest_gap_min) == (2, 1, 0)
    assert (got[2020].received, got[2020].missing_value, got[2020].longest_gap_min) == (0, 0, 0)
    assert (got[2021].received, got[2021].longest_gap_min) == (2, 120)
    assert (got[2022].received, got[2022].longest_gap_min) == (1, 0)


def test_load_weighted_price_pairs_and_zero_load(spark):
    t = dt.datetime
    p2, l2 = "DE_LU:day_ahead_price:000002", "DE_LU:actual_load:000002"
    ts = [t(2023, 12, 31, 23, 0, tzinfo=UTC), t(2024, 1, 1, 0, 0, tzinfo=UTC),
          t(2024, 1, 1, 1, 0, tzinfo=UTC), t(2024, 1, 1, 2, 0, tzinfo=UTC),
          t(2023, 12, 31, 22, 0, tzinfo=UTC)]
    raw = _readings(spark, [
        _r(1, gr.PRICE, ts[0], 10.0), _r(2, gr.LOAD, ts[0], 100.0),
        _r(3, gr.PRICE, ts[1], 20.0), _r(4, gr.PRICE, ts[1], 40.0, series=p2),
        _r(5, gr.LOAD, ts[1], 50.0), _r(6, gr.LOAD, ts[1], 150.0, series=l2),
        _r(7, gr.PRICE, ts[2], None), _r(8, gr.LOAD, ts[2], 80.0),
        _r(9, gr.PRICE, ts[3], 5.0),
        _r(10, gr.PRICE, ts[4], 7.0), _r(11, gr.LOAD, ts[4], 0.0),
    ])
    got = {r.local_year: r for r in gr.load_weighted_price(raw, _zones(spark)).collect()}
    # Brute force over the pairs with both values: (10, 100) and (mean 30, sum 200).
    pairs = [(10.0, 100.0), (30.0, 200.0)]
    want = sum(p * q for p, q in pairs) / sum(q for _, q in pairs)
    assert got[2024].weighted_price == pytest.approx(want)
    assert got[2024].base_price == pytest.approx(20.0) and got[2024].n_pairs == 2
    assert got[2023].weighted_price is None and got[2023].base_price == 7.0
    assert got[2023].n_pairs == 1


def test_scan_time_range_bounds_and_codes(spark):
    t = dt.datetime
    start = t(2020, 1, 1, tzinfo=UTC)
    fr = _r(6, gr.PRICE, t(2020, 3, 1, tzinfo=UTC), 9.0, series="FR:day_ahead_price:000001")
    fr["bidding_zone"] = "FR"
    raw = _readings(spark, [
        _r(1, gr.PRICE, t(2019, 12, 31, 23, 0, tzinfo=UTC), 1.0),
        _r(2, gr.PRICE, start, 2.0),
        _r(3, gr.PRICE, start, 3.0, rcv=start + dt.timedelta(days=2)),
        _r(4, gr.PRICE, t(2020, 6, 1, tzinfo=UTC), None),
        _r(5, gr.PRICE, t(2021, 1, 1, tzinfo=UTC), 4.0),
        _r(7, gr.LOAD, t(2020, 3, 1, tzinfo=UTC), 8.0),
        fr,
    ])
    got = {_utc(r.ts): r.value for r in gr.scan_time_range(raw).collect()}
    assert got == {start: 3.0, t(2020, 6, 1, tzinfo=UTC): None}
    assert [r.value for r in gr.scan_time_range(raw, zone="FR").collect()] == [9.0]
    assert gr.scan_time_range(raw, zone="fr").count() == 0
