"""Rules for readings, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from powercast.operators.regression import fit_ols
from powercast.plans import grid
from powercast.sources.delimited import read_sdmx_csv
from powercast.sources.tables import SCHEMAS

DAY = dt.datetime(2020, 5, 1)


def reading(i, minute, value, resolution=5, received=0, zone="FR", quantity="actual_load", unit="MW"):
    ts = DAY + dt.timedelta(minutes=minute)
    return (i, f"{zone}:{quantity}:1", zone, quantity, unit, resolution, ts, value,
            ts + dt.timedelta(minutes=60 + received), None)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["grid_readings"])


def test_five_minute_series_is_kept_whole(spark):
    raw = frame(spark, [reading(i, 5 * i, float(i)) for i in range(12)])
    assert grid.valid_readings(raw).count() == grid.valid_of(raw).count() == 12


def ids(df):
    return sorted(r.reading_id for r in df.collect())


@pytest.mark.parametrize("code", ["FR:actual_load:1", "no colon", ""])
def test_series_is_known_by_its_earliest_reading(spark, code):
    rows = [reading(1, 0, 1.0, 15), reading(2, 15, 2.0, 15), reading(3, 15, 9.0, 60, received=5),
            reading(4, 30, 9.0, 15, received=9, unit="kW"), reading(5, 45, 9.0, 15, quantity="net_position")]
    raw = frame(spark, [(r[0], code, *r[2:]) for r in rows])
    for found in (grid.valid_readings(raw), grid.valid_of(raw)):
        assert ids(found) == [1, 2]
    assert {r.n_versions for r in grid.valid_readings(raw).collect()} == {1}
    assert ids(grid.rejected_readings(raw)) == [3, 4, 5]
    assert grid.valid_of(raw, "net_position").count() == grid.correction_audit(raw).count() == 0


def test_any_unit_and_equal_receipt(spark):
    kilowatts = [reading(i, 5 * i, 1000.0, unit="kW") for i in range(3)]
    assert grid.valid_readings(frame(spark, kilowatts)).count() == 3
    # received at once: the smaller id tells what the series is
    rows = [reading(8, 0, 1.0, 60), reading(7, 0, 2.0, 15)]
    assert ids(grid.valid_readings(frame(spark, rows))) == [7]


def test_series_that_moves_to_another_zone(spark):
    first, second = reading(1, 0, 1.0), reading(2, 0, 2.0, received=5)
    raw = frame(spark, [first, (*second[:2], "BE", *second[3:])])
    assert [(r.bidding_zone, r.n_versions) for r in grid.valid_readings(raw).collect()] == [("BE", 2)]
    assert grid.valid_of(raw, zone="FR").count() == 0 and ids(grid.valid_of(raw, zone="BE")) == [2]


def test_hour_is_complete_by_the_exact_quotient(spark):
    raw = frame(spark, [reading(i, 7 * i, 1.0, 7) for i in range(8)])
    assert [r.complete for r in grid.resample_hourly(raw).filter("n_values = 8").collect()] != [True]
    quarters = frame(spark, [reading(i, 15 * i, 1.0, 15) for i in range(7)])
    assert [r.complete for r in grid.resample_hourly(quarters).orderBy("hour").collect()] == [True, False]
    odd = frame(spark, [reading(i, 15 * i, 1.0, 0) for i in range(3)])
    assert grid.completeness_report(odd).first().received == 3
    assert grid.grid_validation_report(odd).count() >= 0


def test_rejected_reading_supersedes_none(spark):
    good, later = reading(1, 0, 1.0), reading(2, 0, 2.0, received=9, unit="GW")
    flags = {(r.reading_id, r.flag) for r in grid.grid_validation_report(frame(spark, [good, later])).collect()}
    assert flags == {(2, "inconsistent_series")}
    fixed = reading(3, 0, 2.0, received=9)
    flags = {(r.reading_id, r.flag) for r in grid.grid_validation_report(frame(spark, [good, later, fixed])).collect()}
    assert flags == {(2, "inconsistent_series"), (1, "superseded")}


def test_zone_and_half_open_time_range(spark):
    rows = [reading(10 * h + k, 60 * h, 50.0 + h, 60, quantity=q, unit=u)
            for h in range(4) for k, (q, u) in enumerate([("actual_load", "MW"), ("day_ahead_price", "EUR/MWh")])]
    found = grid.align_price_load(frame(spark, rows), "FR", DAY + dt.timedelta(hours=1), DAY + dt.timedelta(hours=3))
    assert sorted(r.price for r in found.collect()) == [51.0, 52.0]
    assert grid.align_price_load(frame(spark, rows), "DE_LU").isEmpty()


def test_pooled_model_counts_rows_as_long(spark):
    rows = spark.range(20).selectExpr("id % 2 as area", "cast(id as double) as x", "cast(2 * id + 1 as double) as y")
    assert dict(fit_ols(rows, "y", ["x"]).dtypes)["n_obs"] == "bigint"
    assert dict(fit_ols(rows, "y", ["x"], keys=["area"]).dtypes)["n_obs"] == "int"


def test_releases_within_an_hour_stay_apart(spark, tmp_path):
    path = tmp_path / "gdp.csv"
    path.write_text("REF_AREA,TIME_PERIOD,OBS_VALUE,LAST_UPDATE\n"
                    "FRA,2021,1,2025-03-01T10:05:00\nFRA,2021,2,2025-03-01T10:45:30\n")
    assert [r.last_update for r in read_sdmx_csv(spark, str(path)).orderBy("obs_value").collect()] == [
        dt.datetime(2025, 3, 1, 10, 5), dt.datetime(2025, 3, 1, 10, 45, 30)]


@pytest.mark.parametrize("header,area,scenario", [
    ("LOCATION,Country,SCENARIO,Scenario,TIME,Value", "FRA", "BASE"),
    ("Country,Scenario,TIME_PERIOD,OBS_VALUE", "France", "Baseline")])
def test_labelled_projection_extract(spark, tmp_path, header, area, scenario):
    cells = {"LOCATION": "FRA", "Country": "France", "SCENARIO": "BASE", "Scenario": "Baseline"}
    path = tmp_path / "gdp.csv"
    path.write_text(header + "\n" + ",".join(cells.get(h, "2030") for h in header.split(",")) + "\n")
    row = read_sdmx_csv(spark, str(path)).first()
    assert (row.ref_area, row.scenario, row.time_period) == (area, scenario, 2030)


def test_extract_without_area_is_refused(spark, tmp_path):
    path = tmp_path / "gdp.csv"
    path.write_text("TIME_PERIOD,OBS_VALUE\n2021,1\n")
    with pytest.raises(ValueError, match="REF_AREA"):
        read_sdmx_csv(spark, str(path))


def test_validation_moves_readings_to_their_interval_once(spark, capsys):
    rows = [reading(1, 0, 1.0), reading(2, 0, 2.0, received=5), reading(3, 0, 3.0, received=9, unit="kW"), reading(4, 5, 4.0)]
    report = grid.grid_validation_report(frame(spark, [*rows, rows[0], rows[1]]))
    report.explain()
    # the distinct readings, the few kinds that contradict their series, and the intervals
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3
    assert sorted((r.reading_id, r.flag) for r in report.collect()) == [(1, "superseded"), (3, "inconsistent_series")]
