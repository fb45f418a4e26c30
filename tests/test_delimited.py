"""Delimited sources and the CSV split sink: exact round trips and small
extracts built here (the SDMX rows are made up for the tests)."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from powercast.plans import macro as mp
from powercast.sources.delimited import read_delimited, read_gdp_extracts, read_sdmx_csv
from powercast.sources.tables import read_table


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="powercast-csv-")


def _frame(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


@pytest.mark.parametrize("table,sep", [("market_features", ";"), ("demand_targets", ";"),
                                       ("areas", ",")])
def test_delimited_round_trip(spark, sf0001, table, sep):
    want = read_table(spark, sf0001, table)
    path = os.path.join(_scratch(), f"{table}.csv")
    want.write.option("header", True).option("sep", sep).csv(path)
    got = read_delimited(spark, path, table, sep=sep)
    assert got.schema == want.schema
    keys = want.columns
    pd.testing.assert_frame_equal(_frame(got, keys), _frame(want, keys))


def test_delimited_rejects_a_foreign_header(spark):
    path = os.path.join(_scratch(), "bad.csv")
    with open(path, "w") as f:
        f.write("area;year;price\nX1;2020;1.5\n")
    with pytest.raises(Exception):
        read_delimited(spark, path, "demand_targets").collect()


def test_sdmx_extract_with_labels_and_missing_columns(spark):
    path = os.path.join(_scratch(), "gdp.csv")
    with open(path, "w") as f:
        f.write("STRUCTURE,REF_AREA: Reference area,TIME_PERIOD: Time,OBS_VALUE,"
                "UNIT_MULT: Unit multiplier,LAST_UPDATE\n"
                "DF,FRA: France,2021,2500.5,6: Millions,2025-03-01T10:00:00\n"
                "DF,FRA: France,2022,,6: Millions,2025-03-01T10:00:00\n"
                "DF,DEU,2021,3600,6,\n")
    got = read_sdmx_csv(spark, path, measure="GDP").orderBy("ref_area", "time_period").collect()
    assert [(r.ref_area, r.time_period, r.obs_value, r.unit_mult) for r in got] == [
        ("DEU", 2021, 3600.0, 6), ("FRA", 2021, 2500.5, 6), ("FRA", 2022, None, 6)]
    assert all(r.measure == "GDP" and r.scenario is None for r in got)
    assert got[1].last_update == dt.datetime(2025, 3, 1, 10, 0)
    assert got[0].last_update is None
    # The rows feed the curated GDP loader directly.
    cur = mp.gdp_observed(mp.load_macro_observations(read_sdmx_csv(spark, path, measure="GDP")))
    vals = {(r.area_code, r.year): r.gdp for r in cur.collect()}
    assert vals[("FRA", 2021)] == pytest.approx(2500.5e6)
    assert vals[("FRA", 2022)] is None


def test_gdp_halves_as_csv(spark):
    series = spark.createDataFrame(
        [("FRA", None, 2023, 1.0, None, "history"), ("FRA", "reference", 2025, 2.0, 0.5,
                                                       "forecast")],
        "area_code string, scenario string, year int, gdp double, gdp_growth double, "
        "segment string")
    path = os.path.join(_scratch(), "halves")
    mp.write_gdp_halves(series, path, fmt="csv")
    parts = sorted(p for p in os.listdir(path) if p.startswith("segment="))
    assert parts == ["segment=forecast", "segment=history"]
    back = spark.read.option("header", True).schema(
        "area_code string, scenario string, year int, gdp double, gdp_growth double, "
        "segment string").csv(path)
    keys = ["year"]
    pd.testing.assert_frame_equal(_frame(back.select(*series.columns), keys),
                                  _frame(series, keys))
    with pytest.raises(ValueError):
        mp.write_gdp_halves(series, path, fmt="xlsx")


CODES = ['FR.CHEM.1', 'a, "b": c', "two\nlines", "  spaced ", "back\\slash", "#hash"]


def _write(path, header, rows):
    with open(path, "w", newline="") as f:
        csv.writer(f, quoting=csv.QUOTE_ALL).writerows([header, *rows])


def test_extracts_keep_codes_and_releases(spark, tmp_path):
    # codes and figures are made up for the test
    seen, ahead = str(tmp_path / "seen.csv"), str(tmp_path / "ahead.csv")
    first, second = "2025-03-01T10:05:00.000001Z", "2025-03-01T10:05:00.000002Z"
    _write(seen, ["OBS_VALUE", "Extra", "REF_AREA: Area", "TIME_PERIOD", "LAST_UPDATE"],
           [["2.5", "x", c, "2020", first] for c in CODES] + [["2.5", "y", CODES[0], "2020", first],
                                                             ["2.5", "y", CODES[0], "2020", second], ["", "", CODES[0], "2021", first]])
    _write(ahead, ["Country", "SCENARIO", "Scenario", "TIME_PERIOD", "OBS_VALUE", "LAST_UPDATE"],
           [[CODES[1], "R", " Reference", "2030", "7e6", second]])
    rows = read_gdp_extracts(spark, seen, ahead).collect()
    assert len(rows) == len(CODES) + 3
    assert {r.area_code for r in rows} == set(CODES)
    assert [(r.gdp, r.scenario) for r in rows if r.year == 2030] == [(7e6, "reference")]
    assert {r.gdp for r in rows if r.year < 2030} == {2.5e6, None}
    assert {r.last_update.microsecond for r in rows} == {1, 2}


@pytest.mark.parametrize("missing", ["Country", "Scenario", "TIME_PERIOD", "OBS_VALUE"])
def test_extract_without_a_needed_column_is_refused(spark, tmp_path, missing):
    _write(tmp_path / "seen.csv", ["REF_AREA", "TIME_PERIOD", "OBS_VALUE"], [["FR", "2020", "1"]])
    header = [c for c in ("Country", "Scenario", "TIME_PERIOD", "OBS_VALUE") if c != missing]
    _write(tmp_path / "ahead.csv", header, [["1"] * 3])
    with pytest.raises(ValueError, match=missing):
        read_gdp_extracts(spark, str(tmp_path / "seen.csv"), str(tmp_path / "ahead.csv"))
