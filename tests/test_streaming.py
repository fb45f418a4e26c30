"""The streamed curated table and hourly table against the batch jobs.

The readings feed is cut into files that arrive in several micro-batches,
out of arrival order (old readings after newer ones), with resends spread
over batches; the stream is stopped halfway and restarted, and one batch is
stored again.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from powercast.plans.grid import valid_readings
from powercast.plans.panel import annual_panel
from powercast.sources.tables import SCHEMAS, read_table
from powercast.streaming.grid import ReadingsTable, run_grid_stream
from powercast.streaming.panel import PanelTable


def _hourly_batch(valid):
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    return valid.groupBy("bidding_zone", "quantity", hour.alias("hour")).agg(
        F.avg("value").alias("mean_value"), F.count("value").alias("n_values"))


def _same(a, b):
    """Equal rows; doubles compared in single precision (sums may be added in
    another order)."""
    def rounded(df):
        return df.select(*[F.expr(f"cast(cast({c} as float) as double)").alias(c)
                           if t == "double" else F.col(c) for c, t in df.dtypes])
    a, b = rounded(a), rounded(b)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_matches_batch_after_restart_and_replay(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "grid_readings")
    parts = raw.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(4)))
    staged, source, root = (str(tmp_path / name) for name in ("parts", "source", "out"))
    parts.write.partitionBy("_part").parquet(staged)
    os.makedirs(source)

    def deliver(k):   # newest-numbered part first, so older readings arrive later
        src = os.path.join(staged, f"_part={k}")
        for i, f in enumerate(sorted(x for x in os.listdir(src) if x.endswith(".parquet"))):
            shutil.copy(os.path.join(src, f), os.path.join(source, f"p{k}-{i}.parquet"))

    deliver(3)
    deliver(2)
    run_grid_stream(spark, source, root, max_files_per_trigger=1)
    before = _files(root)
    deliver(1)
    deliver(0)
    table = run_grid_stream(spark, source, root, max_files_per_trigger=1)   # restart
    assert before.items() <= _files(root).items()                           # stored files stay as they are

    expected = valid_readings(raw)
    _same(table.curated(), expected)
    _same(table.hourly(), _hourly_batch(expected))

    # Replaying a batch, under its own id or another, changes nothing; nor does merging.
    again = spark.read.parquet(os.path.join(source, "p1-0.parquet"))
    table.append(again, 999)
    table.append(again, 999)
    _same(table.curated(), expected)
    table.merge()
    _same(ReadingsTable(spark, table.batches.path).curated(), expected)
    table.append(again, 1000)
    _same(table.hourly(), _hourly_batch(expected))


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(os.path.join(root, "readings")) for f in names if f.endswith(".parquet")}


def test_earliest_reading_can_arrive_last(spark, tmp_path):
    # readings are made up: the last batch brings the one that tells what the series is
    def reading(i, hour, received, resolution):
        ts = dt.datetime(2020, 5, 1, hour)
        return (i, "meter 7", "FR", "actual_load", "MW", resolution, ts, float(i), ts + dt.timedelta(hours=received), None)

    rows = [reading(1, 3, 9, 60), reading(2, 4, 9, 60), reading(3, 4, 12, 15), reading(4, 0, 1, 15)]
    table = ReadingsTable(spark, str(tmp_path))
    assert table.curated().count() == 0
    for i, row in enumerate(rows):
        table.append(spark.createDataFrame([row], SCHEMAS["grid_readings"]), i)
        if i == 2:
            assert sorted(r.reading_id for r in table.curated().collect()) == [1, 2]
    assert sorted(r.reading_id for r in table.curated().collect()) == [3, 4]
    _same(table.curated(), valid_readings(spark.createDataFrame(rows, SCHEMAS["grid_readings"])))


def test_stored_readings_are_shuffled_once(spark, tmp_path, capsys):
    # readings are made up: one corrected, and resent in the next batch
    ts = dt.datetime(2020, 5, 1)
    rows = [(i, "meter 7", "FR", "actual_load", "MW", 60, ts, float(i), ts + dt.timedelta(hours=i), None) for i in (1, 2)]
    table = ReadingsTable(spark, str(tmp_path))
    table.append(spark.createDataFrame(rows, SCHEMAS["grid_readings"]), 0)
    table.append(spark.createDataFrame(rows[:1], SCHEMAS["grid_readings"]), 1)
    curated = table.curated()
    curated.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert [(r.reading_id, r.n_versions) for r in curated.collect()] == [(2, 2)]


def test_panel_takes_batches_in_any_order(spark, sf0001, tmp_path):
    features = read_table(spark, sf0001, "market_features")
    targets = read_table(spark, sf0001, "demand_targets")
    whole = PanelTable(spark, str(tmp_path / "whole"))
    assert whole.read().count() == 0
    assert whole.merge(1, features, targets) and not whole.merge(1, features)
    _same(whole.read(), annual_panel(features, targets))

    parts = PanelTable(spark, str(tmp_path / "parts"))
    old = F.col("year") < 2018
    parts.merge(3, features.filter(old))
    parts.merge(1, None, targets)
    # a batch that stopped half-way has no marker of success: it is not read, and runs again
    done = tmp_path / "parts" / "batches" / "3" / "_SUCCESS"
    done.unlink()
    assert parts.read().filter("power_price IS NOT NULL").count() == 0
    assert parts.merge(3, features.filter(old)) and parts.merge(2, features.filter(~old))
    _same(parts.read(), annual_panel(features, targets))


def test_newer_batch_replaces_values_but_not_by_nulls(spark, tmp_path):
    table = PanelTable(spark, str(tmp_path))
    for i, (demand, index) in enumerate([(1.0, 5.0), (2.0, None)]):
        table.merge(i, None, spark.createDataFrame([("a", 2020, demand, index)], SCHEMAS["demand_targets"]))
    assert [(r.power_demand, r.production_index) for r in table.read().collect()] == [(2.0, 5.0)]
