"""Grid analytics give the same rows over the raw feed and over the curated
table written by the load job."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from powercast.plans import grid as gr
from powercast.sources.tables import read_table

WITH_ZONES = ["net_position_annual", "daily_zone_stats", "hourly_price_profile",
              "load_weighted_price", "negative_price_hours", "approx_price_quantiles",
              "max_day_spread"]
ALONE = ["scan_time_range", "align_price_load", "resample_hourly", "completeness_report"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feeds(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    raw = read_table(spark, d, "grid_readings")
    path = os.path.join(tempfile.mkdtemp(prefix="powercast-curated-"), "curated")
    gr.load_grid_readings(raw, path)
    return d, raw, gr.read_curated(spark, path)


def _same(a, b):
    """Equal rows; doubles compared in single precision, since sums over the
    two inputs may add the same values in another order."""
    def rounded(df):
        return df.select(*[F.col(c).cast("float").cast("double").alias(c) if t == "double"
                           else F.col(c) for c, t in df.dtypes])
    a, b = rounded(a), rounded(b)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_curated_table_is_passed_through(feeds):
    _, raw, curated = feeds
    assert gr.valid_of(curated) is curated
    _same(gr.valid_readings(raw), curated.select(*gr.CURATED_COLUMNS))
    uncounted = [c for c in gr.CURATED_COLUMNS if c != "n_versions"]
    _same(gr.valid_of(raw).select(*uncounted), curated.select(*uncounted))


@pytest.mark.parametrize("name", WITH_ZONES + ALONE)
def test_analytics_agree_on_raw_and_curated(spark, feeds, name):
    d, raw, curated = feeds
    fn = getattr(gr, name)
    extra = [read_table(spark, d, "bidding_zones")] if name in WITH_ZONES else []
    _same(fn(raw, *extra), fn(curated, *extra))


def test_zone_share_on_curated(spark, feeds):
    d, raw, curated = feeds
    others = [read_table(spark, d, t) for t in ("bidding_zones", "areas", "demand_targets")]
    _same(gr.zone_demand_share(raw, *others), gr.zone_demand_share(curated, *others))
