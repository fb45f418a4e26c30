"""Declared schemas of the input tables and a lazy reader over one folder.

Every table is one Parquet dataset named ``<table>.parquet`` below a folder.
Reading with a declared schema avoids schema inference at scale and fails
fast when a feed changes type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "bidding_zones": _schema(("bidding_zone", S), ("country", S), ("time_zone", S),
                             ("zone_name", S)),
    "fx_daily": _schema(("series_id", S), ("obs_date", DT), ("value", D)),
    "areas": _schema(("area_code", S), ("bidding_zone", S), ("country", S), ("sector", S),
                     ("area_name", S), ("reporting_since", I), ("closed_year", I)),
    "market_features": _schema(("area_code", S), ("year", I), ("power_price", D),
                               ("gas_price", D), ("co2_price", D), ("coal_price", D)),
    "demand_targets": _schema(("area_code", S), ("year", I), ("power_demand", D),
                              ("production_index", D)),
    "scenario_features": _schema(("scenario", S), ("area_code", S), ("year", I),
                                 ("power_price", D), ("gas_price", D), ("co2_price", D),
                                 ("coal_price", D)),
    "macro_observations": _schema(("ref_area", S), ("measure", S), ("scenario", S),
                                  ("time_period", I), ("obs_value", D), ("unit_mult", I),
                                  ("obs_status", S), ("last_update", TS)),
    "border_flows": _schema(("flow_id", L), ("year", I), ("month", I), ("measure_time", S),
                            ("measure_item", S), ("submitted_by", S), ("border_with", S),
                            ("direction", S), ("line_code", S), ("value", D)),
    "grid_readings": _schema(("reading_id", L), ("series_code", S), ("bidding_zone", S),
                             ("quantity", S), ("unit", S), ("resolution_min", I),
                             ("ts", TS), ("value", D), ("received_at", TS), ("note", S)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the input tables of one folder, plus a per-run memo.

    ``memo`` keeps intermediate DataFrames (a curated table, a fitted model
    table) so that one job that needs them several times builds them once.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._memo: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)

    def memo(self, key: str, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]
