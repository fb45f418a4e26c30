"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["bidding_zones", "fx_daily", "areas", "market_features", "demand_targets",
          "scenario_features", "macro_observations", "border_flows", "grid_readings"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if s.dtype == object and s.map(lambda v: isinstance(v, datetime.date)).any():
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").astype("Int64")
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object and s.map(
                lambda v: isinstance(v, (bool, np.bool_))).any():
            s = s.astype("boolean")
        elif pd.api.types.is_float_dtype(s):
            s = s.astype(float)
            scale = np.maximum(1.0, np.abs(s.fillna(0.0)))
            mag = 10 ** np.floor(np.log10(scale))
            s = pd.Series(np.round(s / mag, digits) * mag)
        elif pd.api.types.is_integer_dtype(s):
            s = s.astype("Int64")
        else:
            s = s.map(lambda v: v.isoformat() if hasattr(v, "isoformat") else v).astype(object)
        out[c] = s
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 8) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns),
                                                         list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = _normalise(got, digits), _normalise(expected, digits)
    cols = list(a.columns)
    a = a.sort_values(cols, na_position="first").reset_index(drop=True)
    b = b.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            np.testing.assert_allclose(x.astype(float).to_numpy(), y.astype(float).to_numpy(),
                                       rtol=1e-7, atol=1e-9, equal_nan=True, err_msg=c)
        else:
            mism = ~((x == y).fillna(False) | (x.isna() & y.isna()))
            assert not mism.any(), (c, a[mism].head(), b[mism].head())
