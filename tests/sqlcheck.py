"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("sites", "rooms", "sensors", "sensor_data", "raw_sensor_events", "climate_mart",
          "weather_responses", "forecast_log")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        return s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
    if pd.api.types.is_datetime64_any_dtype(s):
        return s.astype("datetime64[us]")
    if s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
        return pd.to_datetime(s).astype("datetime64[us]")
    return s


def assert_same(spark_df, data_dir: str, sql: str, keys: list[str], rel: float = 1e-6) -> int:
    got = spark_df.toPandas()
    ref = duck(data_dir, sql)
    assert sorted(got.columns) == sorted(ref.columns), (list(got.columns), list(ref.columns))
    got = got[list(ref.columns)]
    for c in ref.columns:
        got[c], ref[c] = _norm(got[c]), _norm(ref[c])
    assert len(got) == len(ref), (len(got), len(ref))
    got = got.sort_values(keys, na_position="first").reset_index(drop=True)
    ref = ref.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in ref.columns:
        a, b = got[c], ref[c]
        if pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(b):
            a, b = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            both_nan = np.isnan(a) & np.isnan(b)
            close = np.isclose(a, b, rtol=rel, atol=rel)
            assert (both_nan | close).all(), (c, a[~(both_nan | close)][:5], b[~(both_nan | close)][:5])
        else:
            eq = (a.isna() & b.isna()) | (a.astype(object) == b.astype(object))
            assert eq.all(), (c, a[~eq].head().tolist(), b[~eq].head().tolist())
    return len(ref)
