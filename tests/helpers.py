"""Comparing a Spark result with a DuckDB statement over the same tables."""
import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("damage_claims", "shortage_claims", "delivery_notes", "followups", "access_log")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def canonical(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(None if (not isinstance(x, (list, tuple, str)) and pd.isna(x)) else x) for x in rec)
           for rec in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), _key(x)) for x in r))


def _key(x):
    if x is None:
        return 0
    return round(x, 4) if isinstance(x, float) else x


def same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def assert_same(spark_df, con, sql: str):
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    a, b = canonical(got), canonical(want)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(same(u, v) for u, v in zip(x, y)), (x, y)
