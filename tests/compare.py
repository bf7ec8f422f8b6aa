"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("watchlists", "fund_pages", "fund_snapshots", "price_bars", "quote_panel")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        v = float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = v.to_pydatetime() if isinstance(v, pd.Timestamp) else v
        return v.date() if v.time() == dt.time() else v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows(got, got.columns), rows(want, got.columns)
    assert len(a) == len(b), (len(a), len(b))
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, mismatches[:3]
