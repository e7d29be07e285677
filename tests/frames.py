"""Comparing a Spark result with a DuckDB oracle or an expected list of rows."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = (
    "bid_requests", "bid_feedback", "imp_clicks", "imp_conversions", "native_requests",
    "sparse_records", "fx_bars",
)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except Exception:
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (False, "float", round(x, 6)) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(sf_dir: str, sql: str):
    con = duck(sf_dir)
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got, want, rel=1e-9, abs_=1e-6):
    got = sorted(got, key=_key)
    want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        assert all(close(x, y, rel, abs_) for x, y in zip(g, w)), f"\n got {g}\nwant {w}"


def assert_matches_sql(df, sf_dir: str, sql: str, rel=1e-9, abs_=1e-6):
    assert_same_rows(spark_rows(df), duck_rows(sf_dir, sql), rel, abs_)
