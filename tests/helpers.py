"""Shared test helpers: DuckDB reference runs and order-insensitive comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from cardsentry.sources.tables import TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v)
    if isinstance(v, dt.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Assert the Spark result and the expected frame hold the same rows (any order)."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert set(cols) == set(expected.columns), (cols, list(expected.columns))
    a = sorted(_rows(got, cols), key=_sort_key)
    b = sorted(_rows(expected, cols), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, ra, rb)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
