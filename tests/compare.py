"""Bag comparison of a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import pandas as pd

TABLES = ["feeds", "feed_files", "usage_records", "load_ledger", "usage_facts", "legacy_usage"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "__len__") and pd.isna(x)) else _norm(x) for x in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, float) else "") for v in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_bag(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None):
    columns = columns or list(expected.columns)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(rows_of(actual[columns]), key=_sort_key)
    e = sorted(rows_of(expected[columns]), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
