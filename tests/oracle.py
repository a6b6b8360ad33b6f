"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["conn_records", "record_lines", "capture_files", "field_specs", "label_catalog", "centroid_sets"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v.asDict().values())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), places)
    return v


def rows_of(records, columns, places):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], places) for c in columns))
    return out


def _key(t):
    def one(x):
        if isinstance(x, float):
            return (False, "num", round(x, 6))
        if isinstance(x, int) and not isinstance(x, bool):
            return (False, "num", float(x))
        if isinstance(x, tuple):
            return (False, "tuple", str(tuple(round(y, 6) if isinstance(y, float) else y for y in x)))
        return (x is None, str(type(x)), "" if x is None else x)
    return tuple(one(x) for x in t)


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, places: int = 6, tol: float = 1e-9):
    cols = spark_df.columns
    assert list(expected.columns) == cols, f"columns {list(expected.columns)} != {cols}"
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], cols, places)
    exp = rows_of(expected.to_dict("records"), cols, places)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert _close(g, e, tol), f"{g} != {e}"
