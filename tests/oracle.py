"""Compare a Spark job with a DuckDB statement over the same Parquet folder."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(t):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in t)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_same, a, b))
    return a == b


def spark_rows(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def assert_same_rows(df, tables_dir: str, sql: str, columns=None):
    cols, rows = duckdb_rows(tables_dir, sql)
    columns = list(columns or df.columns)
    assert sorted(columns) == sorted(cols), (columns, cols)
    idx = [cols.index(c) for c in columns]
    expected = sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_key)
    got = sorted(spark_rows(df, columns), key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert _same(a, b), (a, b)
    return len(got)
