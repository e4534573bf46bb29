"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

import fleetgrid.plans as plans_pkg

SQL_DIR = Path(plans_pkg.__file__).parent


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, tables_dir: str, name: str, tol: float = 1e-5):
    cols, expected = duck_rows(tables_dir, reference_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = sorted(spark_rows(df), key=_key)
    want = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=tol), (g, w)
            else:
                assert a == b, (g, w)
