"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES = ("patients", "doctors", "appointments", "treatments", "billing", "audit_log")


def duckdb_rows(folder: str, sql: str, views: dict | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (views or {}).items():
        con.register(name, frame)
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.3f}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> int:
    """Assert equal multisets of rows (or equal sequences when ``ordered``)."""
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cols, want = duckdb_rows(folder, sql)
    want = [tuple(_norm(v) for v in r) for r in want]
    assert [c.lower() for c in cols] == [c.lower() for c in got_cols], (cols, got_cols)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
    return len(got)
