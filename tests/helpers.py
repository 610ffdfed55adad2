"""Comparison helpers: Spark results against DuckDB reference SQL or plain Python rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["order_sheet", "order_log", "failed_charges", "disputes", "rule_catalog"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if hasattr(v, "as_tuple"):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 4) if isinstance(x, float) else (x if x is not None else 0))
                 for x in row)


def _same(a, e) -> bool:
    if isinstance(a, tuple) and isinstance(e, tuple):
        return len(a) == len(e) and all(_same(x, y) for x, y in zip(a, e))
    if isinstance(a, float) and isinstance(e, float):
        return math.isclose(a, e, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(e, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(e), rel_tol=1e-12, abs_tol=0)
    return a == e


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_matches_sql(df, folder: str, sql: str) -> None:
    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    actual = normalize(df.collect())
    expected = normalize(expected)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert _same(a, e), (a, e)


def assert_rows(df, expected) -> None:
    actual, want = normalize(df.collect()), normalize(expected)
    assert len(actual) == len(want) and all(_same(a, e) for a, e in zip(actual, want)), (actual, want)
