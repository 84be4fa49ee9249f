"""Comparison of a Spark result with DuckDB reference SQL over the same
Parquet tables, ignoring row order and tolerating floating-point rounding."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _flat(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(_flat(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_flat(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_flat(x) for x in v)
    return v


def _key(row) -> str:
    def k(v):
        if isinstance(v, float):
            if math.isnan(v):
                return "NaN"
            return f"{v:.6g}"
        if isinstance(v, tuple):
            return tuple(k(x) for x in v)
        return v
    return repr(tuple(k(v) for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def duck_rows(sql: str, folder: str) -> list:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same(spark_rows, sql: str, folder: str) -> None:
    got = sorted((_flat(tuple(r)) for r in spark_rows), key=_key)
    want = sorted((_flat(tuple(r)) for r in duck_rows(sql, folder)), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    left = [g for g, w in zip(got, want) if not _close(g, w)]
    right = [w for g, w in zip(got, want) if not _close(g, w)]
    # Rows whose sort keys straddle a rounding boundary are matched pairwise.
    unmatched = []
    for g in left:
        hit = next((i for i, w in enumerate(right) if _close(g, w)), None)
        if hit is None:
            unmatched.append(g)
        else:
            right.pop(hit)
    if unmatched or right:
        raise AssertionError(f"rows differ; only in Spark: {unmatched[:3]}; only in SQL: {right[:3]}")
