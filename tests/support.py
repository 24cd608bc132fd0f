"""Helpers shared by the tests: a DuckDB connection over the test tables and
an order-aware comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("quotes", "companies", "quote_feed", "company_lines", "tuple_dump")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple(("" if v is None else type(v).__name__, v if v is not None else 0) for v in row)


def assert_rows_match(actual, expected, ordered=False, tol=1e-9):
    """Compare two row lists; floats within a relative tolerance. Unordered unless ``ordered``."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y, tol), f"row {i}: {x} != {y}"


def _sort_key(r):
    """Sort key that keeps near-equal floats together: rounded values first, exact values after."""
    rounded = tuple(f"{v:.6g}" if isinstance(v, float) else repr(v) for v in r)
    return rounded, repr(r)
