"""Comparison helpers for tests."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

from tests.conftest import TABLES


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def duck_rows(data_dir: str, sql: str) -> collections.Counter:
    con = duck(data_dir)
    return collections.Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def _coarse(row):
    return tuple(round(v, 3) if isinstance(v, float) else v for v in row)


def _close(a, b) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) if isinstance(x, float) and isinstance(y, float)
               else x == y for x, y in zip(a, b))


def assert_same(actual: collections.Counter, expected: collections.Counter):
    """Equal multisets of rows; floats compare within a tiny tolerance."""
    extra = actual - expected
    missing = expected - actual
    if extra or missing:
        key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 3))
                              for x in _coarse(r))
        left = sorted(extra.elements(), key=key)
        right = sorted(missing.elements(), key=key)
        if len(left) == len(right) and all(_close(a, b) for a, b in zip(left, right)):
            return
    assert not extra and not missing, f"extra={list(extra.items())[:5]} missing={list(missing.items())[:5]}"
