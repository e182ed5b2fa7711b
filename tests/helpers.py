"""Comparison helpers: DuckDB over the raw tables, multiset equality with a tolerance on doubles."""

import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


TABLES = ["turbine_readings", "turbine_assets", "asset_extracts", "turbine_codes", "landing_lines"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9e}")
    if isinstance(v, list):
        return tuple(map(_norm, v))
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def rows_of_sql(folder: str, sql: str):
    return duck(folder).execute(sql).fetchall()


def assert_same_rows(got, want, columns=None):
    """Multiset equality with a tolerance on doubles."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = Counter(tuple(_norm(v) for v in r) for r in got)
    w = Counter(tuple(_norm(v) for v in r) for r in want)
    if g == w:
        return
    # Fall back to a sorted pairwise comparison with tolerance.
    gs = sorted(got, key=_sort_key)
    ws = sorted(want, key=_sort_key)
    for a, b in zip(gs, ws):
        assert all(_close(_n(x), _n(y)) for x, y in zip(a, b)), f"{a} != {b} ({columns})"


def _sort_key(r):
    return tuple(repr(_norm(x)) for x in r)


def _n(v):
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v
