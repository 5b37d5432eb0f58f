"""Helpers to compare a Spark result with a DuckDB reference result."""

import datetime
import math
import os

import duckdb

TABLES = ("businesses", "field_aliases", "uploads", "sheet_rows", "txn_lines", "purchase_lines", "stock_counts")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(spark_rows, duck_rows, columns, rel=1e-6, abs_tol=0.011):
    """Multiset equality of rows, floats compared with a tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    assert len(a) == len(b), f"row count differs: spark {len(a)} vs reference {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol), f"{c}: {x} != {y} in {ra} / {rb}"
            elif isinstance(y, float) and isinstance(x, int):
                assert math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_tol), f"{c}: {x} != {y}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {ra} / {rb}"
