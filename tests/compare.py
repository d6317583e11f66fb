"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

TABLES = ("series_catalog", "fetch_log", "raw_observations", "observations", "fx_pairs", "fx_rates")


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, sql_rows, label=""):
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in sql_rows), key=_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)} expected"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), \
            f"{label}: row {i} differs: {a} vs {b}"
