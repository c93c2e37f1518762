"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("slow_queries", "authentications", "connections", "source_files", "log_lines", "currentop_snapshots")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(dataset_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(df, con, sql: str, ordered: bool) -> tuple[bool, str]:
    """Return (equal, message). Column names must match; rows compared in order or as multisets."""
    spark_rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = [tuple(_norm(x) for x in r) for r in res.fetchall()]
    if names != df.columns:
        return False, f"columns differ: spark={df.columns} duckdb={names}"
    if len(spark_rows) != len(duck_rows):
        return False, f"row count spark={len(spark_rows)} duckdb={len(duck_rows)}"
    if not ordered:
        def key(r):
            return tuple((x is None, str(x)) for x in r)

        spark_rows = sorted(spark_rows, key=key)
        duck_rows = sorted(duck_rows, key=key)
    for i, (a, b) in enumerate(zip(spark_rows, duck_rows)):
        if not _close(a, b):
            return False, f"row {i} differs:\n spark ={a}\n duckdb={b}"
    return True, f"{len(spark_rows)} rows equal"
