"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["alert_rows", "alert_store", "alert_docs", "export_files", "workbook_files", "search_requests"]


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(spark_df, sql: str, tables_dir: str, float_tol: float = 1e-6) -> int:
    cols, expected = duck_rows(sql, tables_dir)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (g, e)
            else:
                assert a == b, (g, e)
    return len(got)
