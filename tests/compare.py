"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ("listing_rows", "product_specs", "page_captures", "rating_pages", "asset_store",
          "image_fetches", "profiles")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else
                  (x if x is not None else 0)) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def canonical(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return canonical([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    got = rel.columns
    assert got == columns, f"columns differ: {got} vs {columns}"
    return canonical(rel.fetchall())


def assert_same(spark_df, con, sql: str):
    left = spark_rows(spark_df)
    right = duck_rows(con, sql, spark_df.columns)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    diff = [(a, b) for a, b in zip(left, right) if not _same(a, b)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
