"""Order-insensitive comparison of Spark rows with DuckDB rows of the same SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

SHOP_TABLES = ["shop_orders", "shop_customers", "shop_order_items", "shop_payments",
               "shop_reviews", "shop_products", "shop_sellers", "shop_geolocation",
               "category_translation", "source_manifest"]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.12g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def canon(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per lake table of ``base_dir``."""
    con = duckdb.connect()
    for table in SHOP_TABLES:
        path = f"{base_dir}/{table}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def expected(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(base_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, base_dir: str, sql: str) -> None:
    """The DataFrame has the SQL's columns, in order, and the same multiset of rows."""
    cols, rows = expected(base_dir, sql)
    assert df.columns == cols
    got = canon(tuple(r) for r in df.collect())
    want = canon(rows)
    only_got = list((got - want).items())[:3]
    only_want = list((want - got).items())[:3]
    assert got == want, f"only in Spark: {only_got}; only in SQL: {only_want}"
