"""Helpers to compare a Spark DataFrame with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["users", "properties", "property_images", "favorites", "inquiries",
          "user_signups", "listing_submissions", "image_uploads", "favorite_clicks",
          "asking_prices", "sold_listings", "inquiry_replies"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df) -> list[tuple]:
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return norm_rows(con.execute(sql).fetchall())


def sort_key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0)
                 for v in row)


def same(a: list[tuple], b: list[tuple], ordered: bool) -> bool:
    if not ordered:
        a, b = sorted(a, key=sort_key), sorted(b, key=sort_key)
    return a == b
