"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "order_extract",
    "order_log",
    "order_messages",
    "order_staging",
    "order_headers",
    "order_lines",
    "order_payments",
    "order_reviews",
    "sellers",
    "products",
    "category_names",
    "states",
]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalise(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ", timespec="microseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df, columns):
    return sorted((tuple(normalise(r[c]) for c in columns) for r in df.collect()), key=_key)


def duckdb_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(normalise(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def differences(left, right, limit=5):
    """A short description of how two sorted row lists differ, or '' when equal."""
    if left == right:
        return ""
    from collections import Counter

    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"{len(left)} vs {len(right)} rows; only spark: {only_a}; only duckdb: {only_b}"
