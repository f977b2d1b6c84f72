"""Multiset comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duckdb_rows(sql: str, views: dict[str, str], columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in views.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = Counter()
    for row in cur.fetchall():
        rec = dict(zip(names, row))
        out[tuple(_norm(rec[c]) for c in columns)] += 1
    return out


def assert_same(df, sql, views):
    columns = df.columns
    got, want = spark_rows(df, columns), duckdb_rows(sql, views, columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
