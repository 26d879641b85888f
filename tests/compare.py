"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same Parquet feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

FEEDS = (
    "stores attendance picking skips complaints expiry_log site_sales unit_costs backlog stock_counts audits alert_ledger "
    "putaway stock_book staffing_export order_timeline"
).split()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)


def compare(df, con, sql: str) -> list[str]:
    """Differences between the Spark frame and the statement's result; empty when equal."""
    problems = []
    cols, expected = rows_of_sql(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} vs sql {cols}")
    got = rows_of_spark(df)
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} vs {len(expected)}")
    want, have = Counter(expected), Counter(got)
    missing = list((want - have).elements())[:3]
    extra = list((have - want).elements())[:3]
    if missing or extra:
        problems.append(f"rows only in sql: {missing}; rows only in spark: {extra}")
    return problems
