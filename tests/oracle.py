"""Compare a Spark result with a DuckDB reference query over the same Parquet tables.

Floats are compared at six decimals and timestamps as naive UTC; rows as a multiset."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["ticks", "bar_messages", "vendor_bars", "bar_history", "market_snapshot", "instruments", "strategies"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v + 1e-10, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    return [tuple(_norm(x) for x in r) for r in res.fetchall()], [d[0] for d in res.description]


def key(r):
    def k(x):
        if isinstance(x, tuple):
            return (False, "tuple", tuple(k(y) for y in x))
        return (x is None, str(type(x)), x if x is not None else 0)

    return tuple(k(x) for x in r)


def compare(spark_df, con, sql, ordered=False):
    a = rows_of_spark(spark_df)
    b, cols = rows_of_duck(con, sql)
    if [c for c in spark_df.columns] != cols:
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    if not ordered:
        a, b = sorted(a, key=key), sorted(b, key=key)
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"spark {len(a)} vs ref {len(b)}; only spark {only_a}; only ref {only_b}"
