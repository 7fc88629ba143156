"""Approximate and cross-sectional analytics against exact or brute-force answers."""

import datetime as dt
import json
import math

import numpy as np
import pandas as pd
import pytest

from marketlake.operators import analytics
from marketlake.plans import ticks
from marketlake.schemas import TICKS
from marketlake.sources.tables import read_table


def exact_groups(spark, data_dir):
    from pyspark.sql import functions as F

    from marketlake.functions.timefuncs import local_date

    t = read_table(spark, data_dir, "ticks").where(F.col("timestamp").isNotNull())
    return t.select("symbol", local_date("timestamp").alias("trade_date"), "price", "tick_id").toPandas()


def test_price_quantiles_within_rank_tolerance(spark, sf001):
    pdf = exact_groups(spark, sf001)
    got = {(r["symbol"], r["trade_date"]): r for r in ticks.approx_price_quantiles(spark, sf001).collect()}
    for (sym, day), g in pdf.dropna(subset=["price"]).groupby(["symbol", "trade_date"], dropna=False):
        prices = np.sort(g["price"].to_numpy())
        n = len(prices)
        r = got[(None if isinstance(sym, float) else sym, day)]
        assert r["n_prices"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = max(1, math.ceil(q * n))
            lo_rank = np.searchsorted(prices, r[col], side="left") + 1
            hi_rank = np.searchsorted(prices, r[col], side="right")
            assert lo_rank <= target + tol and hi_rank >= target - tol, (sym, day, col)
        assert r["p05"] <= r["p50"] <= r["p95"]


def test_distinct_ticks_within_error(spark, sf001):
    pdf = exact_groups(spark, sf001)
    got = {(r["symbol"], r["trade_date"]): r for r in ticks.approx_distinct_ticks(spark, sf001).collect()}
    for (sym, day), g in pdf.groupby(["symbol", "trade_date"], dropna=False):
        exact = g["tick_id"].nunique()
        r = got[(None if isinstance(sym, float) else sym, day)]
        assert r["n_rows"] == len(g)
        assert abs(r["distinct_est"] - exact) <= (2 if exact < 100 else 0.03 * exact)


@pytest.mark.parametrize("block", [512, 2])
def test_correlation_matches_pandas(spark, block):
    rng = np.random.default_rng(3)
    base = dt.datetime(2025, 3, 3, 14, 30)
    rows, tid = [], 0
    common = rng.normal(size=200)
    for s, beta in (("AAA", 1.0), ("BBB", -0.5), ("CCC", 0.0)):
        price = 100.0
        for m in range(200):
            if s == "CCC" and m % 7 == 0:
                continue  # missing minutes shorten that symbol's overlap
            price *= 1 + 0.001 * (beta * common[m] + rng.normal())
            tid += 1
            rows.append((tid, base + dt.timedelta(minutes=m, seconds=5), s, float(price), 10, base))
    df = spark.createDataFrame(rows, TICKS)
    # A block of two symbols splits the three symbols over two blocks and three block pairs.
    got = {(r["symbol_a"], r["symbol_b"]): (r["n"], r["corr"]) for r in analytics.return_correlation(df, symbol_block=block).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "ts", "symbol", "price", "v", "r"])
    pdf["minute"] = pdf["ts"].dt.floor("min")
    wide = pdf.pivot(index="minute", columns="symbol", values="price")
    full = wide.reindex(pd.date_range(wide.index.min(), wide.index.max(), freq="min"))
    rets = full / full.shift(1) - 1
    for a, b in (("AAA", "BBB"), ("AAA", "CCC"), ("BBB", "CCC")):
        both = rets[[a, b]].dropna()
        n, corr = got[(a, b)]
        assert n == len(both)
        assert corr == pytest.approx(both[a].corr(both[b]), abs=1e-9)


def test_heavy_hitters_are_exact(spark, sf001):
    pdf = read_table(spark, sf001, "ticks").select("symbol").toPandas()
    n = len(pdf)
    counts = pdf["symbol"].value_counts()
    expected = {s: c for s, c in counts.items() if c / n >= 0.05}
    got = {r["symbol"]: r["ticks_est"] for r in ticks.heavy_hitter_symbols(spark, sf001).collect()}
    assert got == expected


def test_as_of_never_looks_ahead(spark, sf001):
    from pyspark.sql import functions as F

    out = ticks.as_of_tick_bar(spark, sf001)
    bad = out.where(F.col("bar_time") + F.expr("INTERVAL 1 MINUTE") > F.col("timestamp")).count()
    assert bad == 0


def _canonical(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return json.dumps(v)
    if isinstance(v, (int, float)):
        return repr(float(v))
    return json.dumps(v, sort_keys=True)


def test_extras_key_profile_matches_python(spark, odd):
    from marketlake.plans import history

    n_rows, values = {}, {}
    for r in read_table(spark, odd, "bar_history").select("additional_data").collect():
        try:
            obj = json.loads(r[0]) if r[0] is not None else None
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            n_rows[k] = n_rows.get(k, 0) + 1
            values.setdefault(k, set()).add(_canonical(v))
    got = {r["field"]: (r["n_rows"], r["distinct_values"]) for r in history.extras_key_profile(spark, odd).collect()}
    assert got == {k: (n_rows[k], len(values[k])) for k in n_rows}
