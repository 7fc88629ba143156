"""Indicators on small hand-built series with known values, and their laws."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from marketlake.operators import indicators as ind
from marketlake.operators import sequencing as sq
from marketlake.schemas import MARKET_DATA

T0 = dt.datetime(2024, 1, 1, 10, 0)


def bars(spark, series):
    rows = []
    for sym, closes in series.items():
        for i, c in enumerate(closes):
            # Every seventh bar jumps a day, so look-backs reach across several date buckets.
            t = T0 + dt.timedelta(minutes=i, days=i // 7)
            rows.append((t, sym, None, None, None, None if c is None else float(c), 1, "{}"))
    return spark.createDataFrame(rows, MARKET_DATA)


MAIN = [100 + (7 * i * i) % 13 + i for i in range(25)]
SERIES = {"S": MAIN, "A": [1, 2, 3], "B": [3, 2, 1], "C": [5, 5, 5], "D": [10, None, 12]}

# Expected values: row index -> (sma_20, sma_all, ema_20, ema_all, rsi_14 with 15 changes, RSI with 14 changes)
EXPECTED_MAIN = {
    0: (100.0, 100.0, 100.0, 100.0, None, None),
    1: (104.0, 104.0, 104.2, 104.2, 100.0, 100.0),
    2: (104.0, 104.0, 104.126561, 104.126561, 66.666667, 66.666667),
    14: (112.666667, 112.666667, 114.437839, 114.437839, 66.666667, 66.666667),
    15: (112.9375, 112.9375, 114.74348, 114.74348, 62.686567, 57.627119),
    19: (115.35, 115.35, 118.609092, 118.609092, 60.714286, 61.818182),
    20: (116.6, 115.809524, 119.589692, 119.302515, 62.5, 62.5),
    24: (120.55, 117.96, 123.779712, 122.876526, 56.716418, 53.968254),
}

EXPECTED_EDGES = {
    "A": ([1, 1.5, 2], [1, 1.525, 2.066611], [None, 100, 100]),
    "B": ([3, 2.5, 2], [3, 2.475, 1.933389], [None, 0, 0]),
    "C": ([5, 5, 5], [5, 5, 5], [None, None, None]),
    "D": ([10, 10, 11], [10, 4.75, 7.412157], [None, None, None]),
}


def r6(x):
    return None if x is None else round(x, 6)


def collect(df, col):
    return {(r["symbol"], r["time"]): r[col] for r in df.collect()}


def test_known_values(spark):
    h = bars(spark, SERIES)
    full = ind.indicators(h).orderBy("symbol", "time").collect()
    all_sma = collect(ind.sma_expanding(h), "sma_all")
    all_ema = collect(ind.ema_full_history(h), "ema_all")
    rsi14 = collect(ind.rsi(h, changes=14), "rsi_14")
    by_sym = {}
    for r in full:
        by_sym.setdefault(r["symbol"], []).append(r)
    for i, exp in EXPECTED_MAIN.items():
        r = by_sym["S"][i]
        key = ("S", r["time"])
        got = (r6(r["sma_20"]), r6(all_sma[key]), r6(r["ema_20"]), r6(all_ema[key]), r6(r["rsi_14"]), r6(rsi14[key]))
        assert got == pytest.approx(exp, abs=1e-6) if None not in exp else got == exp, (i, got, exp)
    for sym, (smas, emas, rsis) in EXPECTED_EDGES.items():
        rows = by_sym[sym]
        assert [r6(r["sma_20"]) for r in rows] == pytest.approx(smas)
        assert [r6(r["ema_20"]) for r in rows] == pytest.approx(emas)
        assert [r6(r["rsi_14"]) for r in rows] == rsis


def test_ema_skip_nulls(spark):
    out = ind.ema(bars(spark, {"D": [10, None, 12]}), skip_nulls=True).orderBy("time").collect()
    assert [r6(r["ema_20"]) for r in out] == [10.0, 10.0, 11.099751]


def test_full_history_ema_matches_pandas(spark):
    rng = np.random.default_rng(7)
    closes = list(100 + np.cumsum(rng.normal(size=1300)))
    h = bars(spark, {"L": closes})
    got = ind.ema_full_history(h).orderBy("time").toPandas()["ema_all"].to_numpy()
    expected = pd.Series(closes).ewm(alpha=0.0952380952, adjust=True).mean().to_numpy()
    assert np.allclose(got, expected, rtol=0, atol=1e-9)


def test_later_rows_do_not_change_earlier_values(spark):
    full = bars(spark, {"S": MAIN})
    cut = bars(spark, {"S": MAIN[:12]})
    a = collect(ind.indicators(full), "rsi_14")
    b = collect(ind.indicators(cut), "rsi_14")
    assert all(a[k] == b[k] for k in b)


def test_input_order_and_partitioning_do_not_matter(spark):
    h = bars(spark, SERIES)
    a = sorted(ind.indicators(h).collect())
    b = sorted(ind.indicators(h.repartition(7).orderBy("close")).collect())
    assert a == b


def test_rsi_in_range_and_trailing_list(spark, sf001):
    from marketlake.plans import history

    out = history.rsi(spark, sf001).where("rsi_14 < 0 or rsi_14 > 100").count()
    assert out == 0
    trail = history.trailing_history(spark, sf001)
    sma, seen = {}, {}
    for r in history.sma(spark, sf001).collect():
        k = (r["symbol"], r["time"], r["close"])
        sma[k], seen[k] = r["sma_20"], seen.get(k, 0) + 1
    for r in trail.collect():
        vals = [v for v in r["closes"] if v is not None]
        assert len(r["closes"]) <= 20 and r["closes"][-1] == r["close"]
        if vals and seen[(r["symbol"], r["time"], r["close"])] == 1:
            assert sum(vals) / len(vals) == pytest.approx(sma[(r["symbol"], r["time"], r["close"])])


def test_latest_indicators_equal_last_rows(spark, sf001):
    from marketlake.plans import history

    latest = {r["symbol"]: r for r in history.latest_indicators(spark, sf001).collect()}
    from marketlake.sources.tables import read_table
    from pyspark.sql import functions as F

    h = read_table(spark, sf001, "bar_history").where(F.col("time") <= F.lit(history.RUN_TIME))
    full = ind.sequence_history(ind.indicators(h), with_total=True)
    last = full.where(F.col(sq.SEQ) == F.col(sq.TOTAL) - 1).collect()
    assert len(last) == len(latest)
    for r in last:
        got = latest[r["symbol"]]
        for c in ("time", "close"):
            assert got[c] == r[c]
        for c in ("sma_20", "ema_20", "rsi_14"):
            assert got[c] == pytest.approx(r[c], abs=1e-9) if r[c] is not None else got[c] is None


def test_recency_weights_rank_newest_first(spark):
    h = bars(spark, {"A": [1, 2, 3]})
    out = sorted(ind.recency_weights(h, dt.datetime(2030, 1, 1)).collect(), key=lambda r: r["rank"])
    assert [r["close"] for r in out] == [3.0, 2.0, 1.0]
    assert out[0]["weight"] == pytest.approx(1 - 0.0952380952)
