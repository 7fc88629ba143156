"""Strategies: small known cases, a brute-force pandas check of the RSI band, and the sweep."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from marketlake.operators import strategies
from marketlake.plans import history
from marketlake.schemas import MARKET_DATA

T0 = dt.datetime(2024, 1, 1, 10, 0)


def bars(spark, series):
    rows = [
        (T0 + dt.timedelta(minutes=i), sym, None, None, None, float(c), 1, "{}")
        for sym, closes in series.items()
        for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(rows, MARKET_DATA)


def test_sma_strategy_small_cases(spark):
    out = {r["symbol"]: (r["profit"], r["trades"]) for r in strategies.sma_strategy(bars(spark, {"up": [1, 2, 3], "down": [3, 2, 1]})).collect()}
    assert out == {"up": (1.0, 1), "down": (0.0, 0)}


def ordered_history(spark, data_dir):
    from marketlake.sources.tables import read_table

    pdf = read_table(spark, data_dir, "bar_history").toPandas()
    cols = ["time", "close", "open", "high", "low", "volume", "additional_data"]
    return pdf.sort_values(["symbol", *cols], na_position="first", kind="stable")


def brute_rsi_band(pdf, changes=15, lo=30, hi=70):
    out = {}
    for sym, g in pdf.groupby("symbol", sort=False):
        c = g["close"].to_numpy(dtype=float)
        ch = np.r_[np.nan, c[1:] - c[:-1]]
        ch0 = np.nan_to_num(ch, nan=0.0)
        pos, prev_pos, profit, trades = 0, 0, 0.0, 0
        for i in range(len(c)):
            w = ch0[max(0, i - changes + 1): i + 1]
            g_, l_ = w[w > 0].sum(), -w[w < 0].sum()
            r = 100 * g_ / (g_ + l_) if g_ + l_ > 0 else None
            if r is not None and r < lo:
                pos = 1
            elif r is not None and r > hi:
                pos = 0
            if i > 0 and not np.isnan(c[i]) and not np.isnan(c[i - 1]):
                profit += prev_pos * (c[i] - c[i - 1])
            trades += int(pos != prev_pos)
            prev_pos = pos
        out[sym] = (profit, trades)
    return out


def test_rsi_band_matches_brute_force(spark, sf001):
    expected = brute_rsi_band(ordered_history(spark, sf001))
    got = {r["symbol"]: (r["profit"], r["trades"]) for r in history.strategy_rsi_band(spark, sf001).collect()}
    assert set(got) == set(expected)
    for s, (p, t) in expected.items():
        assert got[s][0] == pytest.approx(p, abs=1e-6) and got[s][1] == t, s


def test_sweep_window_20_equals_single_strategy(spark, sf001):
    sweep = {(r["window_rows"], r["symbol"]): (r["profit"], r["trades"]) for r in history.strategy_param_sweep(spark, sf001).collect()}
    single = {r["symbol"]: (r["profit"], r["trades"]) for r in history.strategy_sma_position(spark, sf001).collect()}
    assert {w for w, _ in sweep} == {5, 10, 20, 50, 100, 200}
    for s, v in single.items():
        assert sweep[(20, s)][1] == v[1] and sweep[(20, s)][0] == pytest.approx(v[0])


def test_strategy_cycle_runs_enabled_strategies(spark, sf001):
    from marketlake.plans import maintenance

    out = maintenance.strategy_cycle(spark, sf001).collect()
    names = {r["strategy"] for r in out}
    assert "sma_trend_5_retired" not in names
    assert {"sma_trend_20", "sma_trend_50", "rsi_band_15", "rsi_band_14_known", "sma_trend_10_recent"} <= names
    assert all(r["symbol"] != "UNKNOWN" for r in out if r["strategy"] == "rsi_band_14_known")


def test_failing_strategy_does_not_stop_others(spark, sf0001, tmp_path):
    from marketlake.plans import maintenance
    from marketlake.schemas import STRATEGIES
    from marketlake.sources.tables import read_table

    read_table(spark, sf0001, "market_snapshot").createOrReplaceTempView("market_data")
    now = dt.datetime(2025, 1, 1)
    defs = spark.createDataFrame(
        [(1, "broken", "SELECT no_such_column FROM market_data", "close_above_sma", '{"window": 5}', True, now),
         (2, "fine", None, "close_above_sma", '{"window": 5}', True, now)],
        STRATEGIES,
    )
    ran = maintenance.run_strategies(spark, defs, str(tmp_path / "results"))
    assert ran == ["fine"]


def test_pandas_strategy_form(spark):
    def rule(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "profit": [float(pdf["close"].iloc[-1] - pdf["close"].iloc[0])],
                             "trades": [1]})

    run = strategies.pandas_strategy("hold", rule, "symbol string, profit double, trades long")
    out = {r["symbol"]: r["profit"] for r in run(bars(spark, {"up": [1, 2, 3], "down": [3, 2, 1]})).collect()}
    assert out == {"up": 2.0, "down": -2.0}


def test_learned_strategy_held_out(spark, sf001):
    out = history.learned_strategy(spark, sf001).collect()
    assert out
    for r in out:
        assert 0.0 <= r["accuracy"] <= 1.0
        assert r["n_train"] > r["n_test"] > 0
    again = sorted(history.learned_strategy(spark, sf001).collect())
    assert again == sorted(out)


def test_runtime_failure_is_isolated(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from marketlake.plans import maintenance
    from marketlake.schemas import STRATEGIES
    from marketlake.sources.tables import read_table

    read_table(spark, sf0001, "market_snapshot").createOrReplaceTempView("market_data")
    now = dt.datetime(2025, 1, 1)
    # The first query plans fine but fails while running: symbols are not numbers (ANSI cast error).
    defs = spark.createDataFrame(
        [(1, "fails_at_run_time", "SELECT time, symbol, open, high, low, CAST(symbol AS DOUBLE) AS close, volume, "
          "additional_data FROM market_data", "close_above_sma", '{"window": 5}', True, now),
         (2, "fine", None, "close_above_sma", '{"window": 5}', True, now)],
        STRATEGIES,
    )
    ran = maintenance.run_strategies(spark, defs, str(tmp_path / "results"))
    assert ran == ["fine"]
    assert spark.read.parquet(str(tmp_path / "results")).select(F.countDistinct("strategy")).first()[0] == 1
