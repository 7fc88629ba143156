"""Indicators stay exact when busy symbol-days and minutes, and groups of copies, are split.

A tiny partition limit forces every symbol-day into minute buckets and every minute holding
several rows into value-and-salt buckets, so these runs take the paths a very busy symbol or a
row stored many times would take on a large table.
"""

import pytest

from marketlake.operators import indicators as ind
from marketlake.plans import history
from tests.oracle import compare, duck

CASES = {
    "sma": (history.sma, history.SMA_SQL),
    "sma_expanding": (history.sma_expanding, history.SMA_EXPANDING_SQL),
    "ema": (history.ema, history.EMA_SQL),
    "rsi": (history.rsi, history.RSI_SQL),
    "trailing_history": (history.trailing_history, history.TRAILING_HISTORY_SQL),
    "recency_weights": (history.recency_weights, history.RECENCY_WEIGHTS_SQL),
    "latest_indicators": (history.latest_indicators, history.LATEST_INDICATORS_SQL),
    "strategy_sma_position": (history.strategy_sma_position, history.STRATEGY_SMA_POSITION_SQL),
}


@pytest.fixture
def tiny_buckets(monkeypatch):
    monkeypatch.setattr(ind, "BUCKET_ROWS", 1)


@pytest.mark.parametrize("name", sorted(CASES))
def test_split_buckets_match_reference_sql(spark, odd, tiny_buckets, name):
    fn, sql = CASES[name]
    ok, msg = compare(fn(spark, odd), duck(odd), sql)
    assert ok, msg


def test_buckets_really_split(spark, odd, tiny_buckets):
    from marketlake.sources.tables import read_table

    b = ind.history_buckets(read_table(spark, odd, "bar_history"))
    assert b.where("_bkt.m IS NOT NULL").count() > 0
    assert b.where("_bkt.s IS NOT NULL").count() > 0


def test_full_history_ema_and_rsi_band_unchanged(spark, sf001, monkeypatch):
    base_ema = sorted(history.ema_full_history(spark, sf001).collect())
    base_band = sorted(history.strategy_rsi_band(spark, sf001).collect())
    monkeypatch.setattr(ind, "BUCKET_ROWS", 1)
    split_ema = sorted(history.ema_full_history(spark, sf001).collect())
    assert len(split_ema) == len(base_ema)
    for a, b in zip(base_ema, split_ema):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3], rel=1e-9, abs=1e-9)
    split_band = sorted(history.strategy_rsi_band(spark, sf001).collect())
    assert [r[:2] + (r[3],) for r in split_band] == [r[:2] + (r[3],) for r in base_band]
    for a, b in zip(base_band, split_band):
        assert a[2] == pytest.approx(b[2], abs=1e-6)


def test_as_of_join_with_salted_minutes(spark, odd, monkeypatch):
    from marketlake.operators import joins
    from marketlake.plans import ticks

    monkeypatch.setattr(joins, "HOT_ROWS", 1)
    ok, msg = compare(ticks.as_of_tick_bar(spark, odd), duck(odd), ticks.AS_OF_TICK_BAR_SQL)
    assert ok, msg


@pytest.mark.parametrize("limit", [1, 50])
def test_late_ticks_with_split_arrival_buckets(spark, odd, monkeypatch, limit):
    from marketlake.operators import joins
    from marketlake.plans import ticks

    monkeypatch.setattr(joins, "HOT_ROWS", limit)
    ok, msg = compare(ticks.late_ticks(spark, odd), duck(odd), ticks.LATE_TICKS_SQL)
    assert ok, msg
