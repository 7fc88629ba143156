"""Property test: indicators on random histories equal a direct reading of their definitions.

Histories are generated: a few symbols, times over several days, NULL closes and exact copies,
and a random partition limit so that buckets are split by minute, value and salt.
"""

import datetime as dt

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.operators import indicators as ind
from marketlake.schemas import MARKET_DATA

R = 1 - 0.0952380952
T0 = dt.datetime(2025, 3, 3, 14, 30)

row = st.tuples(
    st.sampled_from(["AAA", "BBB"]),
    st.integers(min_value=0, max_value=4 * 24 * 60),  # minutes after T0, over four days
    st.one_of(st.none(), st.integers(min_value=1, max_value=50).map(float)),
    st.integers(min_value=1, max_value=3),  # copies
)


def brute(rows):
    out = {}
    by_sym = {}
    for sym, minute, close, copies in rows:
        by_sym.setdefault(sym, []).extend([(minute, close)] * copies)
    for sym, items in by_sym.items():
        items.sort(key=lambda t: (t[0], t[1] is not None, t[1] or 0.0))
        closes = [c for _, c in items]
        for i, (minute, close) in enumerate(items):
            win = closes[max(0, i - 19): i + 1]
            vals = [c for c in win if c is not None]
            sma = sum(vals) / len(vals) if vals else None
            m = len(win)
            num = sum((c or 0.0) * R ** (k + 1) for k, c in enumerate(reversed(win)))
            den = sum(R ** (k + 1) for k in range(m))
            ema = num / den if vals else None
            ch = [0.0 if (j == 0 or closes[j] is None or closes[j - 1] is None) else closes[j] - closes[j - 1]
                  for j in range(max(0, i - 14), i + 1)]
            g, lo = sum(x for x in ch if x > 0), -sum(x for x in ch if x < 0)
            rsi = 100 * g / (g + lo) if g + lo > 0 else None
            out.setdefault((sym, minute, close), []).append((sma, ema, rsi))
    return out


def r6(x):
    return None if x is None else round(x, 6)


@pytest.fixture(scope="module")
def session(spark):
    return spark


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=40), limit=st.sampled_from([1, 3, 1_000_000]))
def test_indicators_match_definitions(session, monkeypatch, rows, limit):
    monkeypatch.setattr(ind, "BUCKET_ROWS", limit)
    data = [
        (T0 + dt.timedelta(minutes=minute), sym, 1.0, 1.0, 1.0, close, 1, "{}")
        for sym, minute, close, copies in rows
        for _ in range(copies)
    ]
    got = {}
    for r in ind.indicators(session.createDataFrame(data, MARKET_DATA)).collect():
        minute = int((r["time"] - T0).total_seconds() // 60)
        got.setdefault((r["symbol"], minute, r["close"]), []).append((r6(r["sma_20"]), r6(r["ema_20"]), r6(r["rsi_14"])))
    want = {k: [tuple(r6(x) for x in t) for t in v] for k, v in brute(rows).items()}
    assert {k: sorted(v, key=str) for k, v in got.items()} == {k: sorted(v, key=str) for k, v in want.items()}
    assert np.isfinite([x for v in got.values() for t in v for x in t if x is not None]).all()
