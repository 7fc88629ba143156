"""Time bounds as true instants, strict message times, and inputs that earlier limits cut off."""

import datetime as dt
import json
import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlake.operators import history, indicators, records, strategies
from marketlake.schemas import BAR_MESSAGES
from marketlake.sources import topics, vendors

BAR = {"timestamp": "2025-03-04T15:00:00Z", "open": 1, "high": 1, "low": 1, "close": 1, "volume": 1, "symbol": "AAA"}


def messages(spark, *values):
    t = dt.datetime(2025, 3, 4, 15)
    return spark.createDataFrame([(i, "raw", 0, i, None, v, t) for i, v in enumerate(values)], BAR_MESSAGES)


def test_a_message_behind_much_white_space_is_accepted(spark):
    found = records.classify(messages(spark, " " * 70 + json.dumps(BAR), "\n" * 200 + json.dumps([BAR]))).collect()
    assert [r["reason"] for r in found] == [None, None]


@pytest.mark.parametrize("text, good", [
    ("2025-03-04T15:00:00Z", True), ("2025-03-04 15:00:00.000", True), ("2025-03-04T10:00:00-05:00", True),
    ("12:30:00", False), ("20250", False), ("2025-3-4", False), ("2025-03-04T15:00:00 Europe/Paris", False),
])
def test_only_iso_times_are_accepted(spark, text, good):
    (row,) = records.classify(messages(spark, json.dumps(BAR | {"timestamp": text}))).collect()
    assert row["reason"] == (None if good else "bad_value")


def test_all_forms_of_iso_times_are_read(spark):
    zones = ["", "Z", "+05", "-0530", "+05:30"]
    clocks = ["T12", "T12:30", "T1230", "T12:30:05", "T123005", "T12:30:05.25", "T12:30:05,123456789", "T123005.5", " 12:30"]
    times = [d + rest for d in ("2025-03-04", "20250304") for rest in ("", *(c + z for c in clocks for z in zones))]
    got = records.decode_bars(messages(spark, *(json.dumps(BAR | {"timestamp": t}) for t in times))).collect()
    for r in got:
        want = dt.datetime.fromisoformat(times[r["msg_id"]])
        assert r["timestamp"] == (want.astimezone(dt.timezone.utc).replace(tzinfo=None) if want.tzinfo else want)
    assert len(got) == len(times)


@pytest.fixture
def new_york_host():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


def bars(spark, *times):
    return spark.sql(" union all ".join(
        f"select timestamp'{t}' time, 'AAA' symbol, 1d open, 1d high, 1d low, 1d close, 1L volume, '{{}}' additional_data"
        for t in times))


def test_bounds_do_not_follow_the_hosts_zone(spark, new_york_host):
    rows = bars(spark, "2025-03-03 20:59:00", "2025-03-03 21:01:00", "2025-03-04 21:00:00", "2025-03-04 21:01:00")
    as_of = dt.datetime(2025, 3, 4, 21)
    assert history.recent_bars(rows, as_of).count() == 3
    assert indicators.latest_n_per_symbol(rows, as_of).count() == 3
    assert indicators.recency_weights(rows, as_of).count() == 3


def test_every_vendor_lands(spark, tmp_path):
    cols = "vendor string, symbol string, timestamp timestamp, open double, high double, low double, close double, volume double"
    t = dt.datetime(2025, 3, 4, 15)
    rows = spark.createDataFrame([(v, "AAA", t, 1.0, 1.0, 1.0, 1.0, 1.0) for v in ("one", "two", "three")], cols)
    assert vendors.merge_feeds(spark, vendors.land_feeds(rows, str(tmp_path))).count() == 3


def test_full_history_ema_with_a_slow_decay(spark):
    start, r = dt.datetime(2025, 3, 3, 14, 30), 0.999
    closes = [100 + (i * 37 % 101) / 7 for i in range(1500)]
    rows = spark.createDataFrame([(start + dt.timedelta(minutes=i), "AAA", c) for i, c in enumerate(closes)],
                                 "time timestamp, symbol string, close double")
    got = indicators.ema_full_history(strategies.with_order_columns(rows), decay=r).orderBy("time").collect()
    want = pd.Series(closes).ewm(alpha=1 - r, adjust=True).mean()
    assert [x["ema_all"] for x in got] == pytest.approx(list(want), abs=1e-6)


def test_a_strategy_runs_on_three_columns(spark):
    bars(spark, *[f"2025-03-03 15:{m:02d}:00" for m in range(30)]).createOrReplaceTempView("narrow_bars")
    s = strategies.from_definition("s", "close_above_sma", '{"window": 5}', "select time, symbol, close from narrow_bars")
    assert [r["symbol"] for r in s.run(spark).collect()] == ["AAA"]


def test_tick_messages_hold_one_tick_or_several(spark):
    tick = '{"tick_id": %d, "symbol": "AAA", "price": 1.5, "volume": 2}'
    rows = spark.createDataFrame([(tick % 1,), (f"[{tick % 2}, {tick % 3}]",), ("{broken",), ("[]",)], "value string").withColumn(
        "timestamp", F.lit("2025-03-03 15:00:00").cast("timestamp"))
    got = topics.tick_rows(rows).collect()
    assert sorted(r["tick_id"] or 0 for r in got) == [0, 1, 2, 3] and all(r["received_at"] for r in got)


def test_full_history_ema_with_a_fast_decay(spark):
    rows = bars(spark, *[f"2025-03-03 {15 + m // 60}:{m % 60:02d}:00" for m in range(130)])
    got = indicators.ema_full_history(rows, decay=0.2).collect()
    assert [x["ema_all"] for x in got] == pytest.approx([1.0] * 130)
