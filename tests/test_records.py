"""Message decoding, validation and normalisation on hand-made messages.

The messages below are made up for the test; they mimic vendor bars with dirty fields.
"""

import datetime as dt
import json

import pytest

from marketlake.operators import records
from marketlake.schemas import BAR_MESSAGES

BAR = {"timestamp": "2023-06-24 10:00:00", "open": 150.0, "high": 151.0, "low": 149.0, "close": 150.5, "volume": 1000}


def with_(**kw):
    d = dict(BAR)
    for k, v in kw.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


MESSAGES = [
    (1, json.dumps(BAR)),
    (2, json.dumps([BAR, dict(BAR, symbol="AAA")])),
    (3, "[]"),
    (4, with_(vwap=150.2, venue="X")),
    (5, with_(timestamp="2023-06-24T10:00:00-04:00")),
    (6, with_(volume=1000.0)),
    (7, with_(close=None)),
    (8, with_(close=...)),
    (9, with_(symbol=None)),
    (10, with_(timestamp=None)),
    (11, with_(open="abc")),
    (12, "{oops"),
    (13, "null"),
    (14, '"a string"'),
    (15, json.dumps([BAR, 5])),
    (16, with_(Close=1.0, src={"feed": "b", "n": [1, 2]})),
    (17, with_(volume=2.5)),
]

EXPECTED_REASONS = {
    (8, 0): "missing_field",
    (9, 0): "null_key",
    (10, 0): "null_key",
    (11, 0): "bad_value",
    (12, None): "malformed_json",
    (13, None): "malformed_json",
    (14, None): "malformed_json",
    (15, 1): "malformed_json",
}


@pytest.fixture
def messages(spark):
    t = dt.datetime(2023, 6, 24, 12)
    rows = [(i, "raw_market_data", 0, i, None, v, t) for i, v in MESSAGES]
    return spark.createDataFrame(rows, BAR_MESSAGES)


def test_decode_records_positions(spark, messages):
    out = records.decode_records(messages).collect()
    by_msg = {}
    for r in out:
        by_msg.setdefault(r["msg_id"], []).append(r)
    assert 3 not in by_msg  # [] gives no row
    assert [r["position"] for r in by_msg[2]] == [0, 1]
    assert by_msg[12][0]["position"] is None and by_msg[12][0]["record"] is None
    assert by_msg[13][0]["record"] is None and by_msg[14][0]["record"] is None
    second = sorted(by_msg[15], key=lambda r: r["position"])
    assert second[1]["record"] is None and second[1]["position"] == 1
    assert json.loads(by_msg[16][0]["record"])["src"] == {"feed": "b", "n": [1, 2]}


def test_reject_reasons(spark, messages):
    got = {(r["msg_id"], r["position"]): r["reason"] for r in records.reject_invalid(messages).collect()}
    assert got == EXPECTED_REASONS
    raws = {(r["msg_id"], r["position"]): r["raw"] for r in records.reject_invalid(messages).collect()}
    assert raws[(12, None)] == "{oops"
    assert json.loads(raws[(15, 1)]) == 5


def test_normalize(spark, messages):
    out = {(r["msg_id"], r["position"]): r for r in records.normalize_records(messages).collect()}
    assert set(out) == {(1, 0), (2, 0), (2, 1), (4, 0), (5, 0), (6, 0), (7, 0), (15, 0), (16, 0), (17, 0)}
    assert out[(1, 0)]["symbol"] == "UNKNOWN" and out[(2, 1)]["symbol"] == "AAA"
    assert out[(5, 0)]["time"] == dt.datetime(2023, 6, 24, 14, 0)
    assert out[(6, 0)]["volume"] == 1000 and out[(17, 0)]["volume"] == 3
    assert out[(7, 0)]["close"] is None


def test_pack_extras(spark, messages):
    out = {(r["msg_id"], r["position"]): json.loads(r["additional_data"]) for r in records.pack_extras(messages).collect()}
    assert out[(1, 0)] == {}
    assert out[(4, 0)] == {"vwap": 150.2, "venue": "X"}
    assert out[(16, 0)] == {"Close": 1.0, "src": {"feed": "b", "n": [1, 2]}}


def test_decode_bars_types(spark, messages):
    out = {(r["msg_id"], r["position"]): r for r in records.decode_bars(messages).collect()}
    assert out[(11, 0)]["open"] is None and out[(11, 0)]["close"] == 150.5
    assert out[(6, 0)]["volume"] == 1000.0
    assert out[(10, 0)]["timestamp"] is None


def test_encode_then_decode_returns_rows(spark, sf0001):
    from pyspark.sql import functions as F

    from marketlake.schemas import MARKET_DATA
    from marketlake.sources.tables import read_table

    h = read_table(spark, sf0001, "bar_history")
    enc = records.encode_json(h)
    back = enc.select(F.from_json("value", MARKET_DATA).alias("r")).select("r.*")
    assert sorted(back.collect()) == sorted(h.collect())


def test_quarantine_counts_match_rejects(spark, sf001):
    from marketlake.plans import messages as jobs

    total = jobs.quarantine_report(spark, sf001).agg({"rejects": "sum"}).first()[0]
    assert total == jobs.reject_invalid(spark, sf001).count()
    accepted = jobs.normalize_records(spark, sf001).count()
    records_total = jobs.decode_records(spark, sf001).count()
    assert accepted + total == records_total
