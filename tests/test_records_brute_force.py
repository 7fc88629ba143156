"""The message jobs against a plain-Python reading of the same rules, over every stored message."""

import datetime as dt
import json
import math

import pytest

from marketlake.plans import messages as jobs
from marketlake.sources.tables import read_table

REQUIRED = ["timestamp", "open", "high", "low", "close", "volume"]
BAR_KEYS = REQUIRED + ["symbol"]


def parse_time(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v.strip())
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def records_of(value):
    """(position, element) pairs; element None marks a record that is not an object."""
    try:
        doc = json.loads(value)
    except ValueError:
        return [(None, None)]
    if isinstance(doc, dict):
        return [(0, doc)]
    if isinstance(doc, list):
        return [(i, e if isinstance(e, dict) else None) for i, e in enumerate(doc)]
    return [(None, None)]


def reason(rec):
    if rec is None:
        return "malformed_json"
    if any(k not in rec for k in REQUIRED):
        return "missing_field"
    if rec["timestamp"] is None or ("symbol" in rec and rec["symbol"] is None):
        return "null_key"
    if parse_time(rec["timestamp"]) is None or any(not (is_number(rec[k]) or rec[k] is None) for k in REQUIRED[1:]):
        return "bad_value"
    return None


def half_away(x):
    return int(math.copysign(math.floor(abs(x) + 0.5), x))


@pytest.fixture(params=["sf0.01", "odd"])
def expected(request, spark):
    from tests.conftest import data_dir

    path = data_dir(request.param)
    msgs = read_table(spark, path, "bar_messages").select("msg_id", "value").collect()
    rej, norm, extras, bars = {}, {}, {}, {}
    for m in msgs:
        for pos, rec in records_of(m["value"]):
            key = (m["msg_id"], pos)
            r = reason(rec)
            if rec is not None:
                extras[key] = {k: v for k, v in rec.items() if k not in BAR_KEYS}
                bars[key] = (
                    parse_time(rec.get("timestamp")),
                    *[float(rec[k]) if is_number(rec.get(k)) else None for k in REQUIRED[1:]],
                    rec.get("symbol") if isinstance(rec.get("symbol"), str) else None,
                )
            if r:
                rej[key] = r
            else:
                vol = rec["volume"]
                norm[key] = (
                    parse_time(rec["timestamp"]),
                    rec["symbol"] if "symbol" in rec else "UNKNOWN",
                    *[None if rec[k] is None else float(rec[k]) for k in ["open", "high", "low", "close"]],
                    None if vol is None else half_away(float(vol)),
                )
    return path, rej, norm, extras, bars


def test_reject_reasons(spark, expected):
    path, rej, _, _, _ = expected
    got = {(r["msg_id"], r["position"]): r["reason"] for r in jobs.reject_invalid(spark, path).collect()}
    assert got == rej


def test_normalized_rows(spark, expected):
    path, _, norm, _, _ = expected
    got = {(r["msg_id"], r["position"]): tuple(r)[2:] for r in jobs.normalize_records(spark, path).collect()}
    assert got == norm


def test_extras(spark, expected):
    path, _, _, extras, _ = expected
    got = {(r["msg_id"], r["position"]): json.loads(r["additional_data"]) for r in jobs.pack_extras(spark, path).collect()}
    assert got == extras


def test_decoded_bars(spark, expected):
    path, _, _, _, bars = expected
    got = {(r["msg_id"], r["position"]): tuple(r)[2:] for r in jobs.decode_bars(spark, path).collect()}
    assert got == bars


def canonical(v):
    """JSON text with numbers compared by value (1000 and 1000.0 are the same JSON number)."""
    def norm(x):
        if isinstance(x, dict):
            return {k: norm(y) for k, y in x.items()}
        if isinstance(x, list):
            return [norm(y) for y in x]
        return float(x) if is_number(x) else x

    return None if v is None else json.dumps(norm(v), sort_keys=True)


def test_decoded_records(spark, expected):
    path = expected[0]
    want = []
    for m in read_table(spark, path, "bar_messages").select("msg_id", "value").collect():
        want += [(m["msg_id"], pos, canonical(rec)) for pos, rec in records_of(m["value"])]
    got = [
        (r["msg_id"], r["position"], canonical(json.loads(r["record"])) if r["record"] is not None else None)
        for r in jobs.decode_records(spark, path).collect()
    ]

    def key(t):
        return (t[0], -1 if t[1] is None else t[1], t[2] or "")

    assert sorted(got, key=key) == sorted(want, key=key)
