"""Vendor feeds: published fetch messages decode back to the landed rows, in order."""

import datetime as dt
import json
import math

from marketlake.plans import maintenance
from marketlake.sources.tables import read_table


def clean(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def test_published_fetches_round_trip(spark, sf001):
    msgs = maintenance.publish_bar_batches(spark, sf001).collect()
    got = {}
    for m in msgs:
        bars = json.loads(m["value"])
        assert m["n_bars"] == len(bars)
        times = [b["timestamp"] for b in bars]
        assert times == sorted(times)
        for b in bars:
            ts = dt.datetime.fromisoformat(b["timestamp"]).astimezone(dt.timezone.utc).replace(tzinfo=None)
            row = (m["vendor"], m["symbol"], m["fetched_at"], ts,
                   *[clean(b.get(k)) for k in ["open", "high", "low", "close", "volume"]])
            got[row] = got.get(row, 0) + 1
    want = {}
    for r in read_table(spark, sf001, "vendor_bars").collect():
        row = (r["vendor"], r["symbol"], r["fetched_at"], r["timestamp"],
               *[clean(r[k]) for k in ["open", "high", "low", "close", "volume"]])
        want[row] = want.get(row, 0) + 1
    assert got == want


def test_text_topic_round_trip(spark, sf001, tmp_path):
    from marketlake.operators import records
    from marketlake.sources import topics, vendors

    msgs = vendors.fetch_messages(read_table(spark, sf001, "vendor_bars"))
    topics.publish(msgs, str(tmp_path / "topic"), fmt="text")
    back = topics.read_messages(spark, str(tmp_path / "topic"), fmt="text")
    assert back.count() == msgs.count()
    assert back.select("msg_id").distinct().count() == back.count()
    decoded = records.decode_bars(back).count()
    assert decoded == read_table(spark, sf001, "vendor_bars").count()
