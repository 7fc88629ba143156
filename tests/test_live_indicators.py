"""The indicator stream against the batch operators, however the messages are cut into batches. All bars are made up."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from marketlake.operators import indicators, records
from marketlake.schemas import BAR_MESSAGES
from marketlake.sources import topics
from marketlake.streaming import live_indicators


def last_rows(messages):
    """Each symbol's last bar with its indicators, from the last version of every bar."""
    rows = records.classify(messages).where("reason is null").select("msg_id", "position", "published_at", *records.history_columns(),
                                                                     records.extras_json().alias("additional_data"))
    bar = F.max_by(F.struct("open", "high", "low", "close", "volume", "additional_data"), F.struct("published_at", "msg_id", "position"))
    bars = rows.groupBy("symbol", "time").agg(bar.alias("bar")).select("symbol", "time", "bar.*")
    return indicators.latest_indicators(bars, dt.datetime(2100, 1, 1))


def rounded(rows):
    return sorted((r["symbol"], r["time"], *(None if v is None else round(v, 6) for v in r[2:])) for r in rows)


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_late_and_corrected_bars_take_their_place(spark, tmp_path, batches):
    r, start = random.Random(11), dt.datetime(2025, 3, 3, 15)
    messages = []
    for i in range(60):
        bars = [{"timestamp": (start + dt.timedelta(minutes=max(0, i + r.randint(-30, 5)))).isoformat(), "open": 1, "high": 1, "low": 1,
                 "close": r.choice([None, *range(90, 110)]), "volume": 1} | r.choice([{}, {"symbol": "AAA"}, {"symbol": "BBB"}])
                for _ in range(r.randint(0, 4))]
        messages.append((i, "raw", 0, i, None, json.dumps(bars), start + dt.timedelta(minutes=i // 3)))
    messages += messages[-1:]
    size = -(-len(messages) // batches)
    for b in range(batches):
        some = messages[b * size:(b + 1) * size]
        spark.createDataFrame(some, BAR_MESSAGES).coalesce(1).write.parquet(f"{tmp_path}/topic/{b}")
        stream = topics.read_messages(spark, f"{tmp_path}/topic", streaming=True, options={"recursiveFileLookup": "true"})
        live_indicators.live_indicators_query(stream, f"{tmp_path}/out", f"{tmp_path}/progress", available_now=True).awaitTermination()
    got = live_indicators.read_live_indicators(spark, f"{tmp_path}/out").collect()
    assert len(got) == 3 and rounded(got) == rounded(last_rows(spark.createDataFrame(messages, BAR_MESSAGES)).collect())
