"""Streaming jobs on small tick and bar files, step by step against one checkpoint."""

import datetime as dt
import json
import os

import pytest

from marketlake.schemas import BAR_MESSAGES, SLIDING_STATS, TICKS, TUMBLING_STATS
from marketlake.sources import topics
from marketlake.streaming import jobs


def T(s):
    return dt.datetime.fromisoformat("2023-06-26 " + s)


def tick(ts, sym, price, vol, tick_id=0):
    return (tick_id, T(ts), sym, float(price), vol, T(ts))


STEPS = [
    [tick("10:00:00", "AAA", 10, 1), tick("10:00:59.999", "AAA", 20, 2), tick("10:00:30", "BBB", 7, 5), tick("10:01:00", "AAA", 40, 4)],
    [tick("10:00:10", "AAA", 30, 3), tick("10:01:05", "AAA", 60, 6)],
    [tick("10:00:20", "AAA", 999, 9), tick("10:02:05", "BBB", 8, 1)],
]


def write_step(spark, folder, i, rows, schema=TICKS):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"step={i:04d}"))


def run_tumbling(spark, src, out):
    ticks = topics.read_ticks(spark, src, streaming=True, options={"recursiveFileLookup": "true"})
    q = jobs.tumbling_stats_query(ticks, out + "/sink", out + "/ck", available_now=True)
    q.awaitTermination()
    return q


def emitted(spark, out):
    if not os.path.exists(out + "/sink"):
        return []
    df = jobs.read_json_messages(spark, out + "/sink", TUMBLING_STATS)
    return sorted((r["window_start"].strftime("%H:%M"), r["symbol"], r["avg_price"], r["total_volume"]) for r in df.collect())


def test_tumbling_windows_emit_once_after_watermark(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    write_step(spark, src, 0, STEPS[0])
    run_tumbling(spark, src, out)
    # Watermark 10:00:55 after the first step: nothing has closed yet.
    assert emitted(spark, out) == []
    write_step(spark, src, 1, STEPS[1])
    run_tumbling(spark, src, out)
    after_two = emitted(spark, out)
    # The 10:00:10 row arrived behind the watermark but its window was open, so it counts.
    assert ("10:00", "BBB", 7.0, 5) in after_two
    assert [r for r in after_two if r[1] == "AAA"] in ([], [("10:00", "AAA", 20.0, 6)])
    write_step(spark, src, 2, STEPS[2])
    run_tumbling(spark, src, out)
    final = emitted(spark, out)
    # A restart from the checkpoint neither repeats nor loses windows.
    assert len(final) == len(set(final))
    keys = {(w, s) for w, s, _, _ in final}
    assert keys == {("10:00", "AAA"), ("10:00", "BBB"), ("10:01", "AAA")}
    assert ("10:01", "AAA", 50.0, 10) in final


def test_late_ticks_are_counted_one_by_one_across_restarts(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    undated = (0, None, "AAA", 1.0, 1, T("10:09:00"))
    steps = [
        [tick("10:00:00", "AAA", 10, 1), tick("10:02:05.000999", "AAA", 20, 2)],
        [tick("10:01:10", "AAA", 30, 3)] * 7 + [tick("10:02:00", "AAA", 5, 1), undated],
        [tick("10:01:59", "BBB", 1, 1), tick("10:02:59", "BBB", 1, 1)],
    ]
    for i, step in enumerate(steps):
        write_step(spark, src, i, step)
        ticks = topics.read_ticks(spark, src, streaming=True, options={"recursiveFileLookup": "true"})
        jobs.late_counts_query(ticks, out + "/counts", out + "/ck", available_now=True).awaitTermination()
    counts = jobs.read_late_counts(spark, out + "/counts").orderBy("batch_id").collect()
    assert [(r["n_ticks"], r["n_dropped"]) for r in counts] == [(2, 0), (9, 7), (2, 1)]
    assert [r["watermark"] for r in counts] == [None, T("10:02:00"), T("10:02:00")]


def test_sliding_windows_from_messages(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    bars = [("10:00", 10, 100), ("10:01", 12, 200), ("10:02", 17, 600)]
    value = json.dumps([{"timestamp": f"2023-06-26T{t}:00Z", "open": c, "high": c, "low": c, "close": c, "volume": v,
                         "symbol": "AAA"} for t, c, v in bars])
    later = json.dumps({"timestamp": "2023-06-26T10:30:00Z", "open": 1, "high": 1, "low": 1, "close": 1, "volume": 1,
                        "symbol": "BBB"})
    t0 = T("10:03")
    write_step(spark, src, 0, [(1, "raw", 0, 0, None, value, t0)], BAR_MESSAGES)
    write_step(spark, src, 1, [(2, "raw", 0, 1, None, later, t0)], BAR_MESSAGES)
    msgs = topics.read_messages(spark, src, streaming=True, options={"recursiveFileLookup": "true", "maxFilesPerTrigger": 1})
    q = jobs.sliding_stats_query(msgs, out + "/sink", out + "/ck", available_now=True)
    q.awaitTermination()
    got = {
        r["window_start"].strftime("%H:%M"): (r["avg_price"], r["price_volatility"], r["avg_volume"])
        for r in jobs.read_json_messages(spark, out + "/sink", SLIDING_STATS).collect()
        if r["symbol"] == "AAA"
    }
    assert got["09:56"] == (10.0, None, 100.0)
    assert got["09:57"][0] == 11.0 and got["09:57"][1] == pytest.approx(1.414214, abs=1e-6)
    for s in ("09:58", "09:59", "10:00"):
        assert got[s][0] == 13.0 and got[s][1] == pytest.approx(3.605551, abs=1e-6) and got[s][2] == 300.0
    assert got["10:01"][0] == 14.5 and got["10:01"][1] == pytest.approx(3.535534, abs=1e-6)
    assert got["10:02"] == (17.0, None, 600.0)


def test_tick_dedup_keeps_one_row_per_id(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    rows = [tick("10:00:00", "AAA", 10, 1, 1), tick("10:00:01", "AAA", 11, 1, 2)]
    write_step(spark, src, 0, rows + rows[:1])
    write_step(spark, src, 1, rows[1:] + [tick("10:00:02", "AAA", 12, 1, 3)])
    ticks = topics.read_ticks(spark, src, streaming=True, options={"recursiveFileLookup": "true", "maxFilesPerTrigger": 1})
    jobs.tick_dedup_query(ticks, out + "/ticks", out + "/ck", available_now=True).awaitTermination()
    ids = sorted(r["tick_id"] for r in spark.read.parquet(out + "/ticks").collect())
    assert ids == [1, 2, 3]


def test_tick_bars_stream_equals_batch_on_closed_windows(spark, tmp_path):
    from marketlake.operators import bars

    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for i, step in enumerate(STEPS[:2]):
        write_step(spark, src, i, [(k + 10 * i, *r[1:]) for k, r in enumerate(step)])
    ticks = topics.read_ticks(spark, src, streaming=True, options={"recursiveFileLookup": "true"})
    jobs.tick_bars_query(ticks, out + "/bars", out + "/ck", available_now=True).awaitTermination()
    streamed = sorted(spark.read.parquet(out + "/bars").drop("date").collect())
    batch = bars.ohlcv_bars(spark.read.schema(TICKS).option("recursiveFileLookup", "true").parquet(src))
    closed = batch.where("time < timestamp'2023-06-26 10:01:00'").collect()
    assert streamed == sorted(closed)


def test_ingest_of_batches_without_good_records(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for i, value in enumerate(["[]", "{oops", "[{}]"]):
        write_step(spark, src, i, [(i, "raw", 0, i, None, value, T("10:03"))], BAR_MESSAGES)
        msgs = topics.read_messages(spark, src, streaming=True, options={"recursiveFileLookup": "true"})
        jobs.history_ingest_query(msgs, "no_bars", out + "/q", out + "/m", out + "/ck", available_now=True).awaitTermination()
    metrics = spark.read.parquet(out + "/m").orderBy("batch_id").collect()
    assert [(r["messages"], r["rows_stored"], r["rows_rejected"]) for r in metrics] == [(1, 0, 0), (1, 0, 1), (1, 0, 1)]
