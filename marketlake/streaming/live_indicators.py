"""Current indicators of every symbol while bars stream in, in whatever order they come.

A symbol's state is its last bars by time, as many as an indicator looks back. A late bar takes its place among them, and a
bar that is published again replaces the earlier one. Bars are never taken away, so older ones can't matter again and
the state stays small.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlake.functions.numeric import EMA_DECAY
from marketlake.operators import records
from marketlake.session import ship_python_code
from marketlake.streaming.jobs import use_rocksdb_state, with_trigger, write_batch

WINDOW, CHANGES = 20, 15
KEPT = max(WINDOW, CHANGES + 1)
# Microseconds, closes, and what each bar was published as: published_at, msg_id, position.
STATE = "times array<long>, closes array<double>, versions array<array<long>>"
CURRENT = "symbol string, time timestamp, close double, sma_20 double, ema_20 double, rsi_14 double"


def indicators_of(closes: list[float | None]) -> tuple[float | None, float | None, float | None]:
    """Moving average, weighted average and relative strength at the last of some closes."""
    last = closes[-WINDOW:]
    known = [c for c in last if c is not None]
    if not known:
        sma = ema = None
    else:
        sma = sum(known) / len(known)
        weights = [EMA_DECAY ** (k + 1) for k in range(len(last))]
        ema = sum((c or 0.0) * w for c, w in zip(reversed(last), weights)) / sum(weights)
    moves = [0.0 if a is None or b is None else b - a for a, b in zip(closes, closes[1:])][-CHANGES:]
    rises, all_moves = sum(m for m in moves if m > 0), sum(map(abs, moves))
    return sma, ema, 100.0 * rises / all_moves if all_moves > 0 else None


def _update(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    times, closes, versions = (list(part) for part in state.get) if state.exists else ([], [], [])
    versions = [tuple(v) for v in versions]
    for batch in batches:
        for at, close, *version in batch[["at", "close", "published", "msg_id", "position"]].itertuples(index=False):
            version, close = tuple(map(int, version)), None if pd.isna(close) else float(close)
            i = bisect_left(times, at)
            if i < len(times) and times[i] == at:
                if version >= versions[i]:
                    closes[i], versions[i] = close, version
            elif i or len(times) < KEPT:
                times.insert(i, int(at))
                closes.insert(i, close)
                versions.insert(i, version)
                if len(times) > KEPT:
                    del times[0], closes[0], versions[0]
    state.update((times, closes, [list(v) for v in versions]))
    yield pd.DataFrame([(key[0], pd.Timestamp(times[-1], unit="us"), closes[-1], *indicators_of(closes))],
                       columns=[c.split()[0] for c in CURRENT.split(", ")])


def live_indicators_query(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                          processing_time: str | None = None) -> StreamingQuery:
    """Write the row of each symbol whose bars changed to the folder ``path``, one partition per micro-batch."""
    use_rocksdb_state(messages.sparkSession)
    ship_python_code()
    accepted = records.classify(messages).where(F.col("reason").isNull())
    bars = accepted.select("msg_id", "position", F.unix_micros("published_at").alias("published"), *records.history_columns())
    bars = bars.select("symbol", F.unix_micros("time").alias("at"), "close", "published", "msg_id", "position")
    current = bars.groupBy("symbol").applyInPandasWithState(_update, CURRENT, STATE, "update", GroupStateTimeout.NoTimeout)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"])

    w = current.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return with_trigger(w.queryName("live_indicators"), available_now, processing_time).start()


def read_live_indicators(spark: SparkSession, path: str) -> DataFrame:
    """The latest row of each symbol."""
    rows = spark.read.schema(CURRENT + ", batch_id long").parquet(path)
    return rows.groupBy("symbol").agg(F.max_by(F.struct(*rows.columns[1:-1]), "batch_id").alias("row")).select("symbol", "row.*")
