"""Structured Streaming jobs over the tick and bar topics.

Each job takes a streaming DataFrame (see ``marketlake.sources.topics``), a sink location and a
checkpoint location, starts one query and returns its ``StreamingQuery`` without blocking. The
checkpoint holds source offsets and window state, so a restarted query resumes where it stopped.
Windowed aggregates run in append mode behind an event-time watermark: a window is emitted once,
after the watermark passes its end, and rows arriving behind the watermark are dropped.
``late_counts_query`` counts those rows, batch by batch, for as long as the stream lives.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators import bars, records
from marketlake.sources.store import BarTable


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep window and dedup state in RocksDB (on local disk, checkpointed) rather than in executor
    memory, unless the session already names a state store. Set before a query's first run: a
    checkpoint keeps the provider it was created with."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def with_trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def _json_sink(rows: DataFrame, sink: str, checkpoint: str, fmt: str, options, available_now, processing_time,
               name: str) -> StreamingQuery:
    """Append each row as one JSON message (``value``) to a Kafka topic or a text folder."""
    out = records.encode_json(rows)
    w = out.writeStream.outputMode("append").option("checkpointLocation", checkpoint).queryName(name)
    if fmt == "kafka":
        w = w.format("kafka").option("topic", sink).options(**(options or {}))
    else:
        w = w.format("text").option("path", sink)
    return with_trigger(w, available_now, processing_time).start()


def tumbling_stats_query(ticks: DataFrame, sink: str, checkpoint: str, fmt: str = "text", delay: str = "5 seconds",
                         options=None, available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Per symbol and one-minute event-time window: mean tick price and total volume."""
    use_rocksdb_state(ticks.sparkSession)
    t = ticks.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    stats = bars.tumbling_stats(t)
    return _json_sink(stats, sink, checkpoint, fmt, options, available_now, processing_time, "tumbling_stats")


def sliding_stats_query(messages: DataFrame, sink: str, checkpoint: str, fmt: str = "text", delay: str = "1 minute",
                        options=None, available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Decode bar messages, then five-minute windows sliding by one minute per symbol."""
    use_rocksdb_state(messages.sparkSession)
    decoded = records.decode_bars(messages).where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    stats = bars.sliding_stats(decoded, time_col="timestamp")
    return _json_sink(stats, sink, checkpoint, fmt, options, available_now, processing_time, "sliding_stats")


def tick_bars_query(ticks: DataFrame, table_path: str, checkpoint: str, delay: str = "5 seconds",
                    available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """One-minute OHLCV bars from ticks, appended to a date-partitioned Parquet bar table.

    The file sink commits each batch in its own log, so a replayed batch adds no files twice.
    """
    use_rocksdb_state(ticks.sparkSession)
    t = ticks.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    out = bars.ohlcv_bars(t).withColumn("date", F.to_date("time"))
    w = (
        out.writeStream.outputMode("append").format("parquet").option("path", table_path)
        .option("checkpointLocation", checkpoint).partitionBy("date").queryName("tick_bars")
    )
    return with_trigger(w, available_now, processing_time).start()


def tick_dedup_query(ticks: DataFrame, sink_path: str, checkpoint: str, delay: str = "10 minutes",
                     available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Forward ticks with repeated deliveries of a tick id removed (first one received wins).

    Dedup state for an id is kept only until the watermark passes its event time, so state stays
    bounded by the watermark delay.
    """
    use_rocksdb_state(ticks.sparkSession)
    t = ticks.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    out = t.dropDuplicatesWithinWatermark(["tick_id"])
    w = (
        out.writeStream.outputMode("append").format("parquet").option("path", sink_path)
        .option("checkpointLocation", checkpoint).queryName("tick_dedup")
    )
    return with_trigger(w, available_now, processing_time).start()


def write_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace the partitions that ``df`` holds, so that a batch run again does not store its rows twice."""
    (
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions).parquet(path)
    )


LATE_COUNTS_SCHEMA = (
    "received_from timestamp, watermark timestamp, n_ticks long, n_dropped long, latest_ms long, batch_id long"
)


def read_late_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LATE_COUNTS_SCHEMA).parquet(path)


def late_counts_query(ticks: DataFrame, counts_path: str, checkpoint: str, delay_seconds: float = 5,
                      available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Per micro-batch: all ticks, and those whose one-minute window had closed before the batch began.

    Spark's own progress counts dropped groups, not rows, and forgets old batches. Here the watermark comes from
    the stored counts of all earlier batches, so it also holds after a restart. Ticks with a NULL timestamp are
    never late.
    """
    spark = ticks.sparkSession
    spark.createDataFrame([], LATE_COUNTS_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(counts_path)

    def count(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = read_late_counts(session, counts_path).where(F.col("batch_id") < batch_id)
        latest = earlier.agg(F.max("latest_ms")).first()[0]
        watermark = F.lit(None if latest is None else latest - int(delay_seconds * 1000)).cast("long")
        window_end = (F.floor(F.unix_seconds("timestamp") / 60) + 1) * 60_000
        counts = batch.agg(
            F.min("received_at").alias("received_from"),
            F.timestamp_millis(watermark).alias("watermark"),
            F.count("*").alias("n_ticks"),
            F.count_if(window_end <= watermark).alias("n_dropped"),
            F.unix_millis(F.max("timestamp")).alias("latest_ms"),
        )
        write_batch(counts.withColumn("batch_id", F.lit(batch_id).cast("long")), counts_path, ["batch_id"])

    w = ticks.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).queryName("late_counts")
    return with_trigger(w, available_now, processing_time).start()


class HistoryIngest:
    """``foreachBatch`` body that validates bar messages and stores them.

    Per micro-batch: accepted records go to the history table, rejects (with message id, raw text and reason) to the
    quarantine folder, and one metrics row records messages read, rows stored, rows rejected and the store duration.
    Every output is written to partitions named for the stream and the batch, so a batch replayed after a failure
    replaces its own earlier output instead of adding to it; the offsets are committed by the checkpoint only after this
    function returns. ``stream`` tells the batches of several streams into one table apart.
    """

    def __init__(self, history: str, quarantine_path: str, metrics_path: str, stream: str):
        self.history = history
        self.quarantine_path = quarantine_path
        self.metrics_path = metrics_path
        self.stream = stream

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = time.time()
        # Messages are counted while they are read for the first time. They are dealt out anew before they are parsed, as a
        # file may hold so many that one task would keep a large part of the batch.
        seen = Observation(f"messages_{batch_id}")
        messages = batch.observe(seen, F.count(F.lit(1)).alias("messages")).select("msg_id", "value", "published_at")
        sorted_out = records.sort_out(messages.hint("rebalance")).persist()
        try:
            stored, rejected = sorted_out.agg(F.count_if(F.col("reason").isNull()), F.count_if(F.col("reason").isNotNull())).first()
            # Spark drops the reading, and with it the count, from the plan of a query that turns out to have no rows.
            n_messages = seen.get["messages"] if stored + rejected else batch.count()
            BarTable(spark, self.history).store_batch(sorted_out.where(F.col("reason").isNull()), f"{self.stream}-{batch_id}")
            bad = sorted_out.where(F.col("reason").isNotNull()).select(
                "msg_id", "position", "reason", "raw", "published_at", F.lit(False).alias("stored"),
            ).withColumn("batch_id", F.lit(batch_id).cast("long"))
            write_batch(bad.hint("rebalance"), self.quarantine_path, ["batch_id"])
        finally:
            sorted_out.unpersist()
        metrics = spark.createDataFrame(
            [(batch_id, n_messages, stored, rejected, int((time.time() - start) * 1000))],
            "batch_id long, messages long, rows_stored long, rows_rejected long, duration_ms long",
        )
        write_batch(metrics.coalesce(1), self.metrics_path, ["batch_id"])


def history_ingest_query(messages: DataFrame, history: str, quarantine_path: str, metrics_path: str,
                         checkpoint: str, available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Consume the bar topic, validate and normalise records, store good ones in table ``history``, quarantine the rest.

    The table is made if it doesn't exist. The checkpoint folder names the stream.
    """
    BarTable.create(messages.sparkSession, history)
    sink = HistoryIngest(history, quarantine_path, metrics_path, hashlib.blake2b(checkpoint.encode(), digest_size=6).hexdigest())
    w = messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).queryName("history_ingest")
    return with_trigger(w, available_now, processing_time).start()


def read_json_messages(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a folder of JSON messages written by the stats jobs."""
    raw = spark.read.text(path)
    return raw.select(F.from_json("value", schema).alias("r")).select("r.*")
