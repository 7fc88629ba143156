"""Message topics as Spark sources and sinks.

A topic is either Kafka (``format="kafka"``, with the usual ``kafka.bootstrap.servers`` and
``subscribe``/``topic`` options; needs the Kafka connector on the classpath) or a folder of files
(``parquet``, ``json`` or ``text``), which is how topics are replayed and tested offline. Every
reader returns the message columns ``msg_id, partition, offset, key, value, published_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marketlake.schemas import BAR_MESSAGES, TICKS
from marketlake.session import pin_utc


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        # A message id that survives replays: its position in the topic.
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("published_at"),
    )


def read_messages(spark: SparkSession, path_or_topic: str, fmt: str = "parquet", streaming: bool = False,
                  options=None, starting: str = "earliest") -> DataFrame:
    """Read a bar topic. Kafka reads start from ``starting`` ("earliest" replays the topic);
    folder topics hold the message columns (Parquet, JSON) or one message per line (text)."""
    pin_utc(spark)
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", path_or_topic)
        opts.setdefault("startingOffsets", starting)
        reader = spark.readStream if streaming else spark.read
        return _from_kafka(reader.format("kafka").options(**opts).load())
    if fmt == "text":
        # One message per line; the file and the row's unique position in this read identify it.
        reader = (spark.readStream if streaming else spark.read).options(**opts)
        raw = reader.text(path_or_topic).select(
            "value", F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_modification_time").alias("published_at"),
        )
        return raw.select(
            F.xxhash64("_file", F.monotonically_increasing_id()).alias("msg_id"),
            F.lit(path_or_topic).alias("topic"), F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("long").alias("offset"), F.lit(None).cast("string").alias("key"),
            "value", "published_at",
        )
    reader = (spark.readStream if streaming else spark.read).schema(BAR_MESSAGES).options(**opts)
    return reader.format(fmt).load(path_or_topic)


def tick_rows(messages: DataFrame) -> DataFrame:
    """Ticks of messages (``value``, ``timestamp``) that hold one tick object or an array of them.

    A message that cannot be parsed gives one row with its arrival time and no other value; an empty array gives none.
    """
    parsed = F.from_json(F.col("value").cast("string"), ArrayType(TICKS))
    unknown = F.array(F.lit(None).cast(TICKS))
    return messages.select(F.explode(F.coalesce(parsed, unknown)).alias("t"), F.col("timestamp").alias("_published")).select(
        "t.tick_id", "t.timestamp", "t.symbol", "t.price", "t.volume",
        F.coalesce(F.col("t.received_at"), F.col("_published")).alias("received_at"),
    )


def read_ticks(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False, options=None) -> DataFrame:
    """Ticks from a folder (or a Kafka topic of tick JSON objects)."""
    pin_utc(spark)
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", path)
        opts.setdefault("startingOffsets", "latest")
        raw = (spark.readStream if streaming else spark.read).format("kafka").options(**opts).load()
        return tick_rows(raw)
    reader = (spark.readStream if streaming else spark.read).schema(TICKS).options(**opts)
    return reader.format(fmt).load(path)


def publish(messages: DataFrame, path_or_topic: str, fmt: str = "text", options=None) -> None:
    """Write one unkeyed message per row of ``value`` to a topic or a folder."""
    out = messages.select("value")
    if fmt == "kafka":
        out.write.format("kafka").options(topic=path_or_topic, **(options or {})).save()
    elif fmt == "text":
        out.write.mode("append").text(path_or_topic)
    else:
        out.write.mode("append").format(fmt).save(path_or_topic)
