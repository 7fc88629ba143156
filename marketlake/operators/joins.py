"""Time-aware joins: as-of (latest completed bar), per-instrument sessions, and arrival lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timefuncs import hhmm_minutes, in_session

BAR_TIE_ORDER = ["close", "open", "high", "low", "volume", "additional_data"]
# Ticks a (symbol, minute) partition may hold before its ticks are spread over salts.
HOT_ROWS = 2_000_000


def as_of_tick_bar(ticks: DataFrame, history: DataFrame, bar_length: str = "1 minute") -> DataFrame:
    """Attach to every tick the latest bar of its symbol that had completed by the tick's time.

    A bar counts from ``time + bar_length`` on. Instead of joining every tick to every bar of its
    symbol, ticks and bars are merged into one time line per (symbol, minute) and each tick takes
    the last bar seen so far; bars are sorted before ticks at equal times, and among bars at one
    time the last in value order wins. A per-(symbol, minute) table of each minute's last bar
    (one row per bar minute, far smaller than the ticks) carries the latest bar into minutes that
    start without one. Minute partitions keep a busy symbol's ticks spread over many tasks; a
    minute holding more than ``HOT_ROWS`` ticks is split further: its ticks are spread over salts
    and its few bar rows are copied to every salt, so each salt still sees every bar. The table of
    such minutes has at most ticks / HOT_ROWS rows and is broadcast.
    """
    length = F.expr(f"INTERVAL {bar_length}")
    t = ticks.where(F.col("timestamp").isNotNull() & F.col("symbol").isNotNull())
    bars = history.select(
        "symbol",
        (F.col("time") + length).alias("_at"),
        F.lit(0).alias("_kind"),
        *[F.col(c).alias(f"_o_{c}") for c in BAR_TIE_ORDER],
        F.struct(F.col("time").alias("bar_time"), F.col("close").alias("bar_close")).alias("_bar"),
    )
    tick_rows = t.select(
        "symbol",
        F.col("timestamp").alias("_at"),
        F.lit(1).alias("_kind"),
        *[F.lit(None).cast(history.schema[c].dataType).alias(f"_o_{c}") for c in BAR_TIE_ORDER],
        F.lit(None).cast("struct<bar_time:timestamp,bar_close:double>").alias("_bar"),
        "tick_id",
        "timestamp",
        "price",
    )
    line = tick_rows.unionByName(bars, allowMissingColumns=True).withColumn("_minute", F.date_trunc("minute", "_at"))
    hot = (
        t.groupBy("symbol", F.date_trunc("minute", "timestamp").alias("_minute")).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > HOT_ROWS).select("symbol", "_minute", F.ceil(F.col("_n") / HOT_ROWS).cast("int").alias("_salts"))
    )
    if hot.limit(1).count() > 0:
        line = line.join(F.broadcast(hot), ["symbol", "_minute"], "left")
        salts = (
            F.when(F.col("_salts").isNull(), F.array(F.lit(0)))
            .when(F.col("_kind") == 1, F.array(F.pmod(F.monotonically_increasing_id(), F.col("_salts")).cast("int")))
            .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))
        )
        line = line.withColumn("_salt", F.explode(salts)).drop("_salts")
    else:
        line = line.withColumn("_salt", F.lit(0))
    order = [F.col("_at"), F.col("_kind")] + [F.col(f"_o_{c}").asc_nulls_first() for c in BAR_TIE_ORDER]
    w = Window.partitionBy("symbol", "_minute", "_salt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    line = line.withColumn("_seen", F.last("_bar", ignorenulls=True).over(w))
    minute_last = bars.withColumn("_minute", F.date_trunc("minute", "_at")).groupBy("symbol", "_minute").agg(
        F.max_by("_bar", F.struct(*[F.col("_at")] + [F.col(f"_o_{c}") for c in BAR_TIE_ORDER])).alias("_last")
    )
    # One row per (symbol, minute) with ticks or bars; each takes the last bar of earlier minutes.
    tick_minutes = line.where(F.col("_kind") == 1).select("symbol", "_minute", F.lit(None).cast(minute_last.schema["_last"].dataType).alias("_last"))
    minutes = minute_last.unionByName(tick_minutes).groupBy("symbol", "_minute").agg(F.max_by("_last", F.col("_last").isNotNull()).alias("_last"))
    before = Window.partitionBy("symbol").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    carry_all = minutes.select("symbol", "_minute", F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    out = line.where(F.col("_kind") == 1).join(carry_all, ["symbol", "_minute"], "left")
    bar = F.coalesce(F.col("_seen"), F.col("_carry"))
    return out.select("tick_id", "symbol", "timestamp", "price", bar["bar_time"].alias("bar_time"), bar["bar_close"].alias("bar_close"))


def instrument_session_filter(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Ticks inside their own instrument's regular session, read in the instrument's time zone.

    The instrument table is a dimension (one row per listing); the optimizer broadcasts it when
    its measured size is under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    inst = instruments.where(F.col("time_zone").isNotNull()).select(
        "symbol",
        F.col("time_zone").alias("_tz"),
        hhmm_minutes("session_open").alias("_open"),
        hhmm_minutes("session_close").alias("_close"),
    )
    t = ticks.where(F.col("timestamp").isNotNull())
    j = t.join(inst, "symbol", "inner")
    keep = in_session("timestamp", F.col("_tz"), F.col("_open"), F.col("_close"))
    return j.where(keep).select("tick_id", "timestamp", "symbol", "price", "volume", "received_at")


def _arrival_buckets(ticks: DataFrame, bucket_seconds: int, limit: int) -> DataFrame:
    """Add ``_b`` (an arrival bucket ordered like received_at) and ``_salt``.

    Buckets are ``bucket_seconds`` wide; one holding more than ``limit`` rows is split by
    millisecond, a millisecond holding more by exact arrival instant, and an instant holding more
    is spread over salts. Ticks of one instant are never "earlier" than each other, so salting
    them changes no result. Each table of busy buckets has at most rows / limit entries and is
    broadcast; levels with nothing busy are skipped after a one-row probe.
    """
    us = F.unix_micros("received_at")
    coarse = F.floor(us / F.lit(bucket_seconds * 1_000_000))
    t = ticks.withColumn("_us", us).withColumn("_b0", coarse).withColumn("_b1", F.floor(us / F.lit(1000)))

    def hot(df, key, flag):
        return (
            df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit)
            .select(key, F.lit(True).alias(flag), F.ceil(F.col("_n") / limit).cast("long").alias(f"{flag}_n"))
        )

    none_l = F.lit(None).cast("long")
    hot0 = hot(t, "_b0", "_h0")
    if hot0.limit(1).count() == 0:
        return t.withColumn("_b", F.struct(F.col("_b0").alias("c"), none_l.alias("m"), none_l.alias("u"))).withColumn(
            "_salt", F.lit(0).cast("long"))
    t = t.join(F.broadcast(hot0), "_b0", "left")
    hot1 = hot(t.where(F.col("_h0")), "_b1", "_h1")
    t = t.join(F.broadcast(hot1), "_b1", "left")
    hot2 = hot(t.where(F.col("_h1")), "_us", "_h2")
    t = t.join(F.broadcast(hot2), "_us", "left")
    b = F.struct(
        F.col("_b0").alias("c"),
        F.when(F.col("_h0"), F.col("_b1")).alias("m"),
        F.when(F.col("_h1"), F.col("_us")).alias("u"),
    )
    salt = F.when(F.col("_h2"), F.pmod(F.monotonically_increasing_id(), F.col("_h2_n"))).otherwise(F.lit(0)).cast("long")
    return t.withColumn("_b", b).withColumn("_salt", salt)


def late_ticks(ticks: DataFrame, delay_seconds: int = 5, window: str = "1 minute", bucket_seconds: int = 10,
               max_rows: int | None = None) -> DataFrame:
    """Ticks whose one-minute window had already closed under the watermark when they arrived.

    The watermark seen by a tick is W - delay, W being the greatest event time among ticks
    received strictly earlier. The running maximum over arrival order is computed per arrival
    bucket: inside a bucket with a window over arrival time, across buckets from a table of
    per-bucket maxima (itself prefixed per day, then across days). Busy buckets are split finer
    (see ``_arrival_buckets``).
    """
    t = _arrival_buckets(ticks, bucket_seconds, int(max_rows or HOT_ROWS))
    inner = Window.partitionBy("_b", "_salt").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_w_in", F.max("timestamp").over(inner))
    # Running maximum over earlier buckets in two levels: inside each arrival day (a window
    # partitioned by day) and across days (a table with one row per day), so no single task
    # orders all buckets of a long history.
    day = F.floor(F.col("_b.c") * F.lit(bucket_seconds) / F.lit(86400)).cast("long")
    per_bucket = t.groupBy("_b").agg(F.max("timestamp").alias("_bmax")).withColumn("_day", day)
    in_day = Window.partitionBy("_day").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_bucket.groupBy("_day").agg(F.max("_bmax").alias("_dmax"))
    days_before = per_day.select(
        "_day", F.max("_dmax").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_dprev")
    )
    prior = per_bucket.select("_b", "_day", F.max("_bmax").over(in_day).alias("_bprev")).join(days_before, "_day", "left")
    prior = prior.select("_b", F.greatest("_bprev", "_dprev").alias("_w_prev"))
    t = t.join(prior, "_b", "left")
    w = F.greatest(F.col("_w_in"), F.col("_w_prev"))
    wm = w - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    t = t.where(F.col("timestamp").isNotNull())
    t = t.withColumn("window_end", F.window("timestamp", window).end).withColumn("watermark", wm)
    return t.where(F.col("window_end") <= F.col("watermark")).select(
        "tick_id", "symbol", "timestamp", "received_at", "window_end", "watermark"
    )
