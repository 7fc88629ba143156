"""Per-symbol technical indicators over the bar history.

Each symbol's rows are taken in the fixed order of ``functions.ordering.HISTORY_ORDER`` (time,
then the row's values, NULLs first), and every indicator is a function of a row and the rows
before it. Bounded look-backs (moving averages, lags, RSI sums) are window frames evaluated in
(symbol, bucket) partitions, buckets being UTC days split further when busy (``history_buckets``),
with the rows just before each bucket copied in as context (``operators.sequencing``); unbounded
ones (expanding mean, full-history EMA) carry a small per-bucket summary forward. No step holds a
whole symbol, a whole busy day or a whole group of copies in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import EMA_DECAY
from marketlake.functions.ordering import HISTORY_ORDER, ascending, descending
from marketlake.operators import sequencing as sq
from marketlake.operators.history import cutoff

KEYS = ["symbol"]
EMA_DROPPED = 1e-20  # weight below which older blocks are left out


# Rows a (symbol, bucket) partition may hold before it is split further.
BUCKET_ROWS = 2_000_000


def _order_key(c: str) -> Column:
    """A monotone, float-free stand-in for an order column (doubles become clamped decimals).

    Distinct prices that agree to 18 decimal places share a value; that only coarsens a bucket,
    it never reorders rows.
    """
    col = F.col(c)
    if c in ("open", "high", "low", "close"):
        return F.least(F.greatest(col, F.lit(-1e19)), F.lit(1e19)).cast("decimal(38,18)")
    return col


def history_buckets(history: DataFrame, keys=KEYS, max_rows: int | None = None) -> DataFrame:
    """Add ``_bkt``: an order-compatible bucket that keeps every partition below ``max_rows``.

    Normally the bucket is the UTC date. A (symbol, date) holding more rows is split by minute; a
    (symbol, minute) holding more still is split by the row's values, and a group of identical
    copies holding more is split by a salt (copies have no order among themselves). Bucket
    values are structs ordered like the rows, so numbering per bucket and prefix sums over
    buckets stay exact. The tables of hot days, minutes and copy groups have at most
    rows / max_rows entries each, a proven bound, so they are broadcast; when no day is hot
    (checked with a one-row probe) the finer levels are not computed at all.
    """
    limit = int(max_rows or BUCKET_ROWS)
    day, minute = F.to_date("time"), F.date_trunc("minute", "time")
    values = F.struct(*[_order_key(c).alias(c) for c in HISTORY_ORDER])
    none = {
        "m": F.lit(None).cast("timestamp"),
        "v": F.lit(None).cast(history.select(values.alias("v")).schema["v"].dataType),
        "s": F.lit(None).cast("long"),
    }

    def bucket(d, m=None, v=None, s=None):
        return F.struct(d.alias("d"), (m if m is not None else none["m"]).alias("m"),
                        (v if v is not None else none["v"]).alias("v"), (s if s is not None else none["s"]).alias("s"))

    hot_days = (
        history.groupBy(*keys, day.alias("_hd")).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > limit).select(*keys, "_hd", F.lit(True).alias("_hot_day"))
    )
    if hot_days.limit(1).count() == 0:
        return history.withColumn("_bkt", bucket(day))
    h = history.withColumn("_hd", day).withColumn("_hm", minute).join(F.broadcast(hot_days), [*keys, "_hd"], "left")
    hot_minutes = (
        h.where(F.col("_hot_day")).groupBy(*keys, "_hm").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > limit).select(*keys, "_hm", F.lit(True).alias("_hot_min"))
    )
    h = h.join(F.broadcast(hot_minutes), [*keys, "_hm"], "left").withColumn("_v", values)
    copies = (
        h.where(F.col("_hot_min")).groupBy(*keys, "_hm", "_v")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_distinct(F.struct(*HISTORY_ORDER)).alias("_k"))
        .where((F.col("_n") > limit) & (F.col("_k") == 1))
        .select(*keys, "_hm", "_v", F.ceil(F.col("_n") / limit).cast("long").alias("_salts"))
    )
    h = h.join(F.broadcast(copies), [*keys, "_hm", "_v"], "left")
    b = bucket(
        F.col("_hd"),
        F.when(F.col("_hot_day"), F.col("_hm")),
        F.when(F.col("_hot_min"), F.col("_v")),
        F.when(F.col("_salts").isNotNull(), F.pmod(F.monotonically_increasing_id(), F.col("_salts"))),
    )
    return h.withColumn("_bkt", b).drop("_hd", "_hm", "_v", "_hot_day", "_hot_min", "_salts")


def sequence_history(history: DataFrame, with_total: bool = False, keys=KEYS) -> DataFrame:
    """Number each symbol's rows 0, 1, ... in history order (column ``_seq``), per bucket."""
    h = history_buckets(history, keys)
    out = sq.number_rows(h, keys, ascending(HISTORY_ORDER), F.col("_bkt"), with_total=with_total)
    return out.drop("_bkt")


def trailing_frame(history: DataFrame, lookback: int, keys=KEYS, with_total: bool = False):
    """Sequence ``history`` and add each bucket's ``lookback`` predecessors as context.

    Returns the frame and its window; evaluate frame columns, then call ``finish``.
    """
    h = history_buckets(history, keys)
    df = sq.with_lookback(h, keys, ascending(HISTORY_ORDER), F.col("_bkt"), lookback, with_total=with_total)
    return df.drop("_bkt"), sq.bucket_window(keys)


def finish(df: DataFrame) -> DataFrame:
    return sq.finish(df)


# Column builders over the window ``w`` of a trailing frame (ordered by ``_seq``).

def sma_col(w: Window, n: int, value: str = "close") -> Column:
    """Mean of the non-null values among this row and the n - 1 before it; NULL if none."""
    return F.avg(value).over(w.rowsBetween(-(n - 1), 0))


def ema_col(w: Window, n: int, decay: float = EMA_DECAY, value: str = "close", skip_nulls: bool = False) -> Column:
    """Normalised exponentially weighted mean of the latest ``n`` values.

    With k = 1 for this row up to m = min(n, rows so far): sum(v_k r^k) / sum(r^k). A NULL value
    adds nothing to the numerator; it keeps its weight in the denominator unless ``skip_nulls``.
    NULL when all m values are NULL.
    """
    prev = [F.col(value)] + [F.lag(value, k).over(w) for k in range(1, n)]
    terms = [F.coalesce(v, F.lit(0.0)) * (decay ** (k + 1)) for k, v in enumerate(prev)]
    num = sum(terms[1:], terms[0])
    if skip_nulls:
        weights = [F.when(v.isNotNull(), decay ** (k + 1)).otherwise(0.0) for k, v in enumerate(prev)]
        den = sum(weights[1:], weights[0])
    else:
        m = F.least(F.col(sq.SEQ) + 1, F.lit(n)).cast("double")
        den = F.lit(decay) * (F.lit(1.0) - F.pow(F.lit(decay), m)) / F.lit(1.0 - decay)
    nonnull = F.count(value).over(w.rowsBetween(-(n - 1), 0))
    return F.when(nonnull > 0, num / den)


def change_col(w: Window, value: str = "close") -> Column:
    """This row's value minus the previous row's; NULL on the first row or when either is NULL."""
    return F.col(value) - F.lag(value, 1).over(w)


def gain_col(w: Window, changes: int, change: str = "change") -> Column:
    return F.sum(F.greatest(F.coalesce(F.col(change), F.lit(0.0)), F.lit(0.0))).over(w.rowsBetween(-(changes - 1), 0))


def loss_col(w: Window, changes: int, change: str = "change") -> Column:
    return F.sum(F.greatest(-F.coalesce(F.col(change), F.lit(0.0)), F.lit(0.0))).over(w.rowsBetween(-(changes - 1), 0))


def rsi_from(gain: Column, loss: Column) -> Column:
    """100 * G / (G + L): 100 with rises only, NULL without any movement. No smoothing."""
    return F.when(gain + loss > 0, F.lit(100.0) * gain / (gain + loss))


# Operators, one output row per history row (copies included).

def sma(history: DataFrame, n: int = 20, name: str = "sma_20") -> DataFrame:
    df, w = trailing_frame(history, n - 1)
    return finish(df.withColumn(name, sma_col(w, n))).select("time", "symbol", "close", name)


def sma_expanding(history: DataFrame, name: str = "sma_all") -> DataFrame:
    """Mean of every non-null close so far, from running sums carried across date buckets."""
    seqd = sequence_history(history)
    out = sq.running_sums(seqd, KEYS, {"_sum": F.col("close"), "_cnt": F.col("close").isNotNull().cast("double")})
    out = out.withColumn(name, F.when(F.col("_cnt") > 0, F.col("_sum") / F.col("_cnt")))
    return out.select("time", "symbol", "close", name)


def ema(history: DataFrame, n: int = 20, decay: float = EMA_DECAY, name: str = "ema_20",
        skip_nulls: bool = False) -> DataFrame:
    """Normalised EMA of the latest ``n`` closes; ``skip_nulls`` drops NULL closes' weights."""
    df, w = trailing_frame(history, n - 1)
    return finish(df.withColumn(name, ema_col(w, n, decay, skip_nulls=skip_nulls))).select("time", "symbol", "close", name)


def ema_block(decay: float) -> int:
    """Rows after which a close weighs less than ``EMA_DROPPED``."""
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    return math.ceil(math.log(EMA_DROPPED) / math.log(decay))


def ema_full_history(history: DataFrame, decay: float = EMA_DECAY, block: int | None = None,
                     name: str = "ema_all") -> DataFrame:
    """Normalised EMA over all closes so far, sum(c_k r^k) / sum(r^k), k = 1 for this row.

    Each symbol's sequence is cut into blocks of ``block`` rows (j = place in the block). For a row
    in block b the weighted sum is r^j times the running sum of c * r^-j over b's earlier rows,
    plus r^block times the same sum over all of block b - 1; blocks further back weigh below
    r^block, which ``ema_block`` keeps below 1e-20, and are dropped.

    Running sums run inside the (symbol, date) partitions of the numbering step. The parts of a
    block that lie in earlier dates, and the previous block's total, come from a small table of
    per-(symbol, date, block) sums, grouped per (symbol, date) so that it joins on the same keys as
    the partitioning: the rows are shuffled once. The denominator has the closed form
    r (1 - r^i) / (1 - r) over i rows.
    """
    r = float(decay)
    block = block or ema_block(r)
    seqd = sequence_history(history)
    j = F.expr(f"{sq.SEQ} % {block}")
    b = seqd.withColumn("_sb", F.expr(f"{sq.SEQ} div {block}")).withColumn("_j", j)
    b = b.withColumn("_v", F.coalesce(F.col("close"), F.lit(0.0)) * F.pow(F.lit(r), -F.col("_j")))
    w = Window.partitionBy(*KEYS, sq.BUCKET, "_sb").orderBy(sq.SEQ).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_s", F.sum("_v").over(w))
    # Per (symbol, date, block): its sum of c * r^-j and the first non-null close position.
    parts = b.groupBy(*KEYS, sq.BUCKET, "_sb").agg(
        F.sum("_v").alias("_t"), F.min(F.when(F.col("close").isNotNull(), F.col(sq.SEQ))).alias("_first_nn")
    )
    # One chain of windows over the small table: the block's sum over earlier dates, the previous
    # block's total (blocks are consecutive because the sequence is dense), the first non-null.
    by_block = Window.partitionBy(*KEYS, "_sb")
    by_key = Window.partitionBy(*KEYS).orderBy("_sb", sq.BUCKET)
    parts = (
        parts.withColumn("_earlier", F.coalesce(
            F.sum("_t").over(by_block.orderBy(sq.BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_block_total", F.sum("_t").over(by_block))
        .withColumn("_opens", F.lag("_sb").over(by_key).isNull() | (F.lag("_sb").over(by_key) != F.col("_sb")))
        .withColumn("_prev_at_open", F.when(F.col("_opens"), F.lag("_block_total").over(by_key)))
        .withColumn("_prev", F.coalesce(F.first("_prev_at_open", ignorenulls=True).over(
            by_block.orderBy(sq.BUCKET).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), F.lit(0.0)))
        .withColumn("_first", F.min("_first_nn").over(Window.partitionBy(*KEYS)))
    )
    carries = parts.groupBy(*KEYS, sq.BUCKET).agg(
        F.map_from_entries(F.collect_list(F.struct("_sb", F.struct("_earlier", "_prev")))).alias("_carry"),
        F.first("_first").alias("_first"),
    )
    out = b.join(carries, [*KEYS, sq.BUCKET], "inner")
    c = F.col("_carry")[F.col("_sb")]
    full = F.pow(F.lit(r), F.col("_j")) * (F.col("_s") + c["_earlier"] + F.lit(r ** block) * c["_prev"])
    value = full * (1.0 - r) / (F.lit(1.0) - F.pow(F.lit(r), F.col(sq.SEQ) + 1))
    out = out.withColumn(name, F.when(F.col(sq.SEQ) >= F.col("_first"), value))
    return out.select("time", "symbol", "close", name)


def price_change(history: DataFrame) -> DataFrame:
    df, w = trailing_frame(history, 1)
    return finish(df.withColumn("change", change_col(w))).select("time", "symbol", "close", "change")


def gain_loss(history: DataFrame, changes: int = 15) -> DataFrame:
    df, w = trailing_frame(history, changes)
    df = df.withColumn("change", change_col(w))
    df = df.withColumn("gain", gain_col(w, changes)).withColumn("loss", loss_col(w, changes))
    return finish(df).select("time", "symbol", "close", "gain", "loss")


def rsi(history: DataFrame, changes: int = 15, name: str = "rsi_14") -> DataFrame:
    df, w = trailing_frame(history, changes)
    df = df.withColumn("change", change_col(w))
    df = df.withColumn(name, rsi_from(gain_col(w, changes), loss_col(w, changes)))
    return finish(df).select("time", "symbol", "close", name)


def trailing_history(history: DataFrame, n: int = 20) -> DataFrame:
    """The closes of the up to ``n`` rows ending at each row, oldest first, NULLs kept."""
    df, w = trailing_frame(history, n - 1)
    # collect_list skips NULLs, so collect one-field structs and unwrap them.
    closes = F.collect_list(F.struct(F.col("close").alias("c"))).over(w.rowsBetween(-(n - 1), 0))
    df = df.withColumn("closes", F.transform(closes, lambda s: s["c"]))
    return finish(df).select("time", "symbol", "close", "closes")


def add_indicators(df: DataFrame, w: Window, sma_n: int = 20, ema_n: int = 20, rsi_changes: int = 15) -> DataFrame:
    """Add sma_20, ema_20 and rsi_14 to a trailing frame (look-back >= max(sma_n - 1, ema_n - 1, rsi_changes))."""
    df = df.withColumn("change", change_col(w))
    return (
        df.withColumn("sma_20", sma_col(w, sma_n))
        .withColumn("ema_20", ema_col(w, ema_n))
        .withColumn("rsi_14", rsi_from(gain_col(w, rsi_changes), loss_col(w, rsi_changes)))
        .drop("change")
    )


def indicators(history: DataFrame, sma_n: int = 20, ema_n: int = 20, rsi_changes: int = 15) -> DataFrame:
    """Every history row with sma_20, ema_20 and rsi_14, computed in one window pass."""
    cols = history.columns
    df, w = trailing_frame(history, max(sma_n - 1, ema_n - 1, rsi_changes))
    return finish(add_indicators(df, w, sma_n, ema_n, rsi_changes)).select(*cols, "sma_20", "ema_20", "rsi_14")


def latest_indicators(history: DataFrame, as_of, lookback: int = 20) -> DataFrame:
    """Indicators of each symbol's last row at or before ``as_of``.

    Only the last ``lookback + 1`` rows of a symbol can influence its last row. Each task keeps no more of a symbol's rows
    before the shuffle (a WindowGroupLimit), and the indicators' window runs over those alone.
    """
    h = history.where(F.col("time") <= F.lit(cutoff(as_of)))
    newest = Window.partitionBy(*KEYS).orderBy(*descending(HISTORY_ORDER))
    tail = h.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= lookback + 1)
    tail = tail.withColumn(sq.SEQ, F.count(F.lit(1)).over(Window.partitionBy(*KEYS)) - F.col("_rank"))
    df = add_indicators(tail, Window.partitionBy(*KEYS).orderBy(sq.SEQ))
    return df.where(F.col("_rank") == 1).select("symbol", "time", "close", "sma_20", "ema_20", "rsi_14")


def recency_weights(history: DataFrame, as_of, decay: float = EMA_DECAY) -> DataFrame:
    """Rank rows newest first (rank 1 = latest in history order) and weight each by decay ** rank."""
    h = history.where(F.col("time") <= F.lit(cutoff(as_of)))
    seqd = sequence_history(h, with_total=True)
    rank = (F.col(sq.TOTAL) - F.col(sq.SEQ)).cast("long")
    return seqd.select(
        "symbol", rank.alias("rank"), "time", "close", F.pow(F.lit(float(decay)), rank.cast("double")).alias("weight")
    )


def latest_n_per_symbol(history: DataFrame, as_of, n: int = 20) -> DataFrame:
    """Each symbol's ``n`` newest rows at or before ``as_of`` with their rank, newest first.

    A row_number filter plans as a WindowGroupLimit: each task keeps only its top ``n`` rows per
    symbol before the shuffle, so a busy symbol ships at most ``n`` rows per task.
    """
    h = history.where(F.col("time") <= F.lit(cutoff(as_of)))
    w = Window.partitionBy("symbol").orderBy(*descending(HISTORY_ORDER))
    ranked = h.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("symbol", "rank", "time", "open", "high", "low", "close", "volume", "additional_data")
