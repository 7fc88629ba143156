"""Per-key row sequences that never put a whole key into one task.

A window partitioned by symbol alone sends a symbol's entire history to one task, so one busy
symbol (a third of all rows, say) becomes one straggler that may not fit in memory. The helpers
here give the same results with bounded partitions:

* ``number_rows`` numbers the rows of each key 0, 1, 2, ... in a total order. Rows are numbered
  inside (key, bucket) partitions, where the bucket is a coarse, order-compatible value such as
  the UTC date; a small table of bucket counts gives every bucket its starting offset.
* ``with_lookback`` adds, to every (key, bucket) partition, copies of the ``lookback`` rows that
  precede it (the tails of earlier buckets) as context rows. The tails are found with a filter on
  the numbered rows and only they are shuffled; the main rows keep the partitioning of the
  numbering step, so a window over (key, bucket) ordered by the sequence sees every row's
  predecessors without a second shuffle of the data. Context rows are dropped afterwards.
* ``running_sums`` and ``carry_last`` extend unbounded running values (expanding sums, forward
  fills) across buckets with a small per-bucket summary table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEQ = "_seq"
BUCKET = "_bucket"
CONTEXT = "_ctx"
TOTAL = "_n_total"
_INTERNAL = ["_local", "_n", "_offset", "_next"]


def _match(left: DataFrame, right: DataFrame, pairs, null_safe: bool) -> Column:
    if null_safe:
        # NULL keys (e.g. ticks without a symbol) form their own group: match them null-safely.
        conds = [left[a].eqNullSafe(right[b]) for a, b in pairs]
    else:
        conds = [left[a] == right[b] for a, b in pairs]
    return reduce(lambda a, b: a & b, conds)


def _offsets(df: DataFrame, keys, with_total: bool, lookback: int) -> DataFrame:
    """Per (key, bucket): row count, offset of its first row, optional key total, and the next
    ``lookback`` buckets with their offsets (the buckets that may need this bucket's tail)."""
    # A partial aggregation over the key and bucket columns only: each task ships one count per
    # bucket it holds, whatever the number of rows.
    counts = df.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy(BUCKET)
    cols = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)] + [
        F.col(BUCKET).alias("_kb"),
        F.col("_n"),
        (F.sum("_n").over(ordered) - F.col("_n")).alias("_offset"),
    ]
    if with_total:
        cols.append(F.sum("_n").over(by_key).alias(TOTAL))
    out = counts.select(*cols)
    if lookback > 0:
        # Every bucket holds at least one row, so at most ``lookback`` later buckets can reach back
        # into this one.
        nxt = F.collect_list(F.struct(F.col("_kb").alias("b"), F.col("_offset").alias("o"))).over(
            Window.partitionBy(*[f"_k{i}" for i in range(len(keys))]).orderBy("_kb").rowsBetween(1, lookback)
        )
        out = out.withColumn("_next", nxt)
    return out


def _local(df: DataFrame, keys, order, bucket: Column) -> DataFrame:
    """Rows numbered inside their (key, bucket) partition, with the partition's row count."""
    b = df.withColumn(BUCKET, bucket)
    part = Window.partitionBy(*keys, BUCKET)
    return b.withColumn("_local", F.row_number().over(part.orderBy(*order))).withColumn(
        "_cnt", F.count(F.lit(1)).over(part)
    )


def _attach(local: DataFrame, offsets: DataFrame, keys, null_safe: bool) -> DataFrame:
    pairs = [(k, f"_k{i}") for i, k in enumerate(keys)] + [(BUCKET, "_kb")]
    out = local.join(offsets, _match(local, offsets, pairs, null_safe), "inner")
    out = out.withColumn(SEQ, (F.col("_offset") + F.col("_local") - 1).cast("long"))
    return out.drop("_kb", "_cnt", *[f"_k{i}" for i in range(len(keys))])


def number_rows(df: DataFrame, keys, order, bucket: Column, with_total: bool = False, null_safe: bool = False) -> DataFrame:
    """Add ``_seq``: the 0-based position of each row among the rows of its key, in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key (e.g. the date of the leading
    time column); it is kept as ``_bucket`` and the rows stay partitioned by (key, bucket). With
    ``with_total`` the key's row count is added as ``_n_total``.
    """
    keys = list(keys)
    local = _local(df, keys, order, bucket)
    offsets = _offsets(local, keys, with_total, 0)
    return _attach(local, offsets, keys, null_safe).drop(*_INTERNAL)


def with_lookback(df: DataFrame, keys, order, bucket: Column, lookback: int, with_total: bool = False,
                  null_safe: bool = False) -> DataFrame:
    """Numbered rows plus, as ``_ctx`` rows, the ``lookback`` rows before each (key, bucket).

    Evaluate windows over ``bucket_window(keys)`` and then drop the context rows (``finish``).
    """
    keys = list(keys)
    local = _local(df, keys, order, bucket)
    offsets = _offsets(local, keys, with_total, lookback)
    main = _attach(local, offsets.drop("_next") if lookback > 0 else offsets, keys, null_safe)
    main = main.withColumn(CONTEXT, F.lit(False)).drop(*_INTERNAL)
    if lookback <= 0:
        return main
    # A row is in its bucket's tail when fewer than ``lookback`` rows of the bucket follow it; only
    # these rows are copied and shuffled to the buckets after them.
    tail = _attach(local.where(F.col("_cnt") - F.col("_local") < lookback), offsets, keys, null_safe)
    seq = F.col(SEQ)
    targets = F.filter("_next", lambda x: x["o"] <= seq + lookback)
    ctx = (
        tail.withColumn("_t", F.explode(targets))
        .withColumn(BUCKET, F.col("_t")["b"])
        .withColumn(CONTEXT, F.lit(True))
        .drop("_t", *_INTERNAL)
        .repartition(*keys, BUCKET)
    )
    return main.unionByName(ctx)


def bucket_window(keys, seq: str = SEQ):
    return Window.partitionBy(*keys, BUCKET).orderBy(seq)


def finish(df: DataFrame) -> DataFrame:
    """Drop context rows and helper columns after windows over ``with_lookback`` output."""
    return df.where(~F.col(CONTEXT)).drop(CONTEXT, BUCKET)


def _prefix_table(summary: DataFrame, keys, cols: dict) -> DataFrame:
    """Per (key, bucket): ``cols[name]`` aggregated over all earlier buckets of the key."""
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(
        *[F.col(k).alias(f"_q{i}") for i, k in enumerate(keys)],
        F.col(BUCKET).alias("_qb"),
        *[fn(F.col(src)).over(before).alias(name) for name, (fn, src) in cols.items()],
    )


def _join_prefix(df: DataFrame, prefix: DataFrame, keys, null_safe: bool) -> DataFrame:
    pairs = [(k, f"_q{i}") for i, k in enumerate(keys)] + [(BUCKET, "_qb")]
    out = df.join(prefix, _match(df, prefix, pairs, null_safe), "left")
    return out.drop("_qb", *[f"_q{i}" for i in range(len(keys))])


def running_sums(df: DataFrame, keys, values: dict, null_safe: bool = False) -> DataFrame:
    """Add inclusive running sums of each ``values[name]`` expression in ``_seq`` order per key.

    ``df`` comes from ``number_rows``. Sums run inside (key, bucket) partitions; a per-bucket
    total table, summed over earlier buckets, supplies each bucket's starting value. A sum over no
    non-null values is 0.
    """
    keys = list(keys)
    b = df
    for name, expr in values.items():
        b = b.withColumn(f"_v_{name}", F.coalesce(expr.cast("double"), F.lit(0.0)))
    w = bucket_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    for name in values:
        b = b.withColumn(f"_in_{name}", F.sum(f"_v_{name}").over(w))
    totals = b.groupBy(*keys, BUCKET).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    prefix = _prefix_table(totals, keys, {f"_p_{n}": (F.sum, f"_t_{n}") for n in values})
    out = _join_prefix(b, prefix, keys, null_safe)
    for name in values:
        out = out.withColumn(name, F.col(f"_in_{name}") + F.coalesce(F.col(f"_p_{name}"), F.lit(0.0)))
    return out.drop(*[f"_{p}_{n}" for n in values for p in ("v", "in", "p")])


def carry_last(df: DataFrame, keys, value: str, out: str, prev_out: str | None = None,
               null_safe: bool = False) -> DataFrame:
    """Forward fill: ``out`` is the last non-null ``value`` at or before each row in ``_seq`` order.

    With ``prev_out`` also add the filled value just before the row (exclusive). Both are NULL
    before the key's first non-null value. ``df`` carries ``_seq`` and ``_bucket``.
    """
    keys = list(keys)
    w = bucket_window(keys)
    b = df.withColumn("_fill_in", F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    if prev_out:
        b = b.withColumn("_fill_prev", F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    summary = df.groupBy(*keys, BUCKET).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(SEQ))).alias("_bucket_last")
    )
    prefix = _prefix_table(summary, keys, {"_carry": (lambda c: F.last(c, ignorenulls=True), "_bucket_last")})
    res = _join_prefix(b, prefix, keys, null_safe)
    res = res.withColumn(out, F.coalesce(F.col("_fill_in"), F.col("_carry")))
    if prev_out:
        res = res.withColumn(prev_out, F.coalesce(F.col("_fill_prev"), F.col("_carry")))
    return res.drop("_fill_in", "_fill_prev", "_carry")
