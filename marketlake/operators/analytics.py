"""Cross-sectional and per-day analytics: volatility, correlation, movers, sketches, gap fill."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timefuncs import local_date, regular_hours
from marketlake.operators.bars import daily_bars, ohlcv_bars
from marketlake.session import ship_python_code


def realized_volatility_daily(ticks: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Sample deviation of log returns between consecutive tick-derived minute closes per day.

    The window is per (symbol, trading date), so no task holds more than one symbol-day.
    """
    bars = ohlcv_bars(ticks).where((F.col("close") > 0) & F.col("symbol").isNotNull())
    bars = bars.withColumn("trade_date", local_date("time", zone))
    w = Window.partitionBy("symbol", "trade_date").orderBy("time")
    rets = bars.withColumn("_ret", F.log(F.col("close") / F.lag("close").over(w)))
    return rets.groupBy("symbol", "trade_date").agg(
        F.count("_ret").alias("n_returns"), F.stddev_samp("_ret").alias("realized_vol")
    )


def minute_returns(ticks: DataFrame) -> DataFrame:
    """(symbol, time, ret) for minutes whose bar and the previous minute's bar both close above 0."""
    bars = ohlcv_bars(ticks).where((F.col("close") > 0) & F.col("symbol").isNotNull()).select("symbol", "time", "close")
    prev = bars.select("symbol", (F.col("time") + F.expr("INTERVAL 1 MINUTE")).alias("time"), F.col("close").alias("_prev"))
    j = bars.join(prev, ["symbol", "time"], "inner")
    return j.select("symbol", "time", (F.col("close") / F.col("_prev") - 1).alias("ret"))


_GRAM_SCHEMA = "a int, b int, n long, sa double, sb double, saa double, sbb double, sab double"


def _gram(block: int):
    """For one day and one pair of symbol blocks (I, J), the co-moment sums of every symbol pair
    (a in I, b in J, a < b) over the minutes where both have a return, as matrix products."""

    def fn(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = int(key[1]), int(key[2])
        minutes, m_idx = np.unique(pdf["time"].to_numpy(), return_inverse=True)
        idx = pdf["idx"].to_numpy().astype(np.int64)
        ret = pdf["ret"].to_numpy()

        def dense(b):
            sel = idx // block == b
            x = np.zeros((len(minutes), block))
            present = np.zeros((len(minutes), block))
            x[m_idx[sel], idx[sel] - b * block] = ret[sel]
            present[m_idx[sel], idx[sel] - b * block] = 1.0
            return x, present

        xa, pa = dense(bi)
        xb, pb = (xa, pa) if bi == bj else dense(bj)
        n = pa.T @ pb
        sa = xa.T @ pb  # sa[a, b]: sum of a's returns over minutes where b has one too
        sb = pa.T @ xb
        saa = (xa * xa).T @ pb
        sbb = pa.T @ (xb * xb)
        sab = xa.T @ xb
        a, b = np.nonzero(n > 0)
        ga, gb = a + bi * block, b + bj * block
        keep = ga < gb
        a, b = a[keep], b[keep]
        return pd.DataFrame(
            {
                "a": (a + bi * block).astype(np.int32),
                "b": (b + bj * block).astype(np.int32),
                "n": n[a, b].astype(np.int64),
                "sa": sa[a, b],
                "sb": sb[a, b],
                "saa": saa[a, b],
                "sbb": sbb[a, b],
                "sab": sab[a, b],
            }
        )

    return fn


def return_correlation(ticks: DataFrame, min_overlap: int = 30, symbol_block: int = 512) -> DataFrame:
    """Pearson correlation of minute returns for each symbol pair over their common minutes.

    Pairs are never materialised per minute. Symbols get dense indexes and are cut into blocks of
    ``symbol_block``; each return is copied to the (day, block I, block J) groups its block takes
    part in, and each group becomes two minutes x block matrices whose products give the pairwise
    counts, sums, squares and cross products. Daily partial sums are then added per pair, so task
    memory is bounded by a day of minutes times two blocks, whatever the number of symbols.
    """
    ship_python_code()
    rets = minute_returns(ticks)
    symbols = rets.select("symbol").distinct()
    # Dense index in binary string order, so a < b by index exactly when symbol_a < symbol_b.
    index = symbols.withColumn("idx", (F.row_number().over(Window.orderBy("symbol")) - 1).cast("int"))
    n_symbols = index.count()
    if n_symbols < 2:
        return rets.sparkSession.createDataFrame([], "symbol_a string, symbol_b string, n long, corr double")
    n_blocks = (n_symbols + symbol_block - 1) // symbol_block
    own = F.floor(F.col("idx") / symbol_block).cast("int")
    others = F.sequence(F.lit(0), F.lit(n_blocks - 1))
    indexed = rets.join(index, "symbol").withColumn("_day", F.to_date("time")).withColumn("_own", own)
    pairs = indexed.withColumn("_other", F.explode(others)).select(
        "_day", "time", "idx", "ret",
        F.least("_own", "_other").alias("_bi"), F.greatest("_own", "_other").alias("_bj"),
    )
    parts = pairs.groupBy("_day", "_bi", "_bj").applyInPandas(_gram(symbol_block), _GRAM_SCHEMA)
    sums = parts.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]])
    n = F.col("n").cast("double")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    corr = F.when((va > 0) & (vb > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb))))
    out = sums.where(F.col("n") >= min_overlap).select("a", "b", "n", corr.alias("corr"))
    ia = index.select(F.col("idx").alias("a"), F.col("symbol").alias("symbol_a"))
    ib = index.select(F.col("idx").alias("b"), F.col("symbol").alias("symbol_b"))
    return out.join(ia, "a").join(ib, "b").select("symbol_a", "symbol_b", "n", "corr")


def top_movers(history: DataFrame, k: int = 5, zone: str = "America/New_York") -> DataFrame:
    """Per trading date, the ``k`` symbols with the largest absolute open-to-close move.

    The rank filter plans as a WindowGroupLimit, so each task forwards only its top ``k`` per date.
    """
    daily = daily_bars(history.where(F.col("symbol") != "UNKNOWN"), zone)
    moves = daily.where(F.col("close").isNotNull() & (F.col("open") > 0)).select(
        "trade_date", "symbol", (F.col("close") / F.col("open") - 1).alias("pct_change")
    )
    w = Window.partitionBy("trade_date").orderBy(F.abs("pct_change").desc(), F.col("symbol").asc())
    ranked = moves.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("trade_date", F.col("rank").cast("int"), "symbol", "pct_change")


def approx_price_quantiles(ticks: DataFrame, accuracy: int = 10000, zone: str = "America/New_York") -> DataFrame:
    """Approximate 5th/50th/95th percentile prices per symbol and trading date.

    ``percentile_approx`` is a mergeable sketch (partial aggregation) returning observed prices
    with rank error about n / accuracy.
    """
    t = ticks.where(F.col("timestamp").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    agg = t.groupBy("symbol", local_date("timestamp", zone).alias("trade_date")).agg(
        F.count(F.lit(1)).alias("n_prices"), q.alias("_q")
    )
    return agg.select("symbol", "trade_date", "n_prices", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p05", "p50", "p95"])])


def approx_distinct_ticks(ticks: DataFrame, rsd: float = 0.0085, zone: str = "America/New_York") -> DataFrame:
    """Exact row count and HyperLogLog++ distinct tick ids per symbol and trading date."""
    t = ticks.where(F.col("timestamp").isNotNull())
    return t.groupBy("symbol", local_date("timestamp", zone).alias("trade_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("tick_id", rsd).alias("distinct_est")
    )


def heavy_hitter_symbols(ticks: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Symbols carrying at least ``min_share`` of all rows.

    Per-symbol counts are a partially aggregated group-by (each task pre-counts its hot keys), so
    the counts are exact; the total comes from the small per-symbol table.
    """
    per_symbol = ticks.groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks_est"))
    total = F.sum("ticks_est").over(Window.partitionBy(F.lit(0)))
    shares = per_symbol.withColumn("share", F.col("ticks_est") / total)
    return shares.where(F.col("symbol").isNotNull() & (F.col("share") >= min_share)).select("symbol", "ticks_est", "share")


def session_gap_fill(history: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Every minute from a symbol's first to last regular-session bar of each day, with the close
    carried forward and ``filled`` marking minutes without a bar.

    Bars are first reduced to one row per (symbol, minute) with a partial aggregation (copies are
    collapsed in every task before the shuffle); those rows are then partitioned once by (symbol,
    trading date), and the day's minute spine, the merge and the forward fill run inside those
    partitions, which hold at most one row per minute of the day.
    """
    h = history.where(regular_hours("time", zone)).withColumn("trade_date", local_date("time", zone))
    minute = F.date_trunc("minute", "time")
    per_min = h.groupBy("symbol", "trade_date", minute.alias("time")).agg(
        F.max("close").alias("_close"), F.lit(True).alias("_has")
    ).repartition("symbol", "trade_date")
    spine = per_min.groupBy("symbol", "trade_date").agg(F.min("time").alias("_lo"), F.max("time").alias("_hi"))
    spine = spine.select(
        "symbol", "trade_date", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MINUTE"))).alias("time"),
        F.lit(None).cast("double").alias("_close"), F.lit(False).alias("_has"),
    )
    merged = per_min.unionByName(spine).groupBy("symbol", "trade_date", "time").agg(
        F.max("_close").alias("_close"), F.max("_has").alias("_has")
    )
    w = Window.partitionBy("symbol", "trade_date").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    return merged.select(
        "symbol", "time", F.last("_close", ignorenulls=True).over(w).alias("close"), (~F.col("_has")).alias("filled")
    )
