"""Time-window aggregates over ticks and bars.

All are grouped aggregations with map-side partial aggregation, so a busy symbol is pre-reduced
in every task before the shuffle; windows are epoch-aligned and half-open, and empty windows
give no row. Where a result needs the distinct rows of a table first, the data is hash
de-duplicated first (a partial aggregation, so even a row stored millions of times is reduced in
each task before the shuffle) and then grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.timefuncs import local_date, minute_start, regular_hours
from marketlake.schemas import MARKET_DATA_COLUMNS


def _valid_ticks(ticks: DataFrame, time_col: str) -> DataFrame:
    return ticks.where(F.col(time_col).isNotNull())


def tumbling_stats(ticks: DataFrame, time_col: str = "timestamp", size: str = "1 minute",
                   price: str = "price", volume: str = "volume") -> DataFrame:
    """Per symbol and window: plain mean price and total volume (batch or streaming input)."""
    w = F.window(time_col, size)
    agg = _valid_ticks(ticks, time_col).groupBy(w.alias("w"), "symbol").agg(
        F.avg(price).alias("avg_price"), F.sum(volume).cast("bigint").alias("total_volume")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "symbol", "avg_price", "total_volume"
    )


def sliding_stats(bars: DataFrame, time_col: str = "time", size: str = "5 minutes", slide: str = "1 minute",
                  price: str = "close", volume: str = "volume") -> DataFrame:
    """Per symbol and sliding window: mean close, sample deviation of close, mean volume."""
    w = F.window(time_col, size, slide)
    agg = bars.where(F.col(time_col).isNotNull()).groupBy(w.alias("w"), "symbol").agg(
        F.avg(price).alias("avg_price"),
        F.stddev_samp(price).alias("price_volatility"),
        F.avg(F.col(volume).cast("double")).alias("avg_volume"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "symbol",
        "avg_price",
        "price_volatility",
        "avg_volume",
    )


def _first_by(value: str, order: list[Column]) -> Column:
    """Value of the earliest row (in ``order``) whose value is not NULL."""
    v = F.col(value)
    return F.min_by(v, F.when(v.isNotNull(), F.struct(*order)))


def _last_by(value: str, order: list[Column]) -> Column:
    v = F.col(value)
    return F.max_by(v, F.when(v.isNotNull(), F.struct(*order)))


def ohlcv_bars(ticks: DataFrame, time_col: str = "timestamp", size: str = "1 minute") -> DataFrame:
    """Roll ticks into bars: first/last non-null price by (timestamp, tick_id), extremes, volume, count."""
    t = _valid_ticks(ticks, time_col)
    order = [F.col(time_col), F.col("tick_id")]
    agg = t.groupBy("symbol", F.window(time_col, size).alias("w")).agg(
        _first_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        _last_by("price", order).alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("n_ticks"),
    )
    return agg.select("symbol", F.col("w.start").alias("time"), "open", "high", "low", "close", "volume", "n_ticks")


def minute_vwap(ticks: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Per symbol and minute: volume-weighted price over ticks with price and volume, and plain mean."""
    t = _valid_ticks(ticks, time_col)
    both = F.col("price").isNotNull() & F.col("volume").isNotNull()
    pv = F.sum(F.when(both, F.col("price") * F.col("volume")))
    vol_both = F.sum(F.when(both, F.col("volume").cast("double")))
    agg = t.groupBy("symbol", minute_start(time_col).alias("time")).agg(
        F.when(vol_both != 0, pv / vol_both).alias("vwap"),
        F.avg("price").alias("avg_price"),
        F.sum("volume").cast("bigint").alias("volume"),
    )
    return agg


def _distinct_by_group(history: DataFrame, group_cols: list[str]) -> DataFrame:
    """Exact copies collapsed before grouping. The de-duplication is a partial aggregation, so
    copies are reduced inside every task before any shuffle; the group columns are functions of
    the row and do not change what is distinct."""
    keys = MARKET_DATA_COLUMNS + [c for c in group_cols if c not in MARKET_DATA_COLUMNS]
    return history.dropDuplicates(keys)


def _rollup(rows: DataFrame, group_cols: list[str], count_expr: Column) -> DataFrame:
    def first(c):
        return _first_by(c, [F.col("time"), F.col(c)])

    def last(c):
        return _last_by(c, [F.col("time"), F.col(c)])

    return rows.groupBy(*group_cols).agg(
        first("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last("close").alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        count_expr.alias("bars"),
    )


def five_minute_bars(history: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Roll distinct one-minute bars into ``size`` bars per symbol, all hours."""
    h = history.withColumn("_w", F.window("time", size).start)
    rows = _distinct_by_group(h, ["symbol", "_w"])
    out = _rollup(rows, ["symbol", "_w"], F.count(F.lit(1)))
    return out.select("symbol", F.col("_w").alias("time"), "open", "high", "low", "close", "volume", "bars")


def daily_bars(history: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """One regular-session bar per symbol and local trading date from distinct one-minute bars."""
    h = history.where(regular_hours("time", zone)).withColumn("trade_date", local_date("time", zone))
    rows = _distinct_by_group(h, ["symbol", "trade_date"])
    out = _rollup(rows, ["symbol", "trade_date"], F.count_distinct("time"))
    return out.select("symbol", "trade_date", "open", "high", "low", "close", "volume", "bars")


def tick_symbol_activity(ticks: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Per symbol and local trading date: ticks, distinct tick ids, volume, first and last tick."""
    t = _valid_ticks(ticks, "timestamp")
    return t.groupBy("symbol", local_date("timestamp", zone).alias("trade_date")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_distinct("tick_id").alias("distinct_ticks"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.min("timestamp").alias("first_tick"),
        F.max("timestamp").alias("last_tick"),
    )
