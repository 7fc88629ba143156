"""Trading strategies evaluated per symbol over the ordered bar history.

A strategy turns each row into a position (0 or 1). Results per symbol: ``profit`` sums the
previous row's position times the close change over rows where both closes exist, and
``trades`` counts rows whose position differs from the previous one (starting from 0).
Positions come from window frames over (symbol, date) partitions with context rows, and the per-symbol
sums are partial aggregations, so a busy symbol never lands in one task.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.ordering import HISTORY_ORDER
from marketlake.operators import indicators as ind
from marketlake.operators import sequencing as sq
from marketlake.schemas import MARKET_DATA


def _contribution(position: Column, prev_position: Column, close: str = "close", prev_close: str = "_prev_close"):
    profit = F.when(F.col(close).isNotNull() & F.col(prev_close).isNotNull(), prev_position * (F.col(close) - F.col(prev_close)))
    trade = (position != prev_position).cast("long")
    return profit, trade


def sma_positions(history: DataFrame, windows=(20,)) -> DataFrame:
    """Per row and window n: position 1 when close > round(SMA_n, 6), plus profit and trade parts."""
    lookback = max(windows)
    df, w = ind.trailing_frame(history, lookback)
    df = df.withColumn("_prev_close", F.lag("close").over(w))
    for n in windows:
        smav = F.round(ind.sma_col(w, n), 6)
        df = df.withColumn(f"_pos_{n}", F.coalesce((F.col("close") > smav).cast("int"), F.lit(0)))
    for n in windows:
        prev = F.coalesce(F.lag(f"_pos_{n}").over(w), F.lit(0))
        profit, trade = _contribution(F.col(f"_pos_{n}"), prev)
        df = df.withColumn(f"_profit_{n}", profit).withColumn(f"_trade_{n}", trade)
    return ind.finish(df)


def total(parts: DataFrame, name: str) -> DataFrame:
    """Results per symbol from the ``profit`` and ``trade`` of every row."""
    out = parts.groupBy("symbol").agg(F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit"), F.sum("trade").alias("trades"))
    return out.select(F.lit(name).alias("strategy"), "symbol", "profit", F.col("trades").cast("long"))


def sma_parts(history: DataFrame, window: int = 20) -> DataFrame:
    """Profit and trades that each row adds when holding one unit while the close is above its SMA (to 6 decimals)."""
    return sma_positions(history, (window,)).select(
        "time", "symbol", F.col(f"_profit_{window}").alias("profit"), F.col(f"_trade_{window}").alias("trade"))


def sma_strategy(history: DataFrame, window: int = 20, name: str | None = None) -> DataFrame:
    """Hold one unit while the close is above its ``window``-row SMA (rounded to 6 decimals)."""
    return total(sma_parts(history, window), name or f"sma_trend_{window}")


def sma_trades(history: DataFrame, window: int = 20) -> DataFrame:
    """Every trade of the SMA strategy: time and price of its entry and exit, and its profit.

    An exit finds its entry by carrying the last entry forward, within each bucket of a symbol's rows and from bucket to
    bucket, so no symbol is held by one task. Exit and profit are NULL while a trade is open.
    """
    df, w = ind.trailing_frame(history, window)
    df = df.withColumn("_pos", F.coalesce((F.col("close") > F.round(ind.sma_col(w, window), 6)).cast("int"), F.lit(0)))
    df = df.withColumn("_prev", F.coalesce(F.lag("_pos").over(w), F.lit(0))).where(~F.col(sq.CONTEXT)).drop(sq.CONTEXT)
    here = F.struct(F.col("time").alias("time"), F.col("close").alias("price"))
    df = sq.carry_last(df.withColumn("_entry", F.when((F.col("_pos") == 1) & (F.col("_prev") == 0), here)), ind.KEYS, "_entry", "_open")
    closed = df.where((F.col("_pos") == 0) & (F.col("_prev") == 1)).select("symbol", "_open", here.alias("_exit"))
    last = df.groupBy("symbol").agg(F.max_by(F.struct("_pos", "_open"), sq.SEQ).alias("last")).where("last._pos = 1")
    trades = closed.unionByName(last.select("symbol", "last._open", F.lit(None).cast(closed.schema["_exit"].dataType).alias("_exit")))
    return trades.select(
        "symbol", F.col("_open.time").alias("entry_time"), F.col("_open.price").alias("entry_price"),
        F.col("_exit.time").alias("exit_time"), F.col("_exit.price").alias("exit_price"),
        (F.col("_exit.price") - F.col("_open.price")).alias("profit"))


def sma_param_sweep(history: DataFrame, windows=(5, 10, 20, 50, 100, 200)) -> DataFrame:
    """The SMA strategy for several window lengths, all from one window pass and one aggregation."""
    df = sma_positions(history, windows)
    aggs = []
    for n in windows:
        aggs += [F.sum(f"_profit_{n}").alias(f"p{n}"), F.sum(f"_trade_{n}").alias(f"t{n}")]
    wide = df.groupBy("symbol").agg(*aggs)
    stack = ", ".join(f"{n}, p{n}, t{n}" for n in windows)
    long = wide.selectExpr("symbol", f"stack({len(windows)}, {stack}) as (window_rows, profit, trades)")
    return long.select(
        F.col("window_rows").cast("int"), "symbol",
        F.coalesce(F.col("profit"), F.lit(0.0)).alias("profit"), F.col("trades").cast("long"),
    )


def rsi_band_parts(history: DataFrame, changes: int = 15, buy_below: float = 30, sell_above: float = 70,
                   digits: int | None = None) -> DataFrame:
    """Profit and trades that each row adds when going long at RSI < ``buy_below`` and flat at RSI > ``sell_above``.

    In between the position is kept: a forward fill of the last signal, carried across date buckets by
    ``sequencing.carry_last``. With ``digits`` the RSI is rounded before it is compared.
    """
    df, w = ind.trailing_frame(history, changes)
    df = df.withColumn("_prev_close", F.lag("close").over(w)).withColumn("change", ind.change_col(w))
    r = ind.rsi_from(ind.gain_col(w, changes), ind.loss_col(w, changes))
    r = r if digits is None else F.round(r, digits)
    df = df.withColumn("_signal", F.when(r < buy_below, F.lit(1)).when(r > sell_above, F.lit(0)))
    df = df.where(~F.col(sq.CONTEXT)).drop(sq.CONTEXT)
    df = sq.carry_last(df, ind.KEYS, "_signal", "_pos", prev_out="_prev_pos")
    profit, trade = _contribution(F.coalesce(F.col("_pos"), F.lit(0)), F.coalesce(F.col("_prev_pos"), F.lit(0)))
    return df.select("time", "symbol", profit.alias("profit"), trade.alias("trade"))


def rsi_band_strategy(history: DataFrame, changes: int = 15, buy_below: float = 30, sell_above: float = 70,
                      name: str | None = None) -> DataFrame:
    """Go long when RSI < ``buy_below``, flat when RSI > ``sell_above``, otherwise keep the position."""
    return total(rsi_band_parts(history, changes, buy_below, sell_above), name or f"rsi_band_{changes}")


# Rules a strategy definition can name, with their parameters. Each gives the profit and trades that every row adds.
RULES: dict[str, Callable[..., DataFrame]] = {
    "close_above_sma": lambda df, p, digits=None: sma_parts(df, int(p.get("window", 20))),
    "rsi_band": lambda df, p, digits=None: rsi_band_parts(
        df, int(p.get("changes", 15)), float(p.get("buy_below", 30)), float(p.get("sell_above", 70)), digits
    ),
}


@dataclass
class Strategy:
    """A named strategy: an optional Spark SQL query over view ``market_data`` and a function
    from that input to per-symbol results (strategy, symbol, profit, trades)."""

    name: str
    function: Callable[[DataFrame], DataFrame]
    query: str | None = None
    params: dict = field(default_factory=dict)

    def input(self, spark: SparkSession, view: str = "market_data") -> DataFrame:
        return spark.sql(self.query) if self.query else spark.table(view)

    def run(self, spark: SparkSession, view: str = "market_data") -> DataFrame:
        return self.function(self.input(spark, view))


def with_order_columns(df: DataFrame) -> DataFrame:
    """A query's result with NULL for those columns of the row order that it leaves out.

    Strategies need time, symbol and close only; the others just settle the order of equal times.
    """
    absent = [c for c in HISTORY_ORDER if c not in df.columns and c not in ("time", "close")]
    return df.withColumns({c: F.lit(None).cast(MARKET_DATA[c].dataType) for c in absent})


def from_definition(name: str, rule: str, params: str | dict | None, query: str | None) -> Strategy:
    p = json.loads(params) if isinstance(params, str) else dict(params or {})
    fn = RULES[rule]
    return Strategy(name=name, query=query, params=p, function=lambda df: total(fn(with_order_columns(df), p), name))


def pandas_strategy(name: str, fn: Callable, schema: str, columns=("time", "symbol", "close")) -> Callable[[DataFrame], DataFrame]:
    """Wrap a pandas function of one symbol's rows (sorted by time) as a distributed strategy.

    Each symbol is one pandas group, so the input should be bounded (e.g. the recent slice).
    """
    import pandas as pd

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        res = fn(pdf.sort_values("time", kind="stable").reset_index(drop=True))
        res = res.copy()
        res.insert(0, "strategy", name)
        return res

    def run(df: DataFrame) -> DataFrame:
        from marketlake.session import ship_python_code

        ship_python_code()
        return df.select(*columns).groupBy("symbol").applyInPandas(per_symbol, f"strategy string, {schema}")

    return run
