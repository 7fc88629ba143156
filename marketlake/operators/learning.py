"""A learned strategy: per-symbol linear model of the next bar's direction from indicator features.

For every row i the features of row i - 1 (close relative to SMA and EMA, RSI, last return)
predict whether close_i > close_(i-1). Each symbol's earlier rows (the first ``train_share`` of
its rows) fit a least-squares model; the later rows are held out. The fit needs only the sums
X'X and X'y per symbol, which are partial aggregations, so a busy symbol is summed in every task
before the shuffle; solving the 5 x 5 systems runs in pandas on the small per-symbol table.
On held-out rows the model's prediction is the position (1 = long) and the trading results
follow the same profit and trade rules as the rule-based strategies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators import indicators as ind
from marketlake.operators import sequencing as sq
from marketlake.session import ship_python_code

FEATURES = ["f_sma", "f_ema", "f_rsi", "f_ret"]
_X = ["x0"] + FEATURES


def _feature_cols(prefix: str, lag: int, w):
    def lagged(c):
        return F.lag(c, lag).over(w)

    return [
        F.coalesce(lagged("close") / lagged("sma_20") - 1, F.lit(0.0)).alias(f"{prefix}f_sma"),
        F.coalesce(lagged("close") / lagged("ema_20") - 1, F.lit(0.0)).alias(f"{prefix}f_ema"),
        F.coalesce(lagged("rsi_14") / 100 - 0.5, F.lit(0.0)).alias(f"{prefix}f_rsi"),
        F.coalesce(lagged("_ret"), F.lit(0.0)).alias(f"{prefix}f_ret"),
    ]


def labelled_rows(history: DataFrame, train_share: float = 0.7) -> DataFrame:
    """Rows with the previous row's features (and the ones before, for the previous prediction),
    the up/down label, and the train/test split by position in the symbol's history."""
    df, w = ind.trailing_frame(history, 22, with_total=True)
    df = ind.add_indicators(df, w)
    df = df.withColumn("_prev_close", F.lag("close").over(w))
    df = df.withColumn("_ret", F.col("close") / F.col("_prev_close") - 1)
    df = df.select("*", *_feature_cols("", 1, w), *_feature_cols("p_", 2, w))
    df = ind.finish(df)
    split = F.floor(F.col(sq.TOTAL) * train_share)
    return df.select(
        "symbol", sq.SEQ, "close", "_prev_close", *FEATURES, *[f"p_{f}" for f in FEATURES],
        (F.col(sq.SEQ) < split).alias("train"), (F.col(sq.SEQ) == split).alias("first_test"),
        (F.col("close") > F.col("_prev_close")).cast("double").alias("y"),
    ).where(F.col("close").isNotNull() & F.col("_prev_close").isNotNull())


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    k = len(_X)
    rows = []
    for _, r in pdf.iterrows():
        xtx = np.array([[r[f"s_{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)], dtype=float)
        xty = np.array([r[f"t_{i}"] for i in range(k)], dtype=float)
        ridge = 1e-6 * max(np.trace(xtx), 1.0)
        beta = np.linalg.solve(xtx + ridge * np.eye(k), xty)
        rows.append([r["symbol"], *beta.tolist()])
    return pd.DataFrame(rows, columns=["symbol", *[f"w{i}" for i in range(k)]])


def fit(train: DataFrame) -> DataFrame:
    """Per-symbol least-squares weights from the sums of X'X and X'y."""
    x = [F.lit(1.0)] + [F.col(f) for f in FEATURES]
    k = len(x)
    aggs = []
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(x[i] * x[j]).alias(f"s_{i}_{j}"))
        aggs.append(F.sum(x[i] * F.col("y")).alias(f"t_{i}"))
    ship_python_code()
    sums = train.groupBy("symbol").agg(*aggs)
    schema = "symbol string, " + ", ".join(f"w{i} double" for i in range(k))
    return sums.groupBy("symbol").applyInPandas(_solve, schema)


def learned_strategy(history: DataFrame, train_share: float = 0.7, name: str = "learned_direction") -> DataFrame:
    rows = labelled_rows(history, train_share)
    weights = fit(rows.where("train"))
    test = rows.where(~F.col("train")).join(weights, "symbol", "inner")

    def score(prefix: str):
        s = F.col("w0")
        for i, f in enumerate(FEATURES, start=1):
            s = s + F.col(f"w{i}") * F.col(f"{prefix}{f}")
        return (s > 0.5).cast("int")

    pred, prev = score(""), F.when(F.col("first_test"), F.lit(0)).otherwise(score("p_"))
    test = test.select(
        "symbol", "y", pred.alias("_pred"), prev.alias("_prev"),
        (pred * (F.col("close") - F.col("_prev_close"))).alias("_profit"),
    )
    out = test.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("_pred") == F.col("y")).cast("double")).alias("accuracy"),
        F.avg("y").alias("up_share"),
        F.sum("_profit").alias("profit"),
        F.sum((F.col("_pred") != F.col("_prev")).cast("long")).alias("trades"),
    )
    n_train = rows.where("train").groupBy("symbol").agg(F.count(F.lit(1)).alias("n_train"))
    return out.join(n_train, "symbol", "left").select(
        F.lit(name).alias("strategy"), "symbol", "n_train", "n_test", "accuracy", "up_share", "profit", "trades"
    )
