"""Jobs over the stored bar history. Each takes ``(spark, data_dir)`` and returns a lazy DataFrame.

``RUN_TIME`` is the run time the scheduled jobs use when none is given (the close of the data
period's last session). Reference SQL constants (DuckDB) state the same results for the tests.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numeric import EMA_DECAY
from marketlake.operators import analytics, bars, history, indicators, learning, quality, records, strategies
from marketlake.sources.tables import read_table

RUN_TIME = dt.datetime(2025, 4, 4, 21, 0, 0)


def _history(spark, data_dir):
    return read_table(spark, data_dir, "bar_history")


HISTORY_SQL = """SELECT CAST("time" AS TIMESTAMP) AS "time", symbol, "open", high, low, "close", volume, additional_data
FROM bar_history"""

# The ordered history as a numbered sequence per symbol (for the indicator reference SQL).
ORDERED_SQL = f"""SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "time", "close" NULLS FIRST, "open" NULLS FIRST,
  high NULLS FIRST, low NULLS FIRST, volume NULLS FIRST, additional_data NULLS FIRST) - 1 AS seq FROM ({HISTORY_SQL})"""

RUN_TIME_SQL = "TIMESTAMP '2025-04-04 21:00:00'"


def sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.sliding_stats(_history(spark, data_dir))


SLIDING_STATS_SQL = f"""
WITH h AS ({HISTORY_SQL}), w AS (
  SELECT h.*, time_bucket(INTERVAL 1 MINUTE, "time") - INTERVAL (k) MINUTE AS window_start
  FROM h, range(5) AS r(k)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, symbol,
       avg("close") AS avg_price, stddev_samp("close") AS price_volatility, avg(volume) AS avg_volume
FROM w GROUP BY 1, 2, 3
"""


def five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.five_minute_bars(_history(spark, data_dir))


def _rollup_sql(group: str, source: str, bars_expr: str) -> str:
    return f"""
SELECT symbol, {group},
       arg_min("open", ("time", "open")) FILTER (WHERE "open" IS NOT NULL) AS "open", max(high) AS high, min(low) AS low,
       arg_max("close", ("time", "close")) FILTER (WHERE "close" IS NOT NULL) AS "close",
       CAST(sum(volume) AS BIGINT) AS volume, {bars_expr} AS bars
FROM ({source}) GROUP BY ALL
"""


FIVE_MINUTE_BARS_SQL = _rollup_sql(
    'time_bucket(INTERVAL 5 MINUTE, "time") AS "time"', f"SELECT DISTINCT * FROM ({HISTORY_SQL})", "count(*)"
)

NY_LOCAL = "timezone('America/New_York', timezone('UTC', \"time\"))"
REGULAR_SQL = (
    f"isodow({NY_LOCAL}) BETWEEN 1 AND 5 AND hour({NY_LOCAL}) * 60 + minute({NY_LOCAL}) >= 570 "
    f"AND hour({NY_LOCAL}) * 60 + minute({NY_LOCAL}) < 960"
)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.daily_bars(_history(spark, data_dir))


DAILY_BARS_SQL = _rollup_sql(
    "trade_date",
    f"SELECT DISTINCT *, CAST({NY_LOCAL} AS DATE) AS trade_date FROM ({HISTORY_SQL}) WHERE {REGULAR_SQL}",
    'count(DISTINCT "time")',
)


def recent_bars(spark: SparkSession, data_dir: str, as_of=RUN_TIME, hours: float = 24) -> DataFrame:
    return history.recent_bars(_history(spark, data_dir), as_of, hours)


RECENT_BARS_SQL = f"""SELECT * FROM ({HISTORY_SQL}) WHERE "time" > {RUN_TIME_SQL} - INTERVAL 24 HOUR"""


def newest_first(spark: SparkSession, data_dir: str, as_of=RUN_TIME, hours: float = 24) -> DataFrame:
    return history.newest_first(_history(spark, data_dir), as_of, hours)


NEWEST_FIRST_SQL = RECENT_BARS_SQL + ' ORDER BY "time" DESC, symbol'


def regular_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.regular_hours(_history(spark, data_dir))


REGULAR_HOURS_SQL = f"SELECT * FROM ({HISTORY_SQL}) WHERE {REGULAR_SQL}"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


ROW_COUNT_SQL = "SELECT count(*) AS n FROM bar_history"


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.encode_json(_history(spark, data_dir))


def latest_n_per_symbol(spark: SparkSession, data_dir: str, as_of=RUN_TIME, n: int = 20) -> DataFrame:
    return indicators.latest_n_per_symbol(_history(spark, data_dir), as_of, n)


DESC_ORDER_SQL = ('"time" DESC, "close" DESC NULLS LAST, "open" DESC NULLS LAST, high DESC NULLS LAST, '
                  'low DESC NULLS LAST, volume DESC NULLS LAST, additional_data DESC NULLS LAST')

LATEST_N_PER_SYMBOL_SQL = f"""
SELECT symbol, CAST(rk AS INT) AS "rank", "time", "open", high, low, "close", volume, additional_data FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {DESC_ORDER_SQL}) AS rk
  FROM ({HISTORY_SQL}) WHERE "time" <= {RUN_TIME_SQL}
) WHERE rk <= 20
"""


def recency_weights(spark: SparkSession, data_dir: str, as_of=RUN_TIME, decay: float = EMA_DECAY) -> DataFrame:
    return indicators.recency_weights(_history(spark, data_dir), as_of, decay)


RECENCY_WEIGHTS_SQL = f"""
SELECT symbol, rk AS "rank", "time", "close", pow(1 - 0.0952380952, rk) AS weight FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {DESC_ORDER_SQL}) AS rk
  FROM ({HISTORY_SQL}) WHERE "time" <= {RUN_TIME_SQL}
)
"""


def trailing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.trailing_history(_history(spark, data_dir))


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.sma(_history(spark, data_dir))


SEQ_WINDOW = "PARTITION BY symbol ORDER BY seq"

SMA_SQL = f"""SELECT "time", symbol, "close",
  avg("close") OVER ({SEQ_WINDOW} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20 FROM ({ORDERED_SQL})"""


def sma_expanding(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.sma_expanding(_history(spark, data_dir))


SMA_EXPANDING_SQL = f"""SELECT "time", symbol, "close",
  avg("close") OVER ({SEQ_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sma_all FROM ({ORDERED_SQL})"""


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.ema(_history(spark, data_dir))


def _ema_sql(n: int, name: str) -> str:
    r = "(1 - 0.0952380952)"
    terms = " + ".join(
        f"coalesce(lag(\"close\", {k}) OVER ({SEQ_WINDOW}), 0) * pow({r}, {k + 1})" if k else f"coalesce(\"close\", 0) * {r}"
        for k in range(n)
    )
    m = f"least(seq + 1, {n})"
    return f"""SELECT "time", symbol, "close",
  CASE WHEN count("close") OVER ({SEQ_WINDOW} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) > 0
       THEN ({terms}) / ({r} * (1 - pow({r}, {m})) / (1 - {r})) END AS {name}
FROM ({ORDERED_SQL})"""


EMA_SQL = _ema_sql(20, "ema_20")


def ema_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.ema_full_history(_history(spark, data_dir))


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.price_change(_history(spark, data_dir))


PRICE_CHANGE_SQL = f"""SELECT "time", symbol, "close", "close" - lag("close") OVER ({SEQ_WINDOW}) AS change FROM ({ORDERED_SQL})"""

_CHANGES_SQL = f"""SELECT *, coalesce("close" - lag("close") OVER ({SEQ_WINDOW}), 0) AS ch FROM ({ORDERED_SQL})"""

GAIN_LOSS_SQL = f"""SELECT "time", symbol, "close",
  sum(greatest(ch, 0)) OVER ({SEQ_WINDOW} ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS gain,
  sum(greatest(-ch, 0)) OVER ({SEQ_WINDOW} ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS loss
FROM ({_CHANGES_SQL})"""


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.gain_loss(_history(spark, data_dir))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.rsi(_history(spark, data_dir))


RSI_SQL = f"""SELECT "time", symbol, "close", CASE WHEN gain + loss > 0 THEN 100 * gain / (gain + loss) END AS rsi_14
FROM ({GAIN_LOSS_SQL})"""


def latest_indicators(spark: SparkSession, data_dir: str, as_of=RUN_TIME) -> DataFrame:
    return indicators.latest_indicators(_history(spark, data_dir), as_of)


def strategy_sma_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategies.sma_strategy(_history(spark, data_dir), 20, "sma_trend_20")


STRATEGY_SMA_POSITION_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN "close" > round(avg("close") OVER ({SEQ_WINDOW} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 6)
                 THEN 1 ELSE 0 END AS pos,
         lag("close") OVER ({SEQ_WINDOW}) AS prev_close
  FROM ({ORDERED_SQL})
), p AS (SELECT *, coalesce(lag(pos) OVER ({SEQ_WINDOW}), 0) AS prev_pos FROM s)
SELECT 'sma_trend_20' AS strategy, symbol,
       coalesce(sum(CASE WHEN "close" IS NOT NULL AND prev_close IS NOT NULL THEN prev_pos * ("close" - prev_close) END), 0) AS profit,
       CAST(sum(CASE WHEN pos <> prev_pos THEN 1 ELSE 0 END) AS BIGINT) AS trades
FROM p GROUP BY symbol
"""


def strategy_rsi_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategies.rsi_band_strategy(_history(spark, data_dir), 15, 30, 70, "rsi_band_15")


def strategy_param_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategies.sma_param_sweep(_history(spark, data_dir))


# Strategies by name: any query over view ``market_data`` that returns time, symbol and close.
TREND_QUERIES = {
    "minute_trend": "SELECT time, symbol, max(close) AS close FROM market_data WHERE close IS NOT NULL GROUP BY 1, 2",
    "hour_trend": "SELECT date_trunc('HOUR', time) AS time, symbol, max(close) AS close FROM market_data "
                  "WHERE close IS NOT NULL GROUP BY 1, 2",
}


def strategy_trade_log(spark: SparkSession, data_dir: str, queries: dict[str, str] = TREND_QUERIES) -> DataFrame:
    """Every trade of holding one unit while the close is above its 20-row mean, for each strategy's query."""
    _history(spark, data_dir).createOrReplaceTempView("market_data")
    logs = [strategies.sma_trades(strategies.with_order_columns(spark.sql(query))).select(F.lit(name).alias("strategy"), "*")
            for name, query in queries.items()]
    return reduce(DataFrame.unionByName, logs)


STRATEGY_TRADE_LOG_SQL = """
WITH bars AS (
  SELECT 'minute_trend' AS strategy, CAST("time" AS TIMESTAMP) AS t, symbol, max("close") AS c
  FROM bar_history WHERE "close" IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'hour_trend', date_trunc('hour', CAST("time" AS TIMESTAMP)), symbol, max("close")
  FROM bar_history WHERE "close" IS NOT NULL GROUP BY ALL
), p AS (
  SELECT *, c > round(avg(c) OVER (PARTITION BY strategy, symbol ORDER BY t ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 6) AS held
  FROM bars
), turns AS (
  SELECT * FROM p QUALIFY held <> coalesce(lag(held) OVER (PARTITION BY strategy, symbol ORDER BY t), false)
), pairs AS (
  SELECT *, lead(t) OVER w AS exit_t, lead(c) OVER w AS exit_c FROM turns WINDOW w AS (PARTITION BY strategy, symbol ORDER BY t)
)
SELECT strategy, symbol, t AS entry_time, c AS entry_price, exit_t AS exit_time, exit_c AS exit_price, exit_c - c AS profit
FROM pairs WHERE held
"""


def learned_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.learned_strategy(_history(spark, data_dir))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bar_gaps(_history(spark, data_dir))


BAR_GAPS_SQL = f"""
SELECT symbol, CAST({NY_LOCAL} AS DATE) AS trade_date, CAST(count(DISTINCT date_trunc('minute', "time")) AS INT) AS minutes_present,
       CAST(390 - count(DISTINCT date_trunc('minute', "time")) AS INT) AS minutes_missing
FROM ({HISTORY_SQL}) WHERE {REGULAR_SQL} GROUP BY 1, 2
"""


def bar_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bar_sanity_check(_history(spark, data_dir))


BAR_SANITY_CHECK_SQL = f"""
SELECT * FROM (
  SELECT "time", symbol, "open", high, low, "close", volume,
    CASE WHEN low > high THEN 'low_above_high'
         WHEN "open" < low OR "open" > high THEN 'open_outside'
         WHEN "close" < low OR "close" > high THEN 'close_outside'
         WHEN volume < 0 THEN 'negative_volume'
         WHEN "open" <= 0 OR high <= 0 OR low <= 0 OR "close" <= 0 THEN 'nonpositive_price' END AS failed_check
  FROM ({HISTORY_SQL})
) WHERE failed_check IS NOT NULL
"""


def history_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.history_duplicates(_history(spark, data_dir))


HISTORY_DUPLICATES_SQL = f"""
SELECT symbol, "time", sum(n) AS n_rows, count(*) AS versions FROM (
  SELECT "time", symbol, "open", high, low, "close", volume, additional_data, count(*) AS n
  FROM ({HISTORY_SQL}) GROUP BY ALL
) GROUP BY symbol, "time" HAVING sum(n) >= 2
"""


def extras_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.extras_key_profile(_history(spark, data_dir))


def daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.daily_row_counts(_history(spark, data_dir))


DAILY_ROW_COUNTS_SQL = f"""SELECT CAST("time" AS DATE) AS utc_date, count(*) AS n_rows, count(DISTINCT symbol) AS symbols
FROM ({HISTORY_SQL}) GROUP BY 1"""


def session_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.session_gap_fill(_history(spark, data_dir))


SESSION_GAP_FILL_SQL = f"""
WITH r AS (
  SELECT symbol, CAST({NY_LOCAL} AS DATE) AS d, date_trunc('minute', "time") AS m, max("close") AS c
  FROM ({HISTORY_SQL}) WHERE {REGULAR_SQL} GROUP BY 1, 2, 3
), spine AS (
  SELECT symbol, d, unnest(generate_series(min(m), max(m), INTERVAL 1 MINUTE)) AS m FROM r GROUP BY 1, 2
)
SELECT s.symbol, s.m AS "time",
       last_value(r.c IGNORE NULLS) OVER (PARTITION BY s.symbol, s.d ORDER BY s.m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS "close",
       r.m IS NULL AS filled
FROM spine s LEFT JOIN r ON s.symbol = r.symbol AND s.d = r.d AND s.m = r.m
"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_movers(_history(spark, data_dir))


TOP_MOVERS_SQL = f"""
SELECT trade_date, CAST(rk AS INT) AS "rank", symbol, pct_change FROM (
  SELECT trade_date, symbol, "close" / "open" - 1 AS pct_change,
         row_number() OVER (PARTITION BY trade_date ORDER BY abs("close" / "open" - 1) DESC, symbol) AS rk
  FROM ({_rollup_sql("trade_date", f"SELECT DISTINCT *, CAST({NY_LOCAL} AS DATE) AS trade_date FROM ({HISTORY_SQL}) WHERE {REGULAR_SQL} AND symbol <> 'UNKNOWN'", 'count(DISTINCT "time")')})
  WHERE "close" IS NOT NULL AND "open" > 0
) WHERE rk <= 5
"""


def _indicator_columns_sql() -> str:
    r = "(1 - 0.0952380952)"
    terms = " + ".join(
        f"coalesce(lag(\"close\", {k}) OVER ({SEQ_WINDOW}), 0) * pow({r}, {k + 1})" if k else f"coalesce(\"close\", 0) * {r}"
        for k in range(20)
    )
    return f"""avg("close") OVER ({SEQ_WINDOW} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
  CASE WHEN count("close") OVER ({SEQ_WINDOW} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) > 0
       THEN ({terms}) / ({r} * (1 - pow({r}, least(seq + 1, 20))) / (1 - {r})) END AS ema_20,
  CASE WHEN sum(greatest(ch, 0)) OVER w15 + sum(greatest(-ch, 0)) OVER w15 > 0
       THEN 100 * sum(greatest(ch, 0)) OVER w15 / (sum(greatest(ch, 0)) OVER w15 + sum(greatest(-ch, 0)) OVER w15) END AS rsi_14"""


_W15 = f"WINDOW w15 AS ({SEQ_WINDOW} ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)"

MATERIALIZE_INDICATORS_SQL = f"""SELECT "time", symbol, "open", high, low, "close", volume, additional_data,
  {_indicator_columns_sql()}
FROM ({_CHANGES_SQL}) {_W15}"""

LATEST_INDICATORS_SQL = f"""
WITH o AS (
  SELECT *, coalesce("close" - lag("close") OVER ({SEQ_WINDOW}), 0) AS ch FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "time", "close" NULLS FIRST, "open" NULLS FIRST,
      high NULLS FIRST, low NULLS FIRST, volume NULLS FIRST, additional_data NULLS FIRST) - 1 AS seq
    FROM ({HISTORY_SQL}) WHERE "time" <= {RUN_TIME_SQL})
), i AS (SELECT symbol, "time", "close", seq, max(seq) OVER (PARTITION BY symbol) AS last_seq, {_indicator_columns_sql()} FROM o {_W15})
SELECT symbol, "time", "close", sma_20, ema_20, rsi_14 FROM i WHERE seq = last_seq
"""

TRAILING_HISTORY_SQL = f"""SELECT "time", symbol, "close",
  list("close") OVER ({SEQ_WINDOW} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS closes FROM ({ORDERED_SQL})"""


def _sma_strategy_sql(n: int, head: str) -> str:
    return f"""
SELECT {head}, symbol,
       coalesce(sum(CASE WHEN "close" IS NOT NULL AND prev_close IS NOT NULL THEN prev_pos * ("close" - prev_close) END), 0) AS profit,
       CAST(sum(CASE WHEN pos <> prev_pos THEN 1 ELSE 0 END) AS BIGINT) AS trades
FROM (
  SELECT *, coalesce(lag(pos) OVER ({SEQ_WINDOW}), 0) AS prev_pos FROM (
    SELECT *, CASE WHEN "close" > round(avg("close") OVER ({SEQ_WINDOW} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW), 6)
                   THEN 1 ELSE 0 END AS pos,
           lag("close") OVER ({SEQ_WINDOW}) AS prev_close
    FROM ({ORDERED_SQL})
  )
) GROUP BY symbol
"""


STRATEGY_PARAM_SWEEP_SQL = " UNION ALL ".join(
    f"({_sma_strategy_sql(n, f'CAST({n} AS INT) AS window_rows')})" for n in (5, 10, 20, 50, 100, 200)
)
