"""Jobs over the tick table. Each takes ``(spark, data_dir)`` and returns a lazy DataFrame.

Reference SQL constants (DuckDB dialect, tables as views under their names) state the same
results independently and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import analytics, bars, joins, quality, records
from marketlake.sources.tables import read_table


def _ticks(spark, data_dir):
    return read_table(spark, data_dir, "ticks")


def tumbling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.tumbling_stats(_ticks(spark, data_dir))


TUMBLING_STATS_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, CAST("timestamp" AS TIMESTAMP)) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, CAST("timestamp" AS TIMESTAMP)) + INTERVAL 1 MINUTE AS window_end,
       symbol, avg(price) AS avg_price, CAST(sum(volume) AS BIGINT) AS total_volume
FROM ticks WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
"""


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.ohlcv_bars(_ticks(spark, data_dir))


OHLCV_BARS_SQL = """
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, CAST("timestamp" AS TIMESTAMP)) AS "time",
       arg_min(price, ("timestamp", tick_id)) FILTER (WHERE price IS NOT NULL) AS "open",
       max(price) AS high, min(price) AS low,
       arg_max(price, ("timestamp", tick_id)) FILTER (WHERE price IS NOT NULL) AS "close",
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_ticks
FROM ticks WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
"""


def minute_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.minute_vwap(_ticks(spark, data_dir))


MINUTE_VWAP_SQL = """
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, CAST("timestamp" AS TIMESTAMP)) AS "time",
       CASE WHEN sum(volume) FILTER (WHERE price IS NOT NULL AND volume IS NOT NULL) <> 0
            THEN sum(price * volume) FILTER (WHERE price IS NOT NULL AND volume IS NOT NULL)
                 / sum(volume) FILTER (WHERE price IS NOT NULL AND volume IS NOT NULL) END AS vwap,
       avg(price) AS avg_price, CAST(sum(volume) AS BIGINT) AS volume
FROM ticks WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
"""


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.decode_ticks(_ticks(spark, data_dir))


DECODE_TICKS_SQL = """
SELECT tick_id, date_trunc('millisecond', CAST("timestamp" AS TIMESTAMP)) AS event_time, symbol, price, volume
FROM ticks
"""


def tick_symbol_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.tick_symbol_activity(_ticks(spark, data_dir))


NY_DATE = "CAST(timezone('America/New_York', timezone('UTC', CAST({c} AS TIMESTAMP))) AS DATE)"

TICK_SYMBOL_ACTIVITY_SQL = f"""
SELECT symbol, {NY_DATE.format(c='"timestamp"')} AS trade_date, count(*) AS ticks,
       count(DISTINCT tick_id) AS distinct_ticks, CAST(sum(volume) AS BIGINT) AS volume,
       min(CAST("timestamp" AS TIMESTAMP)) AS first_tick, max(CAST("timestamp" AS TIMESTAMP)) AS last_tick
FROM ticks WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
"""


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.late_ticks(_ticks(spark, data_dir))


LATE_TICKS_SQL = """
WITH t AS (
  SELECT tick_id, symbol, CAST("timestamp" AS TIMESTAMP) AS ts, CAST(received_at AS TIMESTAMP) AS ra FROM ticks
), w AS (
  SELECT *, max(ts) OVER (ORDER BY ra RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS w
  FROM t
)
SELECT tick_id, symbol, ts AS "timestamp", ra AS received_at,
       time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end, w - INTERVAL 5 SECOND AS watermark
FROM w
WHERE ts IS NOT NULL AND time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE <= w - INTERVAL 5 SECOND
"""


def instrument_session_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.instrument_session_filter(_ticks(spark, data_dir), read_table(spark, data_dir, "instruments"))


INSTRUMENT_SESSION_FILTER_SQL = """
WITH j AS (
  SELECT t.*, timezone(i.time_zone, timezone('UTC', CAST(t."timestamp" AS TIMESTAMP))) AS lt,
         CAST(split_part(i.session_open, ':', 1) AS INT) * 60 + CAST(split_part(i.session_open, ':', 2) AS INT) AS o,
         CAST(split_part(i.session_close, ':', 1) AS INT) * 60 + CAST(split_part(i.session_close, ':', 2) AS INT) AS c
  FROM ticks t JOIN instruments i ON t.symbol = i.symbol
  WHERE t."timestamp" IS NOT NULL AND i.time_zone IS NOT NULL
)
SELECT tick_id, CAST("timestamp" AS TIMESTAMP) AS "timestamp", symbol, price, volume, CAST(received_at AS TIMESTAMP) AS received_at
FROM j
WHERE isodow(lt) BETWEEN 1 AND 5 AND hour(lt) * 60 + minute(lt) >= o AND hour(lt) * 60 + minute(lt) < c
"""


def realized_volatility_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.realized_volatility_daily(_ticks(spark, data_dir))


REALIZED_VOLATILITY_DAILY_SQL = f"""
WITH b AS ({OHLCV_BARS_SQL}), d AS (
  SELECT symbol, "time", {NY_DATE.format(c='"time"')} AS trade_date, "close" FROM b
  WHERE "close" > 0 AND symbol IS NOT NULL
), r AS (
  SELECT symbol, trade_date, ln("close" / lag("close") OVER (PARTITION BY symbol, trade_date ORDER BY "time")) AS ret FROM d
)
SELECT symbol, trade_date, count(ret) AS n_returns, stddev_samp(ret) AS realized_vol FROM r GROUP BY 1, 2
"""


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.return_correlation(_ticks(spark, data_dir))


RETURN_CORRELATION_SQL = f"""
WITH b AS ({OHLCV_BARS_SQL}), c AS (
  SELECT symbol, "time", "close" FROM b WHERE "close" > 0 AND symbol IS NOT NULL
), r AS (
  SELECT x.symbol, x."time", x."close" / y."close" - 1 AS ret
  FROM c x JOIN c y ON x.symbol = y.symbol AND y."time" = x."time" - INTERVAL 1 MINUTE
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
       CASE WHEN var_pop(a.ret) > 0 AND var_pop(b.ret) > 0 THEN corr(a.ret, b.ret) END AS corr
FROM r a JOIN r b ON a."time" = b."time" AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING count(*) >= 30
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_price_quantiles(_ticks(spark, data_dir))


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_ticks(_ticks(spark, data_dir))


def heavy_hitter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.heavy_hitter_symbols(_ticks(spark, data_dir))


HEAVY_HITTER_SYMBOLS_SQL = """
WITH c AS (SELECT symbol, count(*) AS ticks_est FROM ticks GROUP BY 1),
     n AS (SELECT count(*) AS n FROM ticks)
SELECT symbol, ticks_est, ticks_est / n AS share FROM c, n
WHERE symbol IS NOT NULL AND ticks_est / n >= 0.05
"""


def as_of_tick_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.as_of_tick_bar(_ticks(spark, data_dir), read_table(spark, data_dir, "bar_history"))


AS_OF_TICK_BAR_SQL = """
WITH bars AS (
  SELECT symbol, CAST("time" AS TIMESTAMP) AS bar_time, "close" AS bar_close,
         CAST("time" AS TIMESTAMP) + INTERVAL 1 MINUTE AS avail,
         row_number() OVER (PARTITION BY symbol, "time"
                            ORDER BY "close" DESC NULLS LAST, "open" DESC NULLS LAST, high DESC NULLS LAST,
                                     low DESC NULLS LAST, volume DESC NULLS LAST, additional_data DESC NULLS LAST) AS rk
  FROM bar_history
), last_bar AS (SELECT * FROM bars WHERE rk = 1),
t AS (SELECT tick_id, symbol, CAST("timestamp" AS TIMESTAMP) AS ts, price FROM ticks
      WHERE "timestamp" IS NOT NULL AND symbol IS NOT NULL)
SELECT t.tick_id, t.symbol, t.ts AS "timestamp", t.price, b.bar_time, b.bar_close
FROM t ASOF LEFT JOIN last_bar b ON t.symbol = b.symbol AND t.ts >= b.avail
"""


def tick_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.tick_arrival_delay(_ticks(spark, data_dir))


_DELAY = "(epoch_us(CAST(received_at AS TIMESTAMP)) - epoch_us(CAST(\"timestamp\" AS TIMESTAMP))) / 1000000.0"

TICK_ARRIVAL_DELAY_SQL = f"""
SELECT symbol, {NY_DATE.format(c='"timestamp"')} AS trade_date, count(*) AS n_ticks,
       avg({_DELAY}) AS avg_delay_s, max({_DELAY}) AS max_delay_s,
       count(*) FILTER (WHERE {_DELAY} > 5) AS later_than_5s, count(*) FILTER (WHERE {_DELAY} > 60) AS later_than_60s
FROM ticks WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""


def tick_bar_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.tick_bar_reconcile(bars.ohlcv_bars(_ticks(spark, data_dir)), read_table(spark, data_dir, "bar_history"))


TICK_BAR_RECONCILE_SQL = f"""
WITH tb AS (SELECT symbol, "time", "close" AS tick_close, volume AS tick_volume FROM ({OHLCV_BARS_SQL}) WHERE symbol IS NOT NULL),
h AS (
  SELECT symbol, "time", hist_close, hist_volume FROM (
    SELECT symbol, CAST("time" AS TIMESTAMP) AS "time", "close" AS hist_close, volume AS hist_volume,
           row_number() OVER (PARTITION BY symbol, "time" ORDER BY "close" DESC NULLS LAST, "open" DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST, additional_data DESC NULLS LAST) AS rk
    FROM bar_history) WHERE rk = 1
)
SELECT coalesce(tb.symbol, h.symbol) AS symbol, coalesce(tb."time", h."time") AS "time",
       CASE WHEN tb.symbol IS NULL THEN 'history_only' WHEN h.symbol IS NULL THEN 'ticks_only' ELSE 'both' END AS status,
       tick_close, hist_close, hist_close - tick_close AS close_diff, tick_volume, hist_volume, hist_volume - tick_volume AS volume_diff
FROM tb FULL OUTER JOIN h ON tb.symbol = h.symbol AND tb."time" = h."time"
"""
