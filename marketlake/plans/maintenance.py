"""Jobs that load, maintain and use the stored tables. Each takes ``(spark, data_dir)``.

The history and analytics tables are date-partitioned catalog tables (``sources.store``). The
jobs here start from snapshot files, which they must not change: each loads the snapshot into a
fresh table in the store's layout (a one-time ingest), applies the maintenance step and returns
the table as it is afterwards, so every run is repeatable. ``plans.live`` holds the jobs that keep
lasting tables up to date in place. Outputs and staging go beneath the shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import history as hist
from marketlake.operators import indicators, quality, strategies
from marketlake.plans.history import HISTORY_SQL, RUN_TIME, RUN_TIME_SQL
from marketlake.schemas import MARKET_DATA_COLUMNS, STRATEGY_RESULTS
from marketlake.sources import topics, vendors
from marketlake.sources.store import BarTable, load_table
from marketlake.sources.tables import read_table, table_path
from marketlake.session import run_path

ANALYTICS_VIEW = "market_data"

log = logging.getLogger(__name__)


# Vendor feeds

def vendor_bars_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed vendor files into the bar table (latest fetched version of each bar)."""
    landed = vendors.to_bar_schema(vendors.read_landing(spark, table_path(data_dir, "vendor_bars")))
    out = run_path(spark, "vendor_bars")
    vendors.write_bar_table(vendors.ingest_vendor_bars(landed), out)
    return spark.read.parquet(out).select(*vendors.VENDOR_OUTPUT)


LATEST_VENDOR_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT vendor, symbol, CAST("timestamp" AS TIMESTAMP) AS "timestamp",
         CASE WHEN lower(CAST("open" AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE "open" END AS "open",
         CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high END AS high,
         CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low END AS low,
         CASE WHEN lower(CAST("close" AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE "close" END AS "close",
         CASE WHEN lower(CAST(volume AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE volume END AS volume,
         CAST(fetched_at AS TIMESTAMP) AS fetched_at,
         row_number() OVER (PARTITION BY {keys} ORDER BY fetched_at DESC, bar_id DESC) AS rk
  FROM vendor_bars {where}
) WHERE rk = 1
"""

VENDOR_BARS_INGEST_SQL = LATEST_VENDOR_SQL.format(keys='vendor, symbol, "timestamp"', where="")


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each vendor's feed separately, then union them into one bar feed."""
    landed = vendors.read_landing(spark, table_path(data_dir, "vendor_bars"))
    feeds = vendors.land_feeds(landed, run_path(spark, "feeds"))
    return vendors.merge_feeds(spark, feeds)


MERGE_FEEDS_SQL = """SELECT vendor, symbol, CAST("timestamp" AS TIMESTAMP) AS "timestamp", "open", high, low, "close", volume
FROM vendor_bars"""


def publish_bar_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON-array message per vendor fetch to a topic folder; return the messages."""
    msgs = vendors.fetch_messages(read_table(spark, data_dir, "vendor_bars"))
    out = run_path(spark, "raw_market_data")
    msgs.write.parquet(out + "/published")
    published = spark.read.parquet(out + "/published")
    topics.publish(published, out + "/topic", fmt="text")
    return published


def vendor_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.vendor_reconcile(read_table(spark, data_dir, "vendor_bars"))


VENDOR_RECONCILE_SQL = f"""
WITH l AS ({VENDOR_BARS_INGEST_SQL})
SELECT k.symbol, k."timestamp", k."close" AS kestrel_close, m."close" AS lumen_close, m."close" - k."close" AS close_diff,
       k.volume AS kestrel_volume, m.volume AS lumen_volume, m.volume - k.volume AS volume_diff
FROM l k JOIN l m ON k.symbol = m.symbol AND k."timestamp" = m."timestamp"
WHERE k.vendor = 'kestrel' AND m.vendor = 'lumen'
"""


def vendor_as_history_sql(extra: str) -> str:
    return f"""SELECT "timestamp" AS "time", symbol, "open", high, low, "close",
  CAST(CASE WHEN volume IS NULL THEN NULL ELSE sign(volume) * floor(abs(volume) + 0.5) END AS BIGINT) AS volume,
  {extra} AS additional_data"""


# History maintenance

def bars_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append regular-hours vendor bars for minutes the history lacks; return the appended rows."""
    table = load_table(spark, "bar_history", read_table(spark, data_dir, "bar_history"))
    # The latest-version reduction groups by (symbol, minute), which spreads the feed's symbol-days
    # over all tasks; the anti-join against history is keyed the same way.
    vendor = read_table(spark, data_dir, "vendor_bars")
    rows = hist.backfill_rows(vendor, table.read())
    staging = run_path(spark, "backfill")
    rows.write.parquet(staging)
    appended = spark.read.parquet(staging)
    table.append(appended)
    return appended


BARS_BACKFILL_SQL = f"""
WITH s AS ({LATEST_VENDOR_SQL.format(keys='symbol, "timestamp"', where="WHERE vendor = 'kestrel'")})
{vendor_as_history_sql("'{}'")} FROM s
WHERE NOT EXISTS (SELECT 1 FROM bar_history h WHERE h.symbol = s.symbol AND CAST(h."time" AS TIMESTAMP) = s."timestamp")
"""


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest vendor bars into history by (symbol, minute)."""
    table = load_table(spark, "bar_history", read_table(spark, data_dir, "bar_history"))
    table.upsert(hist.upsert_source(read_table(spark, data_dir, "vendor_bars")))
    return table.read()


HISTORY_UPSERT_SQL = f"""
WITH s AS ({LATEST_VENDOR_SQL.format(keys='symbol, "timestamp"', where="")}),
src AS ({vendor_as_history_sql("'{\"vendor\":\"' || vendor || '\"}'")} FROM s),
h AS ({HISTORY_SQL})
SELECT * FROM h WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.symbol = h.symbol AND src."time" = h."time")
UNION ALL SELECT * FROM src
"""


def history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    table = load_table(spark, "bar_history", read_table(spark, data_dir, "bar_history"))
    table.compact()
    return table.read()


HISTORY_COMPACT_SQL = f"SELECT DISTINCT * FROM ({HISTORY_SQL})"


def retention_purge(spark: SparkSession, data_dir: str, as_of=RUN_TIME, days: float = 30) -> DataFrame:
    table = load_table(spark, "bar_history", read_table(spark, data_dir, "bar_history"))
    table.purge(as_of, days)
    return table.read()


RETENTION_PURGE_SQL = f"""SELECT * FROM ({HISTORY_SQL}) WHERE "time" >= {RUN_TIME_SQL} - INTERVAL 30 DAY"""


# Analytics table

def open_analytics(spark: SparkSession, data_dir: str) -> BarTable:
    """The analytics table as the last sync left it, in a table this run can write to."""
    return load_table(spark, "market_data", read_table(spark, data_dir, "market_snapshot"))


def sync(table: BarTable, history: DataFrame, as_of=RUN_TIME, hours: float = 24) -> DataFrame:
    """Append the recent history rows the analytics table lacks (by column name); expose the
    table as view ``market_data``. Returns the appended rows."""
    spark = table.spark
    staging = run_path(spark, "sync")
    hist.sync_rows(history, table.table(), as_of, hours).write.parquet(staging)
    appended = spark.read.parquet(staging)
    table.append(appended)
    table.read().createOrReplaceTempView(ANALYTICS_VIEW)
    return appended


def sync_recent(spark: SparkSession, data_dir: str, as_of=RUN_TIME, hours: float = 24) -> DataFrame:
    table = open_analytics(spark, data_dir)
    sync(table, read_table(spark, data_dir, "bar_history"), as_of, hours)
    return table.read()


SYNC_RECENT_SQL = f"""
SELECT CAST("time" AS TIMESTAMP) AS "time", symbol, "open", high, low, "close", volume, additional_data FROM market_snapshot
UNION ALL (
  SELECT * FROM ({HISTORY_SQL}) WHERE "time" > {RUN_TIME_SQL} - INTERVAL 24 HOUR
  EXCEPT ALL
  SELECT CAST("time" AS TIMESTAMP), symbol, "open", high, low, "close", volume, additional_data FROM market_snapshot
  WHERE CAST("time" AS TIMESTAMP) > {RUN_TIME_SQL} - INTERVAL 24 HOUR
)
"""


def materialize_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every bar with sma_20, ema_20 and rsi_14 in a separate derived table (overwritten);
    the source table is only read."""
    out = run_path(spark, "indicators")
    rows = indicators.indicators(read_table(spark, data_dir, "bar_history"))
    rows.withColumn("date", F.to_date("time")).hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(out)
    return spark.read.parquet(out).select(*MARKET_DATA_COLUMNS, "sma_20", "ema_20", "rsi_14")


def run_strategies(spark: SparkSession, definitions: DataFrame, results_path: str, view: str = ANALYTICS_VIEW) -> list[str]:
    """Run every enabled strategy over ``view`` and append its results; a failing strategy is
    reported and skipped. Returns the names that ran.

    Strategies whose plans build are unioned and written in one job; only if that job fails are
    they written one by one, so a strategy failing at run time cannot stop the others either.
    """
    # Strategy definitions are a handful of configuration rows, read on the driver.
    defs = definitions.where(F.col("enabled")).orderBy("strategy_id").collect()
    cols = [f.name for f in STRATEGY_RESULTS.fields]
    built = []
    for d in defs:
        try:
            strategy = strategies.from_definition(d["name"], d["rule"], d["params"], d["query"])
            built.append((d["name"], strategy.run(spark, view).select(*cols)))
        except Exception as exc:  # a strategy that cannot be planned is skipped
            log.warning("strategy %s failed: %s", d["name"], exc)
    if not built:
        return []
    combined = built[0][1]
    for _, df in built[1:]:
        combined = combined.unionByName(df)
    staging = run_path(spark, "strategy_batch")
    try:
        combined.write.parquet(staging)
        spark.read.parquet(staging).write.mode("append").parquet(results_path)
        return [name for name, _ in built]
    except Exception:
        ran = []
        for name, df in built:
            try:
                df.write.mode("append").parquet(results_path)
                ran.append(name)
            except Exception as exc:  # one strategy's failure must not stop the others
                log.warning("strategy %s failed: %s", name, exc)
        return ran


def strategy_cycle(spark: SparkSession, data_dir: str, as_of=RUN_TIME, hours: float = 24) -> DataFrame:
    """Sync the recent history into the analytics table, then run every enabled strategy."""
    table = open_analytics(spark, data_dir)
    sync(table, read_table(spark, data_dir, "bar_history"), as_of, hours)
    results = run_path(spark, "strategy_results")
    run_strategies(spark, read_table(spark, data_dir, "strategies"), results)
    return spark.read.schema(STRATEGY_RESULTS).parquet(results)


DEFAULT_REPORT_SQL = f"""
SELECT symbol, count(*) AS bars, min(time) AS first_time, max(time) AS last_time,
       avg(close) AS avg_close, sum(volume) AS volume
FROM {ANALYTICS_VIEW} GROUP BY symbol
"""


def sql_query(spark: SparkSession, data_dir: str, query: str = DEFAULT_REPORT_SQL, args=None) -> DataFrame:
    """Run caller Spark SQL over the analytics table exposed as view ``market_data``."""
    read_table(spark, data_dir, "market_snapshot").createOrReplaceTempView(ANALYTICS_VIEW)
    return spark.sql(query, args=args)
