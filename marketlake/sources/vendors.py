"""Vendor bar landings: load fetched files into the bar schema, land feeds, build topic messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numeric import nan_to_null
from marketlake.operators.history import latest_vendor_bars
from marketlake.schemas import VENDOR_BARS
from marketlake.session import pin_utc

# Column names some vendors use for the bar fields, mapped to the bar schema.
VENDOR_COLUMN_NAMES = {
    "Datetime": "timestamp",
    "Date": "timestamp",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}

VENDOR_OUTPUT = ["vendor", "symbol", "timestamp", "open", "high", "low", "close", "volume", "fetched_at"]

log = logging.getLogger(__name__)


def read_landing(spark: SparkSession, path: str, fmt: str = "parquet", schema=VENDOR_BARS, options=None) -> DataFrame:
    """Read landed vendor files with a declared schema (no inference), any file format."""
    pin_utc(spark)
    reader = spark.read.schema(schema).options(**(options or {}))
    return reader.format(fmt).load(path)


def to_bar_schema(landed: DataFrame, names=VENDOR_COLUMN_NAMES, vendor: str | None = None, symbol: str | None = None) -> DataFrame:
    """Rename vendor columns to the bar schema and attach vendor/symbol when the files lack them."""
    out = landed.withColumnsRenamed({k: v for k, v in names.items() if k in landed.columns})
    if vendor is not None and "vendor" not in out.columns:
        out = out.withColumn("vendor", F.lit(vendor))
    if symbol is not None and "symbol" not in out.columns:
        out = out.withColumn("symbol", F.lit(symbol))
    return out


def ingest_vendor_bars(landed: DataFrame) -> DataFrame:
    """Latest fetched version of each vendor's bar, NaN as NULL, adj_close not carried."""
    return latest_vendor_bars(landed).select(*VENDOR_OUTPUT)


def write_bar_table(bars: DataFrame, path: str, time_col: str = "timestamp") -> None:
    """Write bars partitioned by UTC date. The rebalance hint clusters rows by date and lets adaptive
    execution split busy dates and merge small ones, so files are neither tiny nor huge."""
    out = bars.withColumn("date", F.to_date(time_col))
    out.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(path)


def land_feeds(landed: DataFrame, out_dir: str, vendors=None) -> dict[str, str]:
    """Land each vendor's feed in its own folder; one failing feed does not stop the others.

    Without ``vendors``, every vendor in the data is landed.

    Returns the folders that were written, keyed by vendor.
    """
    cols = ["vendor", "symbol", "timestamp", "open", "high", "low", "close", "volume"]
    written = {}
    if vendors is None:
        vendors = sorted(r["vendor"] for r in landed.select("vendor").distinct().collect())
    for v in vendors:
        path = f"{out_dir}/vendor={v}"
        try:
            landed.where(F.col("vendor") == v).select(*cols).write.mode("overwrite").parquet(path)
            written[v] = path
        except Exception as exc:  # a feed's failure is reported, the other feeds still land
            log.warning("feed %s failed to land: %s", v, exc)
    return written


def merge_feeds(spark: SparkSession, feeds: dict[str, str]) -> DataFrame:
    """Union the landed feeds by column name, keeping every row (duplicates and NaN included)."""
    frames = [spark.read.parquet(p) for p in feeds.values()]
    if not frames:
        return spark.createDataFrame([], "vendor string, symbol string, timestamp timestamp, open double, high double, "
                                         "low double, close double, volume double")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def fetch_messages(vendor_bars: DataFrame) -> DataFrame:
    """One message per vendor fetch: a JSON array of its bars ordered by (timestamp, bar_id).

    A fetch is one symbol's day so far, so each group is bounded by a day of one-minute bars.
    NaN becomes null (JSON has no NaN) and NULL fields are omitted.
    """
    bar = F.struct(
        F.col("timestamp"), F.col("bar_id"),
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close", "volume"]],
        F.col("symbol"),
    )
    grouped = vendor_bars.groupBy("vendor", "symbol", "fetched_at").agg(F.sort_array(F.collect_list(bar)).alias("_bars"))
    keep = F.transform(
        "_bars",
        lambda b: F.struct(*[b[c].alias(c) for c in ["timestamp", "open", "high", "low", "close", "volume", "symbol"]]),
    )
    return grouped.select(
        "vendor", "symbol", "fetched_at", F.size("_bars").cast("int").alias("n_bars"),
        F.to_json(keep, {"timestampFormat": JSON_TIME_FORMAT}).alias("value"),
    )
