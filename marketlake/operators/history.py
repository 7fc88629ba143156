"""Slices and maintenance rules of the stored bar history (pure DataFrame logic; storage lives in
``marketlake.sources.store``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numeric import nan_to_null, round_to_long
from marketlake.functions.timefuncs import regular_hours as in_regular_hours
from marketlake.schemas import MARKET_DATA_COLUMNS


def _ts(value) -> dt.datetime:
    """A UTC instant with its zone; a literal without one would be read in the host's zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)


def cutoff(as_of, hours: float = 0, days: float = 0) -> dt.datetime:
    """``as_of`` (UTC) minus a look-back, resolved once on the driver as a literal."""
    return _ts(as_of) - dt.timedelta(hours=hours, days=days)


def recent_bars(history: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Rows with time strictly after ``as_of - hours`` (future rows included).

    The bound is a literal on the bare column plus a bound on the ``date`` partition column when
    the table has one, so Parquet pushes the filter down and whole days are pruned.
    """
    lo = cutoff(as_of, hours=hours)
    out = history.where(F.col("time") > F.lit(lo))
    if "date" in history.columns:
        out = out.where(F.col("date") >= F.lit(lo.date()))
    return out


def newest_first(history: DataFrame, as_of, hours: float = 24) -> DataFrame:
    cols = [c for c in history.columns if c != "date"]
    return recent_bars(history, as_of, hours).select(*cols).orderBy(F.col("time").desc(), F.col("symbol").asc())


def regular_hours(history: DataFrame, zone: str = "America/New_York") -> DataFrame:
    return history.where(in_regular_hours("time", zone))


def rows_to_append(source: DataFrame, target: DataFrame) -> DataFrame:
    """Multiset difference: each distinct source row as many times as the source holds it more
    often than the target (NULLs equal). Appending these makes the target hold the source."""
    return source.select(*MARKET_DATA_COLUMNS).exceptAll(target.select(*MARKET_DATA_COLUMNS))


def sync_rows(history: DataFrame, analytics: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Rows of the recent history slice that the analytics table's same slice lacks."""
    return rows_to_append(recent_bars(history, as_of, hours), recent_bars(analytics, as_of, hours))


def retained(history: DataFrame, as_of, days: float = 30) -> DataFrame:
    """Rows kept by retention: time at or after ``as_of - days``."""
    return history.where(F.col("time") >= F.lit(cutoff(as_of, days=days)))


def latest_vendor_bars(vendor_bars: DataFrame, keys=("vendor", "symbol", "timestamp")) -> DataFrame:
    """One row per ``keys``: the one with the greatest fetched_at, ties by greatest bar_id.

    A max_by aggregation, so refetched copies are reduced map-side before the shuffle. NaN prices
    and volumes become NULL.
    """
    cols = [c for c in ["bar_id", "vendor", "symbol", "fetched_at", "timestamp", "open", "high", "low", "close", "volume"]
            if c not in keys]
    latest = vendor_bars.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "bar_id")).alias("_r")
    )
    out = latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
    for c in ["open", "high", "low", "close", "volume"]:
        out = out.withColumn(c, nan_to_null(c))
    return out


def vendor_bars_as_history(bars: DataFrame, extras=None) -> DataFrame:
    """Vendor bars in the history schema: volume rounded half away from zero, NaN as NULL."""
    extra = extras if extras is not None else F.lit("{}")
    return bars.select(
        F.col("timestamp").alias("time"),
        "symbol",
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]],
        round_to_long("volume").alias("volume"),
        extra.alias("additional_data"),
    )


def backfill_rows(vendor_bars: DataFrame, history: DataFrame, vendor: str = "kestrel") -> DataFrame:
    """Latest bars of ``vendor`` whose (symbol, minute) the history lacks, in history schema."""
    src = latest_vendor_bars(vendor_bars.where(F.col("vendor") == vendor), keys=("symbol", "timestamp"))
    # Distinct keys first: copies in history collapse inside each task before the join's shuffle.
    have = history.select("symbol", F.col("time").alias("timestamp")).distinct()
    missing = src.join(have, ["symbol", "timestamp"], "left_anti")
    return vendor_bars_as_history(missing)


def upsert_source(vendor_bars: DataFrame) -> DataFrame:
    """Latest bar per (symbol, minute) over all vendors, in history schema tagged with its vendor."""
    src = latest_vendor_bars(vendor_bars, keys=("symbol", "timestamp"))
    return vendor_bars_as_history(src, F.to_json(F.struct(F.col("vendor"))))


def merge_by_key(target: DataFrame, source: DataFrame) -> DataFrame:
    """Target rows whose (symbol, time) the source lacks, plus every source row."""
    keep = target.join(source.select("symbol", "time").distinct(), ["symbol", "time"], "left_anti")
    return keep.select(*MARKET_DATA_COLUMNS).unionByName(source.select(*MARKET_DATA_COLUMNS))


def compact(history: DataFrame) -> DataFrame:
    """Exact copies collapsed to one row (all eight columns, NULLs equal)."""
    return history.select(*MARKET_DATA_COLUMNS).dropDuplicates()
