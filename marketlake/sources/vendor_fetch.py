"""Load vendor bars straight from a vendor's API, one Spark partition per (symbol, day).

A vendor client is a subclass of ``VendorFetchSource`` that implements ``fetch(symbol, day,
options)`` and returns the day's one-minute bars as dicts with the vendor's keys
(``timestamp``, ``open``, ``high``, ``low``, ``close``, ``volume``; other names are mapped with
``VENDOR_COLUMN_NAMES``). Spark plans one input partition per (symbol, day), so fetches run in
parallel across executors, and a failed fetch is retried by Spark like any task. Register the
subclass once per session and read it like any other format::

    spark.dataSource.register(MyVendor)
    bars = (spark.read.format(MyVendor.name())
            .option("symbols", "AAA,BBB").option("start", "2025-03-03").option("end", "2025-03-07")
            .load())

``min_interval_s`` spaces the calls made by one task, for vendors with call limits.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from marketlake.functions.timefuncs import local_date
from marketlake.session import run_path, ship_python_code
from marketlake.sources.vendors import VENDOR_COLUMN_NAMES

FETCH_SCHEMA = (
    "bar_id long, vendor string, symbol string, fetched_at timestamp, timestamp timestamp, "
    "open double, high double, low double, close double, volume double"
)
ANSWERS = FETCH_SCHEMA + ", day date, error string"
_FIELDS = ["timestamp", "open", "high", "low", "close", "volume"]


class SymbolDay(InputPartition):
    def __init__(self, symbol: str, day: str):
        super().__init__((symbol, day))
        self.symbol = symbol
        self.day = day


def _days(start: str, end: str):
    d, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    while d <= last:
        yield d
        d += dt.timedelta(days=1)


def _number(v):
    return None if v is None else float(v)


class VendorFetchReader(DataSourceReader):
    def __init__(self, source: "VendorFetchSource", options: dict):
        self.source = source
        self.options = dict(options)

    def partitions(self):
        symbols = [s for s in self.options.get("symbols", "").split(",") if s]
        days = list(_days(self.options["start"], self.options["end"]))
        weekdays_only = self.options.get("weekdays_only", "true").lower() == "true"
        return [SymbolDay(s, d.isoformat()) for s in symbols for d in days if not (weekdays_only and d.weekday() >= 5)]

    def read(self, partition: SymbolDay):
        gap = float(self.options.get("min_interval_s", "0"))
        if gap:
            time.sleep(gap)
        fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        vendor = self.options.get("vendor", self.source.name())
        bars = self.source.fetch(partition.symbol, dt.date.fromisoformat(partition.day), self.options) or []
        for i, bar in enumerate(bars):
            row = {VENDOR_COLUMN_NAMES.get(k, k): v for k, v in bar.items()}
            # bar_id: position in the fetch, so a repeated minute resolves to the later bar.
            yield (
                i, vendor, partition.symbol, fetched_at, row.get("timestamp"),
                *[_number(row.get(f)) for f in _FIELDS[1:]],
            )


class VendorFetchSource(DataSource):
    """Base class of vendor clients; subclasses implement ``fetch``."""

    @classmethod
    def name(cls) -> str:
        return "vendor_fetch"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return VendorFetchReader(self, self.options)

    def fetch(self, symbol: str, day: dt.date, options: dict):
        """Return the one-minute bars of ``symbol`` on ``day`` (a list of dicts)."""
        raise NotImplementedError


# Fetches by request: a source is a function from requests (vendor, symbol, day) to bars, so that callers can replace it.

def fetch_requests(vendor_bars: DataFrame) -> DataFrame:
    """The vendors, symbols and New York dates of some bars."""
    return vendor_bars.select("vendor", "symbol", local_date("timestamp").alias("day")).distinct()


def landed_source(vendor_bars: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Answers from bars that have been fetched before."""
    return lambda requests: vendor_bars.withColumn("day", local_date("timestamp")).join(
        requests, ["vendor", "symbol", "day"], "left_semi")


def client_source(fetch: Callable[[str, str, dt.date], list[dict]], failures: str, attempts: int = 3,
                  tasks: int = 64) -> Callable[[DataFrame], DataFrame]:
    """Answers from a vendor's client: ``fetch(vendor, symbol, day)`` returns bars as dicts with the vendor's keys.

    Requests are dealt out to ``tasks`` tasks. A fetch that raises is tried ``attempts`` times; then the request is added,
    with the error, to the Parquet folder ``failures``, and the others go on.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for vendor, symbol, day in batch.itertuples(index=False):
                bars, error = [], None
                for _ in range(attempts):
                    try:
                        bars, error = fetch(vendor, symbol, day) or [], None
                        break
                    except Exception as exc:  # whatever the client raises must not stop other requests
                        error = f"{type(exc).__name__}: {exc}"
                at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                named = [{VENDOR_COLUMN_NAMES.get(k, k): v for k, v in bar.items()} for bar in bars]
                rows = [(i, vendor, symbol, at, b.get("timestamp"), *[_number(b.get(f)) for f in _FIELDS[1:]], day, None)
                        for i, b in enumerate(named)]
                rows += [(None, vendor, symbol, at, *[None] * 6, day, error)] if error else []
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in ANSWERS.split(", ")])

    def answer(requests: DataFrame) -> DataFrame:
        spark = requests.sparkSession
        ship_python_code()
        # Stored, so that no request is sent again when the answers are read more than once.
        path = run_path(spark, "answers")
        dealt = requests.select("vendor", "symbol", "day").repartition(tasks)
        dealt.mapInPandas(run, ANSWERS).write.parquet(path)
        stored = spark.read.parquet(path)
        stored.where("error is not null").select("vendor", "symbol", "day", "fetched_at", "error").write.mode("append").parquet(failures)
        return stored.where("error is null").drop("error", "day")

    return answer
