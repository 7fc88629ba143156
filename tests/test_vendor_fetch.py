"""A vendor client through the fetch source: one partition per (symbol, weekday), bar-schema rows.

The vendor below is made up for the test: it serves a few synthetic bars per symbol and day.
"""

import datetime as dt
import sys

from pyspark import cloudpickle

from marketlake.operators.history import latest_vendor_bars
from marketlake.sources.vendor_fetch import VendorFetchSource


class FakeVendor(VendorFetchSource):
    @classmethod
    def name(cls):
        return "fake_vendor"

    def fetch(self, symbol, day, options):
        start = dt.datetime.combine(day, dt.time(14, 30))
        return [
            {"Datetime": start + dt.timedelta(minutes=i), "Open": 10.0 + i, "High": 11.0 + i, "Low": 9.0 + i,
             "Close": 10.5 + i, "Volume": 100 * (i + 1)}
            for i in range(3)
        ]


def test_fetch_source_partitions_and_rows(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FakeVendor)
    df = (
        spark.read.format("fake_vendor")
        .option("symbols", "AAA,BBB")
        .option("start", "2025-03-07")  # Friday, then a weekend, then Monday
        .option("end", "2025-03-10")
        .load()
    )
    assert df.rdd.getNumPartitions() == 4
    rows = df.collect()
    assert len(rows) == 2 * 2 * 3
    assert {r["vendor"] for r in rows} == {"fake_vendor"}
    assert sorted({r["timestamp"].date() for r in rows}) == [dt.date(2025, 3, 7), dt.date(2025, 3, 10)]
    latest = latest_vendor_bars(df)
    assert latest.count() == 12
