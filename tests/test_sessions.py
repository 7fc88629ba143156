"""Regular New York hours and trading dates around the 2025 daylight-saving switch (March 9)."""

import datetime as dt

from marketlake.functions.timefuncs import local_date, regular_hours
from marketlake.schemas import MARKET_DATA

CASES = [
    # (UTC time, inside regular hours)
    (dt.datetime(2025, 3, 7, 14, 30), True),    # Friday 09:30 EST
    (dt.datetime(2025, 3, 7, 14, 29), False),   # 09:29 EST
    (dt.datetime(2025, 3, 7, 20, 59), True),    # 15:59 EST
    (dt.datetime(2025, 3, 7, 21, 0), False),    # 16:00 EST is excluded
    (dt.datetime(2025, 3, 8, 15, 0), False),    # Saturday
    (dt.datetime(2025, 3, 10, 13, 30), True),   # Monday 09:30 EDT
    (dt.datetime(2025, 3, 10, 14, 29), True),   # 10:29 EDT
    (dt.datetime(2025, 3, 10, 20, 0), False),   # 16:00 EDT is excluded
    (dt.datetime(2025, 3, 10, 19, 59), True),   # 15:59 EDT
]


def test_regular_hours_across_the_switch(spark):
    rows = [(t, "A", 1.0, 1.0, 1.0, 1.0, 1, "{}") for t, _ in CASES]
    df = spark.createDataFrame(rows, MARKET_DATA)
    got = {r["time"]: r["inside"] for r in df.select("time", regular_hours("time").alias("inside")).collect()}
    assert got == dict(CASES)


def test_trading_date_is_the_new_york_date(spark):
    rows = [(dt.datetime(2025, 3, 11, 3, 30), "A", 1.0, 1.0, 1.0, 1.0, 1, "{}")]  # 23:30 EDT on March 10
    df = spark.createDataFrame(rows, MARKET_DATA)
    assert df.select(local_date("time")).first()[0] == dt.date(2025, 3, 10)
