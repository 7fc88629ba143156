"""History and analytics table maintenance: time boundaries and idempotence."""

import datetime as dt

from marketlake.operators import history as hist
from marketlake.schemas import MARKET_DATA

AS_OF = dt.datetime(2024, 1, 31, 12, 0)
TIMES = [
    dt.datetime(2023, 12, 31, 12, 0),
    dt.datetime(2024, 1, 1, 11, 59, 59, 999999),
    dt.datetime(2024, 1, 1, 12, 0),
    dt.datetime(2024, 1, 30, 12, 0),
    dt.datetime(2024, 1, 30, 12, 0, 0, 1),
    dt.datetime(2024, 2, 1, 0, 0),
]


def rows(spark, times):
    return spark.createDataFrame([(t, "A", 1.0, 1.0, 1.0, 1.0, 1, "{}") for t in times], MARKET_DATA)


def times_of(df):
    return sorted(r["time"] for r in df.collect())


def test_recent_slice_bound_is_strict(spark):
    assert times_of(hist.recent_bars(rows(spark, TIMES), AS_OF, 24)) == TIMES[4:]
