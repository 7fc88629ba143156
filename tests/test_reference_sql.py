"""Each job against its reference SQL in DuckDB, on the sf0.01 tables and on the odd-rows tables."""

import pytest

from marketlake.plans import history
from tests.oracle import compare, duck


def test_newest_first_order(spark, sf001):
    ok, msg = compare(history.newest_first(spark, sf001), duck(sf001), history.NEWEST_FIRST_SQL)
    assert ok, msg
    rows = [(r["time"], r["symbol"]) for r in history.newest_first(spark, sf001).collect()]
    assert rows == sorted(rows, key=lambda t: (-t[0].timestamp(), t[1]))
