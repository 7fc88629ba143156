"""The deterministic row order of a symbol's bar history.

Bars are ordered by time; rows sharing a time are ordered by their values so that every run
(and every engine) sees the same sequence. Ascending order puts NULLs first, which is Spark's
default; the exact reverse (descending, NULLs last) ranks rows newest first.
"""

from __future__ import annotations

from pyspark.sql import functions as F

HISTORY_ORDER = ["time", "close", "open", "high", "low", "volume", "additional_data"]


def ascending(cols=HISTORY_ORDER):
    return [F.col(c).asc_nulls_first() for c in cols]


def descending(cols=HISTORY_ORDER):
    return [F.col(c).desc_nulls_last() for c in cols]
