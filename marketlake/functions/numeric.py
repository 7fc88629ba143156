"""Numeric cleaning helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decay of the exponentially weighted averages: r = 1 - alpha with alpha = 2 / 21 written to ten places.
EMA_ALPHA = 0.0952380952
EMA_DECAY = 1.0 - EMA_ALPHA


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    x = col_(c)
    return F.when(~F.isnan(x), x)


def round_to_long(c) -> Column:
    """Round half away from zero to BIGINT; NaN, NULL and out-of-range values give NULL."""
    x = nan_to_null(c)
    return F.round(x, 0).try_cast("bigint")
