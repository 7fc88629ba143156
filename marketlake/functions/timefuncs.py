"""Time helpers: minute buckets, exchange-local dates and regular trading hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"
# Regular session, local time: Monday to Friday, 09:30 inclusive to 16:00 exclusive.
REGULAR_OPEN_MINUTE = 9 * 60 + 30
REGULAR_CLOSE_MINUTE = 16 * 60
REGULAR_SESSION_MINUTES = REGULAR_CLOSE_MINUTE - REGULAR_OPEN_MINUTE


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_start(ts) -> Column:
    return F.date_trunc("minute", col_(ts))


def local_time(ts, zone=NEW_YORK) -> Column:
    """Wall-clock time in ``zone`` (a name or a column of names) of a UTC instant."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.from_utc_timestamp(col_(ts), z)


def local_date(ts, zone=NEW_YORK) -> Column:
    """Calendar date in ``zone`` of a UTC instant; the trading date for New York listings."""
    return F.to_date(local_time(ts, zone))


def utc_date(ts) -> Column:
    return F.to_date(col_(ts))


def minute_of_day(local_ts: Column) -> Column:
    return F.hour(local_ts) * 60 + F.minute(local_ts)


def is_weekday(local_ts: Column) -> Column:
    # dayofweek: 1 = Sunday ... 7 = Saturday
    return F.dayofweek(local_ts).between(2, 6)


def hhmm_minutes(text) -> Column:
    """Minutes after midnight of an ``HH:MM`` text column."""
    t = col_(text)
    return F.substring_index(t, ":", 1).cast("int") * 60 + F.substring_index(t, ":", -1).cast("int")


def in_session(ts, zone=NEW_YORK, open_minute=REGULAR_OPEN_MINUTE, close_minute=REGULAR_CLOSE_MINUTE) -> Column:
    """True when a UTC instant falls on a weekday inside [open, close) local time of ``zone``.

    ``open_minute``/``close_minute`` may be ints or columns, so instruments can carry their own
    session bounds and time zone.
    """
    lt = local_time(ts, zone)
    m = minute_of_day(lt)
    return is_weekday(lt) & (m >= open_minute) & (m < close_minute)


def regular_hours(ts, zone=NEW_YORK) -> Column:
    return in_session(ts, zone)
