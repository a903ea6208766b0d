"""Calendar features of epoch-second timestamps, computed in UTC whatever the session time zone.

All fields come from integer arithmetic on the epoch and ``date_from_unix_date``, which has no
time zone, so results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Largest epoch, in seconds, that a nanosecond timestamp can hold; larger values are taken to be
# milliseconds or garbage and treated as a bad time.
MAX_EPOCH_SECONDS = 9223372036
# Last second of year 9999, the upper bound of the hashed-feature job's calendar fields.
MAX_CALENDAR_SECONDS = 253402300799


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_epoch(epoch) -> Column:
    e = _col(epoch)
    return e.isNotNull() & (F.abs(e) <= F.lit(MAX_EPOCH_SECONDS))


def epoch_day(epoch) -> Column:
    """Days since 1970-01-01 (floor division, so negative epochs fall on the right day)."""
    e = _col(epoch)
    return ((e - F.pmod(e, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("long")


def epoch_date(epoch) -> Column:
    return F.date_from_unix_date(epoch_day(epoch).cast("int"))


def utc_hour(epoch) -> Column:
    return (F.pmod(_col(epoch), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def weekday_mon0(epoch) -> Column:
    """Monday 0 to Sunday 6 (1970-01-01 was a Thursday)."""
    return F.pmod(epoch_day(epoch) + F.lit(3), F.lit(7)).cast("int")


def weekday_sun1(epoch) -> Column:
    """Sunday 1 to Saturday 7."""
    return (F.pmod(epoch_day(epoch) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def created_hour(epoch) -> Column:
    """UTC hour 0-23; 0 for a null or out-of-range epoch."""
    return F.when(valid_epoch(epoch), utc_hour(epoch)).otherwise(F.lit(0))


def created_weekday(epoch) -> Column:
    """Monday 0 to Sunday 6; 0 for a null or out-of-range epoch."""
    return F.when(valid_epoch(epoch), weekday_mon0(epoch)).otherwise(F.lit(0))


def created_month(epoch) -> Column:
    """Calendar month 1-12; 0 for a null or out-of-range epoch."""
    return F.when(valid_epoch(epoch), F.month(epoch_date(epoch))).otherwise(F.lit(0))


def weekday_sun1_or_null(epoch) -> Column:
    """Sunday 1 to Saturday 7; null for a null or out-of-range epoch."""
    return F.when(valid_epoch(epoch), weekday_sun1(epoch))


def month_bucket(epoch) -> Column:
    """Calendar month as ``yyyy-MM``; null for a null or out-of-range epoch."""
    d = epoch_date(epoch)
    return F.when(valid_epoch(epoch), F.format_string("%04d-%02d", F.year(d), F.month(d)))


def calendar_valid(epoch) -> Column:
    e = _col(epoch)
    return e.isNotNull() & (e >= F.lit(0)) & (e <= F.lit(MAX_CALENDAR_SECONDS))


def light_hour(epoch) -> Column:
    """Hour for the hashed-feature job: null outside 0..253402300799."""
    return F.when(calendar_valid(epoch), utc_hour(epoch))


def light_weekday(epoch) -> Column:
    """Weekday (Sunday 1) for the hashed-feature job: null outside 0..253402300799."""
    return F.when(calendar_valid(epoch), weekday_sun1(epoch))
