"""Calendar fields of zone-less timestamps as integer columns.

The fields are taken from ``timestamp_ntz`` values, so no session time zone
can shift a fix into another day or hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geotrail.functions.geometry import col


def day_of_week(ts: str | Column) -> Column:
    """ISO day of week: Monday = 1 ... Sunday = 7."""
    return (((F.dayofweek(col(ts)) + 5) % 7) + 1).cast("int")


def is_weekday(ts: str | Column) -> Column:
    """Monday to Friday of the calendar date; false for a null time."""
    return F.coalesce(F.dayofweek(col(ts)).between(2, 6), F.lit(False))


def us_week(ts: str | Column) -> Column:
    """Week of year under US rules (weeks run Sunday to Saturday, and week 1
    holds January 1st): the Saturday ending the week, its day of year / 7,
    rounded up. Late December can be week 1 of the next year."""
    d = F.to_date(col(ts))
    saturday = F.date_add(d, (F.lit(7) - F.dayofweek(d)).cast("int"))
    return F.ceil(F.dayofyear(saturday) / F.lit(7)).cast("int")


def year(ts: str | Column) -> Column:
    return F.year(col(ts)).cast("int")


def month(ts: str | Column) -> Column:
    return F.month(col(ts)).cast("int")


def hour(ts: str | Column) -> Column:
    return F.hour(col(ts)).cast("int")


def minute(ts: str | Column) -> Column:
    return F.minute(col(ts)).cast("int")


def seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 on the time's own clock, with fraction.

    Differences are elapsed seconds in every session time zone.
    """
    t = col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date"))
    of_day = F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t).cast("double")
    return days * F.lit(86400.0) + of_day


def micros(ts: str | Column) -> Column:
    """Whole microseconds since 1970-01-01 00:00 on the time's own clock."""
    t = col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    minutes = days * 1440 + F.hour(t) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def from_micros(n: str | Column) -> Column:
    """The time without a zone that :func:`micros` gives this number for."""
    seconds = (col(n) / F.lit(1_000_000).cast("decimal(20,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
