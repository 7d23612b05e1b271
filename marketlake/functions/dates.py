"""Date conversion and calendar-day durations.

Durations are whole calendar days between the dates of two instants, so
23:59 on one day to 00:01 on the next is one day.  Inputs are time-zone-less
timestamps, so no session time zone can move a date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType


def as_date(df: DataFrame, name: str, strict: bool = False) -> Column:
    """The date of column ``name``.

    Timestamps and dates convert exactly.  Text is parsed as an ISO date or
    date-time; a malformed value becomes null, or raises when ``strict``.
    """
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, DateType):
        return col
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.to_date(col)
    if isinstance(dtype, StringType):
        return F.to_date(col) if strict else F.try_to_date(col)
    return F.to_date(col) if strict else F.try_to_date(col.cast("string"))


def day_diff(end: Column, start: Column) -> Column:
    """Calendar days from ``start`` to ``end``; null when either is null."""
    return F.datediff(end, start)


def year_month(ts: Column) -> Column:
    """The 'YYYY-MM' text of a timestamp or date."""
    return F.date_format(ts, "yyyy-MM")


def age_days(as_of: Column, start: Column) -> Column:
    """Calendar days from ``start`` to ``as_of`` (default: today)."""
    return F.datediff(as_of, start)


def utc_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a time-zone-less timestamp, read as UTC.

    Built from the value's own fields, so no session time zone is involved:
    casting to a zoned timestamp would move local times that do not exist in
    the session zone (the midnight a daylight-saving change skips).
    """
    return F.unix_micros(F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        F.extract(F.lit("SECOND"), ts), F.lit("UTC")))


def hours_between(end: Column, start: Column) -> Column:
    """Hours from ``start`` to ``end`` as a double, exact to the microsecond.

    Computed on the time-zone-less values themselves, so no session time zone
    (and no daylight-saving change in it) can add or remove an hour.
    """
    return (utc_micros(end) - utc_micros(start)).cast("double") / F.lit(3_600_000_000.0)
