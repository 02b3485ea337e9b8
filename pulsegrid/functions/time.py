"""Calendar arithmetic on instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.schemas import DEFAULT_ZONE


def utc_wall_clock(ts: Column) -> Column:
    """An instant as its UTC wall-clock time (TIMESTAMP_NTZ), whatever the session zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall_clock(ts))


def local_date(ts: Column, zone: Column | str = DEFAULT_ZONE) -> Column:
    """Calendar date of an instant in ``zone`` (a region name), daylight saving applied."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.to_date(F.convert_timezone(F.lit("UTC"), z, utc_wall_clock(ts)))


def month_start(d: Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(d, "MM")


def week_start(d: Column) -> Column:
    """The Monday of the ISO week of a date."""
    return F.trunc(d, "week")


def epoch_seconds(ts: Column) -> Column:
    """An instant as fractional seconds since the epoch."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour containing an instant, whatever the session zone."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)
