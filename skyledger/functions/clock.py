"""Expressions for calendar periods and HHMM times, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.arithmetic import floor_divide

MINUTES_PER_DAY = 24 * 60
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def flight_year() -> Column:
    """Return the year of `fl_date`, aliased as `flight_year`."""
    return F.year("fl_date").alias("flight_year")


def flight_month() -> Column:
    """Return `fl_date` truncated to the first day of the month, aliased as `flight_month`."""
    return F.trunc("fl_date", "month").alias("flight_month")


def month_index(name: str) -> Column:
    """Return a sequential index for the date's month, so that consecutive months differ by one."""
    return F.year(name) * 12 + F.month(name)


def utc_date(name: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_divide(F.unix_micros(name), 24 * MICROS_PER_HOUR).cast("int")
    )


def is_valid_hhmm(name: str) -> Column:
    """Check whether the value is a valid HHMM time from 0000 to 2400 inclusive."""
    hhmm = F.col(name)
    return hhmm.between(0, 2400) & (hhmm % 100 < 60)


def minute_of_day(name: str) -> Column:
    """Convert an HHMM time to minutes since midnight. 2400 becomes 1440 and invalid times become null."""
    return F.when(is_valid_hhmm(name), F.expr(f"{name} div 100 * 60 + {name} % 100"))


def local_departure_minute() -> Column:
    """Return the scheduled departure as minutes since 1970-01-01 in the origin's local time."""
    return F.unix_date("fl_date").cast("long") * MINUTES_PER_DAY + minute_of_day(
        "crs_dep_time"
    )
