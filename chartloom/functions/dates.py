"""Date arithmetic on timezone-naive values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def moment(iso_text: str) -> Column:
    """Return a ``timestamp_ntz`` literal, such as ``moment("2024-07-01")``."""
    return F.lit(iso_text).cast("timestamp_ntz")


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Return the Gregorian date, or null if it is invalid."""
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when((year > 0) & (month <= 12), midnight.cast("date"))


def swap_day_and_month(date: Column) -> Column:
    """Return the date with day and month swapped, or null if the result is invalid."""
    return calendar_date(F.year(date), F.dayofmonth(date), F.month(date))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded down."""
    return F.floor((end - start).cast("decimal(20,6)")).cast("long")


def microseconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("long")


def completed_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age in whole years on ``as_of``, or null before birth.

    In non-leap years, a 29 February birthday falls on 1 March.
    """

    def to_yyyymmdd(date: Column) -> Column:
        return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)

    return F.when(
        birth_date <= as_of,
        F.floor((to_yyyymmdd(as_of) - to_yyyymmdd(birth_date)) / 10_000).cast("int"),
    )
