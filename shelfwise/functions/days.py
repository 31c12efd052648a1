"""Retail calendar helpers. Weeks end on Saturday, and fact tables use integer day keys.

A day key is the number of days since 1899-12-30, a Saturday, so multiples of 7 are Saturdays.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_KEY_ORIGIN = date(1899, 12, 30)


def day_key(day: date) -> int:
    """Convert a date to its day key."""
    return (day - DAY_KEY_ORIGIN).days


def last_saturday_key(day: Column) -> Column:
    """Return the day key of the latest Saturday on or before the given day key."""
    return day - F.pmod(day, F.lit(7))


def week_end_key(day: Column) -> Column:
    """Return the day key of the first Saturday on or after the given day key."""
    return day + F.pmod(-day, F.lit(7))


def last_saturday(day: Column) -> Column:
    """Return the latest Saturday on or before the given date."""
    return F.next_day(F.date_sub(day, 7), "Sat")


def week_end(day: Column) -> Column:
    """Return the first Saturday on or after the given date."""
    return F.next_day(F.date_sub(day, 1), "Sat")
