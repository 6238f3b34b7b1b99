"""Strict date and timestamp parsing, and derived calendar features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats: yyyy-M-d and yyyy-MM-dd HH:mm:ss. Year 0 is not a valid calendar year.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-M-d`` date with optional zero padding, returning null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid.

    The result has no time zone, so times in a daylight-saving gap are not shifted.
    """
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def weekday_name(timestamp: Column) -> Column:
    """Return the abbreviated English weekday name, ``Mon`` to ``Sun``."""
    return F.dayname(timestamp.cast("date"))


def iso_weekday(date: Column) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def half_hour_of_day(timestamp: Column) -> Column:
    """Return the hour, plus 0.5 if the minute exceeds 30: 08:30:59 is 8.0, 08:31:00 is 8.5."""
    return F.hour(timestamp) + F.when(F.minute(timestamp) > 30, 0.5).otherwise(0.0)


def is_year_end(date: Column) -> Column:
    """Return whether the date is between 28 December and 1 January, inclusive."""
    return (F.month(date) * 100 + F.dayofmonth(date)).isin(1228, 1229, 1230, 1231, 101)
