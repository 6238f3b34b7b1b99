"""Date and time features shared by training and scoring."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from grovecast.functions import calendar

TIME_FEATURES = ("week_day", "half_hour")
CALENDAR_FEATURES = ("year", "month", "day_of_month", "day_of_week", "is_year_end")


def _with_parsed_column(
    rows: DataFrame,
    source: str,
    name: str,
    parse: Callable[[Column], Column],
    data_type: str,
) -> DataFrame:
    is_string = isinstance(rows.schema[source].dataType, StringType)
    value = parse(F.col(source)) if is_string else F.col(source).cast(data_type)
    # explode() blocks predicate pushdown, so each string is parsed only once.
    return rows.withColumn(name, F.explode_outer(F.array(value)))


def with_time_features(rows: DataFrame, source: str, name: str) -> DataFrame:
    """Parse or cast ``source`` to a wall-clock timestamp ``name``, and add ``TIME_FEATURES``."""
    timestamp_col = F.col(name)
    return _with_parsed_column(
        rows, source, name, calendar.parse_timestamp, "timestamp_ntz"
    ).withColumns(
        {
            "week_day": calendar.weekday_name(timestamp_col),
            "half_hour": calendar.half_hour_of_day(timestamp_col),
        }
    )


def with_calendar_features(rows: DataFrame, source: str, name: str) -> DataFrame:
    """Parse or cast ``source`` to a date column ``name``, and add ``CALENDAR_FEATURES``."""
    date_col = F.col(name)
    return _with_parsed_column(
        rows, source, name, calendar.parse_date, "date"
    ).withColumns(
        {
            "year": F.year(date_col),
            "month": F.month(date_col),
            "day_of_month": F.dayofmonth(date_col),
            "day_of_week": calendar.iso_weekday(date_col),
            "is_year_end": calendar.is_year_end(date_col),
        }
    )
