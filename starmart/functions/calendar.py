"""Calendar attributes of order timestamps.

Conventions of the warehouse calendar:
weekday numbers run from Sunday 0 to Saturday 6; weekday and month names
are English three-letter abbreviations ('Sun', 'Jan'); the week is the ISO
8601 week number, so a late-December date can fall in week 1 while its year
stays the calendar year; the time of day is 'HH:mm:ss' text, truncated to
whole seconds, which sorts in time order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_date(ts: Column | str) -> Column:
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def time_of_day(ts: Column | str) -> Column:
    """'HH:mm:ss' of a timestamp; fractions of a second are dropped."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "HH:mm:ss")


def day_of_week(d: Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return (F.dayofweek(d) - 1).cast("int")


def day_name(d: Column) -> Column:
    return F.dayname(d)


def month_name(d: Column) -> Column:
    return F.monthname(d)


def iso_week(d: Column) -> Column:
    return F.weekofyear(d).cast("int")


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(calendar_date(ts), "month")


def hour_of_time(hhmmss: Column) -> Column:
    return F.substring(hhmmss, 1, 2).cast("int")


def am_pm(hour: Column) -> Column:
    return F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))


def date_attributes(d: Column) -> list[Column]:
    """The calendar columns of the date dimension, after its key."""
    return [
        d.alias("timestamp"),
        F.dayofmonth(d).cast("int").alias("day"),
        day_of_week(d).alias("dayOfWeek"),
        day_name(d).alias("dayOfWeekAsString"),
        F.month(d).cast("int").alias("month"),
        month_name(d).alias("monthAsString"),
        F.year(d).cast("int").alias("year"),
        iso_week(d).alias("week"),
        F.quarter(d).cast("int").alias("quarter"),
    ]
