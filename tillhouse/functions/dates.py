"""Date and time dimension keys, computed directly from the value so that facts need no dimension join."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.conventions import INT, TEXT
from tillhouse.functions.cells import as_time


def year_month(day: Column | str) -> Column:
    """Format a date column as 'YYYY_MM'."""
    return F.concat(
        F.lpad(F.year(day).cast(TEXT), 4, "0"),
        F.lit("_"),
        F.lpad(F.month(day).cast(TEXT), 2, "0"),
    )


def month_label(day: date) -> str:
    """Format a Python date as 'YYYY_MM', matching `year_month`."""
    return f"{day.year:04d}_{day.month:02d}"


def day_id(day: Column | str) -> Column:
    """Convert a date to its YYYYMMDD integer key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def day_from_id(date_key: Column) -> Column:
    """Convert a YYYYMMDD integer key to a date."""
    return F.to_date(date_key.cast(TEXT), "yyyyMMdd")


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format the time of day as HH:MM:SS. Three array lookups are much cheaper than timestamp formatting."""
    zero_padded = F.split(F.lit(" ".join(f"{number:02d}" for number in range(60))), " ")
    hours, minutes, seconds = (
        F.get(zero_padded, extract(timestamp))
        for extract in (F.hour, F.minute, F.second)
    )
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), seconds)


def time_of_day_id(time: Column | str) -> Column:
    """Return the 1-based second of the day, treating an invalid time as midnight."""
    hours, minutes, seconds = (
        F.substring(time, start, 2).cast(INT) for start in (1, 4, 7)
    )
    return F.when(as_time(time).isNull(), 1).otherwise(
        hours * 3600 + minutes * 60 + seconds + 1
    )
