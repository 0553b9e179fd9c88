"""Date and time dimensions, and ranges of days, seconds and months."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.conventions import (
    DATE,
    INT,
    TEXT,
    UNKNOWN_DATE,
    UNKNOWN_DAY_ID,
    UNKNOWN_ID,
)
from tillhouse.functions.dates import day_id, month_label, year_month
from tillhouse.sources.literals import create_literal_df

# Initial range of the date dimension. Earlier sales map to the default row.
FIRST_CALENDAR_DAY = date(2022, 1, 1)
LAST_CALENDAR_DAY = date(2030, 12, 31)

# Data type and SQL expression of each day attribute. Weeks are ISO weeks; Sunday is day 0.
_DAY_ATTRIBUTES = {
    "time_day_dt": (DATE, "day"),
    "day_name": (TEXT, "date_format(day, 'EEEE')"),
    "day_number_in_week": (INT, "dayofweek(day) - 1"),
    "day_number_in_month": (INT, "dayofmonth(day)"),
    "day_number_in_year": (INT, "dayofyear(day)"),
    "week_number_in_year": (INT, "weekofyear(day)"),
    "year_of_week": (INT, "extract(YEAROFWEEK FROM day)"),
    "week_ending_dt": (DATE, "date_add(day, 6 - weekday(day))"),
    "month_number": (INT, "month(day)"),
    "month_name": (TEXT, "date_format(day, 'MMMM')"),
    "days_in_month": (INT, "dayofmonth(last_day(day))"),
    "month_ending_dt": (DATE, "last_day(day)"),
    "year_month_descr": (TEXT, "date_format(day, 'yyyy-MM')"),
    "quarter_number": (INT, "quarter(day)"),
    "quarter_ending_dt": (DATE, "last_day(make_date(year(day), 3 * quarter(day), 1))"),
    "quarter_descr": (TEXT, "date_format(trunc(day, 'quarter'), 'yyyy-MM')"),
    "year_number": (INT, "year(day)"),
    "days_in_year": (INT, "dayofyear(make_date(year(day), 12, 31))"),
    "year_ending_dt": (DATE, "make_date(year(day), 12, 31)"),
}
DAY_COLUMNS = {
    "time_day_id": INT,
    **{name: data_type for name, (data_type, _) in _DAY_ATTRIBUTES.items()},
}

# Values of the default row, by data type.
_DEFAULT_DAY_VALUES = {DATE: UNKNOWN_DATE, INT: UNKNOWN_ID, TEXT: "n.a"}

TIME_COLUMNS = {
    "time_of_day_id": INT,
    "time_of_day": TEXT,
    "hour_24": INT,
    "hour_12": TEXT,
    "minute_of_hour": INT,
    "second_of_minute": INT,
}


def day_range(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Return one row per `day` from `first` to `last`, inclusive."""
    return spark.range(0, (last - first).days + 1, 1, 1).selectExpr(
        f"date_add(DATE '{first}', int(id)) AS day"
    )


def build_calendar_days(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Build one row per day with its week, month, quarter and year attributes."""
    attributes = [
        f"{expression} AS {name}" for name, (_, expression) in _DAY_ATTRIBUTES.items()
    ]
    return (
        day_range(spark, first, last)
        .withColumn("time_day_id", day_id("day"))
        .selectExpr("time_day_id", *attributes)
    )


def build_date_dimension(
    spark: SparkSession,
    first: date = FIRST_CALENDAR_DAY,
    last: date = LAST_CALENDAR_DAY,
) -> DataFrame:
    """Build the date dimension from `build_calendar_days` plus a default row for unknown dates."""
    default_row = {
        name: _DEFAULT_DAY_VALUES[data_type] for name, data_type in DAY_COLUMNS.items()
    } | {"time_day_id": UNKNOWN_DAY_ID}
    return build_calendar_days(spark, first, last).unionByName(
        create_literal_df(spark, [default_row], DAY_COLUMNS)
    )


def build_time_dimension(
    spark: SparkSession, start_hour: int = 0, end_hour: int = 24
) -> DataFrame:
    """Build one row per second of the day, from `start_hour` (inclusive) to `end_hour` (exclusive)."""
    return (
        spark.range(start_hour * 3600, end_hour * 3600, 1, 1)
        .selectExpr(
            "id",
            "timestampadd(SECOND, id, TIMESTAMP_NTZ '2000-01-01 00:00:00') AS moment",
        )
        .selectExpr(
            "int(id + 1) AS time_of_day_id",
            "right(string(moment), 8) AS time_of_day",
            "hour(moment) AS hour_24",
            "lpad(string((hour(moment) + 11) % 12 + 1), 2, '0') || if(hour(moment) < 12, ' AM', ' PM') AS hour_12",
            "minute(moment) AS minute_of_hour",
            "second(moment) AS second_of_minute",
        )
    )


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class MonthWindow:
    """A contiguous range of whole months, unbounded by default."""

    first_day: date = date.min
    last_day: date = date.max

    @classmethod
    def rolling(
        cls, watermark: date, run_date: date, months_back: int
    ) -> "MonthWindow":
        """Create a window from `months_back` months before the month of `watermark` through the month after `run_date`."""
        return cls(
            month_start(watermark, -months_back),
            month_start(run_date, 2) - timedelta(days=1),
        )

    def __len__(self) -> int:
        first, last = self.first_day, self.last_day
        return max((last.year - first.year) * 12 + last.month - first.month + 1, 0)

    @property
    def labels(self) -> list[str]:
        """The months as partition values in 'YYYY_MM' format."""
        return [
            month_label(month_start(self.first_day, offset))
            for offset in range(len(self))
        ]

    def months(self, spark: SparkSession) -> DataFrame:
        """Return one row per month, with the day ids of its first day and of the next month's first day."""
        start = F.expr(f"add_months(DATE '{self.first_day}', int(id))")
        return spark.range(0, len(self), 1, 1).select(
            year_month(start).alias("year_month"),
            day_id(start).alias("from_day_id"),
            day_id(F.add_months(start, 1)).alias("to_day_id"),
        )
