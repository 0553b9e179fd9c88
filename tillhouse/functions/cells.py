"""Strict parsers for a feed's string fields. Invalid values parse to null and never fail a job.

Spark's casts are too lenient (' 7', '1e3', '2024-1-5'), so each parser validates the exact format
first. Patterns end in \\z because Java's $ also matches before a trailing newline.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.conventions import DATE, INT, MONEY, TIMESTAMP, UNKNOWN_DATE

_ISO_DATE = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
_US_DATE = r"^(\d{2})/(\d{2})/(?!0000)(\d{4})\z"
_TIME = r"^(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_INTEGER = r"^-?\d{1,9}\z"
_NUMBER = r"^-?\d+(?:\.\d+)?\z"


def _null_unless_matches(cell: Column | str, pattern: str) -> Column:
    cell = F.col(cell) if isinstance(cell, str) else cell
    return F.when(cell.rlike(pattern), cell)


def as_date(cell: Column | str) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return _null_unless_matches(cell, _ISO_DATE).try_cast(DATE)


def as_us_date(cell: Column | str) -> Column:
    """Parse a valid calendar date in MM/DD/YYYY format."""
    return F.regexp_replace(
        _null_unless_matches(cell, _US_DATE), _US_DATE, "$3-$1-$2"
    ).try_cast(DATE)


def as_time(cell: Column | str) -> Column:
    """Validate an HH:MM:SS time and return it as a string."""
    return _null_unless_matches(cell, _TIME)


def as_integer(cell: Column | str) -> Column:
    """Parse an integer of one to nine digits with an optional minus sign."""
    return _null_unless_matches(cell, _INTEGER).cast(INT)


def as_number(cell: Column | str) -> Column:
    """Parse a plain decimal as decimal(8,2), rounding half away from zero. Return null on overflow."""
    return _null_unless_matches(cell, _NUMBER).try_cast(MONEY)


def as_quantity(cell: Column | str) -> Column:
    """Parse the quantity sold, defaulting to 1 if it is missing or invalid."""
    return F.coalesce(as_integer(cell), F.lit(1))


def coalesce_unknown_date(day: Column) -> Column:
    """Replace a null date with the 1900-01-01 sentinel."""
    return F.coalesce(day, F.lit(UNKNOWN_DATE))


def time_or_midnight(cell: Column | str) -> Column:
    """Return the value if it is a valid time, otherwise 00:00:00."""
    return F.coalesce(as_time(cell), F.lit("00:00:00"))


def event_time(day: Column | str, time: Column | str) -> Column:
    """Build the sale's timestamp_ntz. An invalid date yields null; an invalid time defaults to midnight."""
    return F.concat(
        _null_unless_matches(day, _ISO_DATE), F.lit(" "), time_or_midnight(time)
    ).try_cast(TIMESTAMP)


@dataclass(frozen=True)
class CellType:
    """A field parser and the type name shown for it in reports."""

    name: str
    read: Callable[[Column | str], Column]


DATE_CELL = CellType("date", as_date)
US_DATE_CELL = CellType("date", as_us_date)
TIME_CELL = CellType("time", as_time)
INTEGER_CELL = CellType("integer", as_integer)
NUMBER_CELL = CellType("number", as_number)
