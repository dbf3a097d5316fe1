"""Date filters and conversions between dates and ``yyyymmdd`` date keys."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

Day = datetime.date | str

# Default reporting periods for the standard reports.
DEFAULT_YEAR = 2010
DEFAULT_FIRST_DAY = "2009-01-01"
DEFAULT_LAST_DAY = "2010-12-31"
DEFAULT_FIRST_KEY = 20090101
DEFAULT_LAST_KEY = 20101231


def parse_day(day: Day) -> datetime.date:
    """Parse an ISO string or pass a date through. Invalid strings fail before a job starts."""
    return datetime.date.fromisoformat(day) if isinstance(day, str) else day


def date_literal(day: Day) -> Column:
    """Build a date literal from a date or ISO string."""
    return F.lit(parse_day(day).isoformat()).cast("date")


def in_year(year: int) -> Column:
    """Match calendar rows whose ``year`` column equals the given year."""
    return F.col("year") == year


def in_date_range(first_day: Day, last_day: Day) -> Column:
    """Match calendar rows within an inclusive date range. Reversed bounds match nothing."""
    return F.col("date").between(date_literal(first_day), date_literal(last_day))


def date_key_between(first_key: int | None, last_key: int | None) -> Column:
    """Match date keys in an inclusive range (None is unbounded). Any bound excludes null keys."""
    condition = F.lit(True)
    if first_key is not None:
        condition &= F.col("date_key") >= first_key
    if last_key is not None:
        condition &= F.col("date_key") <= last_key
    return condition


def date_to_key(date: Column | str) -> Column:
    """Convert a date to its ``yyyymmdd`` key."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast(
        "long"
    )


def key_to_date(key: Column) -> Column:
    """Convert an eight-digit ``yyyymmdd`` key to a date, or null if the key is invalid."""
    digits = key.cast("string")
    iso_date = F.concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return F.when(key.between(10000101, 99991231), iso_date.try_cast("date"))


def month_number(date: Column | str) -> Column:
    """Return an absolute month index, so subtracting two gives the difference in months."""
    return F.year(date) * 12 + F.month(date) - 1
