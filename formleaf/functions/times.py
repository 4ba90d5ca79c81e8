"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_period(timestamp: Column, unit: str) -> Column:
    """Return the start date of a timestamp's UTC ``day``, ``week`` (from Monday) or ``month``."""
    if unit not in ("day", "week", "month"):
        raise ValueError(f"Unknown period {unit!r}; use day, week or month.")
    return utc_date(timestamp) if unit == "day" else F.trunc(utc_date(timestamp), unit)


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age on ``as_of``, or null before birth. 29 Feb maps to 1 Mar in non-leap years."""

    def to_month_day(date: Column) -> Column:
        return F.month(date) * 100 + F.dayofmonth(date)

    before_birthday = to_month_day(as_of) < to_month_day(birth_date)
    return F.when(
        birth_date <= as_of,
        F.year(as_of) - F.year(birth_date) - before_birthday.cast("int"),
    )
