"""Date parsing and arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when


def has_date_prefix(column: str) -> Column:
    """Check whether a string has a prefix shaped like yyyy-MM-dd.

    A cast validates the digits and calendar date, but accepts signs, padding and short fields.
    These comparisons reject those at half the cost of a regular expression.
    """
    return expr(
        f"{column} >= '0001' AND substr({column}, 5, 1) = '-' AND substr({column}, 8, 1) = '-' "
        f"AND substr({column}, 10, 1) >= '0' AND substr({column}, 10, 1) <= '9'"
    )


def cast_date_prefix(column: str) -> Column:
    """Cast a prefix that passed ``has_date_prefix`` to a date, or null if it is invalid."""
    return expr(f"try_cast(substr({column}, 1, 10) AS date)")


def parse_date_prefix(column: str) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, or null if they are invalid."""
    return when(has_date_prefix(column), cast_date_prefix(column))


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def week_start(column: str) -> Column:
    """Return the Monday on or before a date or local timestamp."""
    return expr(f"date_sub(date({column}), weekday(date({column})))")


def add_days(day: date, days: int) -> date:
    """Add days to a date, clamping the result to the supported date range."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def weekly_dates(day: date, start_week: int, end_week: int) -> list[date]:
    """Return dates for an inclusive range of week offsets from ``day``; negative means earlier."""
    return [add_days(day, 7 * week) for week in range(start_week, end_week + 1)]


def format_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return timestamp.strftime("%Y-%m-%d %H:%M:%S")
