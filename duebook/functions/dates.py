"""Date string parsing and calendar month predicates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from duebook.settings import month_start

# Validate the format before casting, because each failed cast incurs the cost of an exception.
DAY_FIRST_PATTERN = r"^(0?[1-9]|[12][0-9]|3[01])\.(0?[1-9]|1[0-2])\.(?!0000)[0-9]{4}\z"
MONTH_FIRST_PATTERN = r"(?s)^(0[1-9]|1[0-2]).(0[1-9]|[12][0-9]|3[01]).(?!0000)[0-9]{4}"


def parse_day_first(column: str) -> Column:
    """Parse a string that is exactly `day.month.year` with a four-digit year; return null otherwise."""
    day = f"substring_index({column}, '.', 1)"
    year = f"right({column}, 4)"
    month = f"substring_index(substring_index({column}, '.', 2), '.', -1)"
    return _parse_date_if_matches(column, DAY_FIRST_PATTERN, year, month, day)


def parse_month_first(column: str) -> Column:
    """Parse a string by position as `mm?dd?yyyy`, ignoring the separators and any trailing text."""
    return _parse_date_if_matches(
        column,
        MONTH_FIRST_PATTERN,
        f"substr({column}, 7, 4)",
        f"substr({column}, 1, 2)",
        f"substr({column}, 4, 2)",
    )


def month_parts_differ(left: str, right: str) -> Column:
    """Check whether two date strings differ at the month position of `dd.mm.yyyy`; false if either is null."""
    return expr(f"coalesce(substr({left}, 4, 2) <> substr({right}, 4, 2), false)")


def in_month(column: str, day: date) -> Column:
    """Check whether a date or timestamp falls in the month of `day`."""
    return in_month_range(column, day, day)


def in_month_range(column: str, start: date, end: date) -> Column:
    """Match the months of `start` through `end`, using a range filter to allow Parquet predicate pushdown."""
    return expr(
        f"{column} >= DATE'{month_start(start)}' AND {column} < DATE'{month_start(end, 1)}'"
    )


def _parse_date_if_matches(
    column: str, pattern: str, year: str, month: str, day: str
) -> Column:
    iso_date = f"concat({year}, '-', {month}, '-', {day})"
    return expr(
        f"CASE WHEN {column} RLIKE r'{pattern}' THEN try_cast({iso_date} AS date) END"
    )
