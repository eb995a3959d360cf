"""Expressions for dates in file names, date keys and calendar attributes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_DATE_PATTERN = "MM-dd-yyyy"
FILE_SUFFIX = ".csv"

# Date formats seen from upstream sources, in the order they are tried.
LOOSE_DATE_PATTERNS = ("M-d-yyyy", "d-M-yyyy", "yyyy-M-d", "yyyyMMdd", "M-d-yy")

FRIDAY, SATURDAY, SUNDAY = 5, 6, 7

_DATE_TOKEN_REGEXES = {
    "yyyy": "[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMMM": "[A-Za-z]+",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def matches_date_format(text: Column, pattern: str, suffix: str = "") -> Column:
    """Check whether the text fully matches the pattern and suffix, without validating the date."""
    tokens = re.findall("y+|M+|d+|.", pattern)
    regex = "".join(
        _DATE_TOKEN_REGEXES.get(token, re.escape(token)) for token in tokens
    )
    return text.rlike(rf"\A{regex}{re.escape(suffix)}\z")


def parse_date(text: Column, pattern: str) -> Column:
    """Parse the entire string as a date in the years 1 to 9999, returning null if invalid."""
    parsed = F.try_to_date(text, pattern)
    return F.when(
        matches_date_format(text, pattern), F.when(F.year(parsed) >= 1, parsed)
    )


def parse_first_matching_format(
    text: Column, patterns: Sequence[str] = LOOSE_DATE_PATTERNS
) -> Column:
    """Return a struct of ``form_number`` and ``parsed_date`` for the first pattern that parses."""
    candidates = []
    for format_number, pattern in enumerate(patterns, start=1):
        parsed = parse_date(text, pattern)
        candidate = F.struct(
            F.lit(format_number).alias("form_number"), parsed.alias("parsed_date")
        )
        candidates.append(F.when(parsed.isNotNull(), candidate))
    return F.coalesce(*candidates)


def file_date(file_name: Column, pattern: str = FILE_DATE_PATTERN) -> Column:
    """Extract the batch date from a file name; null unless the name is exactly ``<date>.csv``."""
    stem = F.left(file_name, F.length(file_name) - len(FILE_SUFFIX))
    return F.when(file_name.endswith(FILE_SUFFIX), parse_date(stem, pattern))


def expected_file_name(day: Column, pattern: str = FILE_DATE_PATTERN) -> Column:
    """Return the expected file name for a date."""
    return F.concat(F.date_format(day, pattern), F.lit(FILE_SUFFIX))


def date_literal(day: date | None) -> Column:
    """Build a date literal from an ISO string to avoid time zone and legacy calendar shifts."""
    return F.lit(day and day.isoformat()).cast("date")


def date_key(day: Column) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return F.year(day).cast("bigint") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def date_key_of(day: date) -> int:
    """Compute the :func:`date_key` of a Python date."""
    return day.year * 10_000 + day.month * 100 + day.day


def calendar_columns(
    day: Column,
    iso_year: bool = False,
    weekend_days: Sequence[int] = (SATURDAY, SUNDAY),
) -> list[Column]:
    """Return the date dimension columns for a date.

    Weekdays run from Monday (1) to Sunday (7) and weeks are ISO weeks. ``year`` is the calendar
    year, or the ISO week-numbering year if ``iso_year`` is set.
    """
    day_of_week = F.weekday(day) + 1
    year = F.extract(F.lit("YEAROFWEEK"), day) if iso_year else F.year(day)
    return [
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        day_of_week.alias("day_of_week"),
        F.dayofmonth(day).alias("day_of_month"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.weekofyear(day).alias("week_of_year"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).alias("quarter"),
        year.alias("year"),
        day_of_week.isin(*weekend_days).alias("is_weekend"),
    ]
