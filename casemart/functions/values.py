"""Helper expressions for missing values, ratios and combining conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

FLOATING_TYPES = ("float", "double")


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, so it can safely contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_missing(name: str, sql_type: str) -> Column:
    """Check whether a column is null or, for floating-point types, NaN."""
    nan_clause = f" OR isnan({quoted(name)})" if sql_type in FLOATING_TYPES else ""
    return F.expr(f"{quoted(name)} IS NULL{nan_clause}")


def nan_as_null(name: str, sql_type: str) -> Column:
    """Replace NaN with null and normalise -0.0 to 0.0."""
    return (
        F.expr(f"nanvl({quoted(name)} + 0, NULL)")
        if sql_type in FLOATING_TYPES
        else named(name)
    )


def is_finite(name: str) -> Column:
    """Check whether a column is neither infinite nor NaN, which Spark orders above infinity."""
    return F.expr(f"abs(double({quoted(name)})) < double('inf')")


def finite_or_null(name: str) -> Column:
    """Cast a numeric column to double, replacing non-finite values with null."""
    return F.when(is_finite(name), F.expr(f"double({quoted(name)})"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null where the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    low, high = (
        F.get(values, F.shiftright(end, 1)).cast("double") for end in (size - 1, size)
    )
    return (low + high) / 2


def rounded_rate(rate: Column, factor: float = 1, places: int = 2) -> Column:
    """Scale and round a rate for reporting, with ties rounded away from zero."""
    return F.round(rate * factor, places)
