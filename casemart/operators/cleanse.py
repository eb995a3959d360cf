"""Generic cleaning rules. Each takes the columns it applies to and raises on unknown ones."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.text import (
    MISSING_NAME,
    PLACEHOLDERS,
    replace_placeholders,
    title_case,
)
from casemart.functions.values import FLOATING_TYPES, named, quoted

MISSING = "missing"
NEGATIVE = "negative"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``KeyError`` for missing columns, which some Spark operations silently ignore."""
    unknown = sorted(set(columns) - set(df.columns))
    if unknown:
        raise KeyError(f"unknown columns {unknown}; the table has {df.columns}")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case the column names."""
    _require_any_column(df)
    names = [name.strip().lower() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"columns {duplicates} would occur more than once")
    return df.toDF(*names)


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast columns to the schema by name. Missing columns become null; extra columns raise."""
    input_cols = set(df.columns)
    extra_cols = sorted(input_cols - set(schema))
    if extra_cols:
        raise KeyError(f"unknown columns {extra_cols}; the table has {list(schema)}")
    return df.selectExpr(
        *(
            f"CAST({quoted(name) if name in input_cols else 'NULL'} AS {sql_type}) AS {quoted(name)}"
            for name, sql_type in schema.items()
        )
    )


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns."""
    _require_any_column(df)
    require_columns(df, columns)
    return df.drop(*columns)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of the columns."""
    return df.filter(_all_not_null(df, columns))


def drop_negatives(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a negative, null or NaN value in any of the columns."""
    return df.filter(_all_non_negative(df, columns))


def title_case_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip and title-case string columns."""
    require_columns(df, columns)
    return df.withColumns({name: title_case(named(name)) for name in columns})


def standardize_placeholders(
    df: DataFrame,
    columns: Sequence[str],
    placeholders: Sequence[str] = PLACEHOLDERS,
    marker: str = MISSING_NAME,
) -> DataFrame:
    """Replace missing-name placeholders with a single marker."""
    require_columns(df, columns)
    return df.withColumns(
        {
            name: replace_placeholders(named(name), placeholders, marker)
            for name in columns
        }
    )


@dataclass(frozen=True)
class CleaningRules:
    """Target columns for the five cleaning rules, which are applied in field order.

    Title-casing runs before placeholder replacement, so ``unknown`` matches a placeholder while
    ``null`` becomes the ordinary name ``Null``.
    """

    removed: Sequence[str] = ()
    required: Sequence[str] = ()
    not_negative: Sequence[str] = ()
    title_cased: Sequence[str] = ()
    with_placeholders: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply all rules and return the cleaned DataFrame."""
        return (
            df.transform(drop_columns, self.removed)
            .transform(drop_missing, self.required)
            .transform(drop_negatives, self.not_negative)
            .transform(title_case_columns, self.title_cased)
            .transform(standardize_placeholders, self.with_placeholders)
        )

    def keeps(self, df: DataFrame) -> Column:
        """Return a predicate that is true for the rows :meth:`apply` retains."""
        return _all_not_null(df, self.required) & _all_non_negative(
            df, self.not_negative
        )

    def first_failure(self, df: DataFrame) -> Column:
        """Return the first failed check as a (``rule``, ``failed_column``) struct; null if valid."""
        checks = [(MISSING, name, _all_not_null(df, [name])) for name in self.required]
        checks += [
            (NEGATIVE, name, _all_non_negative(df, [name]))
            for name in self.not_negative
        ]
        failures = [
            F.when(~passed, F.struct(F.lit(rule), F.lit(name)))
            for rule, name, passed in checks
        ]
        return F.coalesce(*failures, F.lit(None)).cast(
            "struct<rule:string,failed_column:string>"
        )


def _require_any_column(df: DataFrame) -> None:
    if not df.columns:
        raise ValueError("the table has no columns")


def _all_not_null(df: DataFrame, columns: Sequence[str]) -> Column:
    return _all_pass(df, columns, "IS NOT NULL")


def _all_non_negative(df: DataFrame, columns: Sequence[str]) -> Column:
    return _all_pass(df, columns, "IS NOT NULL", ">= 0")


def _all_pass(df: DataFrame, columns: Sequence[str], *checks: str) -> Column:
    """Return a predicate that is true when all columns pass the SQL checks and none is NaN.

    NaN needs its own check because Spark treats it as greater than any number.
    """
    require_columns(df, columns)
    float_cols = [
        name for name, dtype in df.dtypes if name in columns and dtype in FLOATING_TYPES
    ]
    conditions = [f"{quoted(name)} {check}" for name in columns for check in checks]
    conditions += [f"NOT isnan({quoted(name)})" for name in float_cols]
    return F.expr(" AND ".join(conditions) or "true")
