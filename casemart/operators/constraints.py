"""Integrity constraints. Parquet enforces none, so loads check them and audits count violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.values import any_of, is_missing, named, quoted
from casemart.operators.joins import flag_matches, union_all
from casemart.operators.reshape import aggregate_per_column


def has_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return any_of(F.isnull(quoted(name)) for name in columns)


def is_too_long(max_lengths: Mapping[str, int]) -> Column:
    """Return a non-null predicate that is true when any column exceeds its maximum length."""
    return any_of(
        F.expr(f"(length({quoted(name)}) > {max_length}) IS TRUE")
        for name, max_length in max_lengths.items()
    )


def enforce_not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Add NOT NULL checks to the columns. A violation fails the job before its write commits."""

    def build_check(name: str) -> str:
        message = f"{table}.{name} must not be null"
        return f"coalesce({quoted(name)}, raise_error({message!r})) AS {quoted(name)}"

    return df.selectExpr(
        *(build_check(n) if n in columns else quoted(n) for n in df.columns)
    )


def enforce_widths(
    df: DataFrame, max_lengths: Mapping[str, int], table: str
) -> DataFrame:
    """Add checks that fail the job if a string exceeds its column's maximum length."""

    def build_check(name: str) -> str:
        error = f"raise_error('{table}.{name} must not exceed {max_lengths[name]} characters')"
        column = quoted(name)
        return (
            f"if(length({column}) > {max_lengths[name]}, {error}, {column}) AS {column}"
        )

    return df.selectExpr(
        *(build_check(n) if n in max_lengths else quoted(n) for n in df.columns)
    )


def count_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``rows_checked`` and null or NaN ``violations`` per column."""
    dtypes = dict(df.dtypes)
    return aggregate_per_column(
        df,
        columns,
        lambda name: {
            "rows_checked": F.count("*"),
            "violations": F.count_if(is_missing(name, dtypes[name])),
        },
    )


def count_too_long(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Count the values ``checked`` and maximum-length ``violations`` per string column."""
    return aggregate_per_column(
        df,
        max_lengths,
        lambda name: {
            "checked": F.count(named(name)),
            "violations": F.count_if(F.length(named(name)) > max_lengths[name]),
        },
    )


def count_keys(
    existing_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count ``stored_rows`` and ``new_rows`` per key, treating nulls as equal."""
    combined_df = union_all(
        df.select(*keys, F.lit(is_new).alias("is_new"))
        for df, is_new in ((existing_df, False), (new_df, True))
    )
    return combined_df.groupBy(*keys).agg(
        F.count_if(~F.col("is_new")).alias("stored_rows"),
        F.count_if("is_new").alias("new_rows"),
    )


def find_primary_key_violations(
    existing_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys that would be null or duplicated after appending the new rows."""
    is_duplicate = F.col("stored_rows") + F.col("new_rows") > 1
    return count_keys(existing_df, new_df, keys).filter(has_null(keys) | is_duplicate)


def find_unique_violations(
    existing_df: DataFrame,
    new_df: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
) -> DataFrame:
    """Return duplicate natural keys with their number of distinct surrogate keys."""
    return (
        count_keys(existing_df, new_df, [*natural_key, surrogate_key])
        .groupBy(*natural_key)
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("new_rows").alias("new_rows"),
            F.count(surrogate_key).alias("distinct_keys"),
        )
        .filter(F.col("stored_rows") + F.col("new_rows") > 1)
    )


def count_orphans(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of non-null foreign keys that are missing from the dimension.

    Only distinct keys are joined.
    """
    key_counts = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    is_orphan = ~F.col("known")
    return flag_matches(key_counts, dimension, [key], "known").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows_checked"),
        F.coalesce(F.sum(F.when(is_orphan, F.col("count"))), F.lit(0)).alias(
            "violations"
        ),
        F.count_if(is_orphan).alias("missing_keys"),
        F.min(F.when(is_orphan, F.col(key))).cast("string").alias("first_missing"),
    )
