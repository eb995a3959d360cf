"""Batch helpers. A batch is the set of rows with the same report date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.dates import date_literal
from casemart.schemas import BATCH_DATE


def stamp_batch(
    df: DataFrame, batch_date: date | Column, column: str = BATCH_DATE
) -> DataFrame:
    """Add or overwrite the batch date column."""
    date_expr = date_literal(batch_date) if isinstance(batch_date, date) else batch_date
    return df.withColumn(column, date_expr)


def get_top_distinct_values(df: DataFrame, column: str, limit: int) -> list:
    """Return a column's ``limit`` largest distinct non-null values, in descending order."""
    values = df.select(column).dropna().distinct().orderBy(F.desc(column))
    return [row[column] for row in values.take(limit)]


def get_latest_batch(df: DataFrame, column: str = BATCH_DATE) -> DataFrame:
    """Filter to the latest batch date, using a scalar subquery so Spark can prune partitions."""
    return df.filter(F.col(column) == df.agg(F.max(column)).scalar())


def count_rows_per_batch(df: DataFrame, column: str = BATCH_DATE) -> dict:
    """Return row counts by batch. Collects only one row per day, regardless of table size."""
    return dict(df.groupBy(column).count().collect())
