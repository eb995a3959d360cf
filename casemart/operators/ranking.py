"""Sorting and ranking operators that stay parallel on skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.operators.joins import null_safe_join
from casemart.session import materialize

SLICE_COLUMN = "_slice"


def get_top_rows(
    df: DataFrame, column: str, count: int, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``count`` rows by ``column``, descending. Tiebreakers ascend, nulls last.

    Each task keeps only its own top rows, which avoids a global sort.
    """
    return df.orderBy(F.desc(column), *map(F.asc_nulls_last, tiebreakers)).limit(count)


def sort_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort by several columns, ascending, with nulls last."""
    return df.orderBy(*map(F.asc_nulls_last, columns))


def get_top_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the highest ``order_by`` values in each group, with nulls lowest.

    The remaining columns break ties deterministically. Using an aggregation reduces hot keys before
    the shuffle and also works on streams. ``count_as`` adds a column with the group's row count.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *tiebreakers)).alias("best"), *count_exprs
    )
    columns = [
        name if name in keys else F.col("best")[name].alias(name) for name in df.columns
    ]
    return grouped.select(*columns, *([count_as] if count_as else []))


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows by ``order_by`` and add the partition ID as ``SLICE_COLUMN``."""
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    weight_col: str,
    total_col: str,
) -> DataFrame:
    """Add the running total of ``weight_col`` within each group, including the current row.

    ``order_by`` must be unique within a group, so aggregate equal values first. A window per group
    would sort each group in one task. Instead, each range partition computes a local running total
    and is then offset by the totals of the preceding partitions.
    """
    slice_window = Window.partitionBy(SLICE_COLUMN, *keys).orderBy(order_by)
    local_total = F.sum(weight_col).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned = materialize(
        assign_range_slices(df, [*keys, order_by]).withColumn(total_col, local_total)
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(SLICE_COLUMN, *keys)
        .agg(F.sum(weight_col).alias(weight_col))
        .select(
            SLICE_COLUMN, *keys, F.sum(weight_col).over(offset_window).alias("_offset")
        )
        .dropna(subset="_offset")
    )
    running_total = F.col(total_col) + F.coalesce("_offset", F.lit(0))
    joined = null_safe_join(partitioned, offsets, [SLICE_COLUMN, *keys], "left")
    return joined.select(*df.columns, running_total.alias(total_col))


def rank_descending(
    df: DataFrame, keys: Sequence[str], column: str, rank_col: str
) -> DataFrame:
    """Add each row's descending rank within its group. Ties share a rank, as in SQL ``RANK``."""
    df = materialize(df)
    value_counts = df.groupBy(*keys, column).count()
    ranks = with_running_total(
        value_counts, keys, F.desc(column), "count", "through"
    ).select(*keys, column, (F.col("through") - F.col("count") + 1).alias(rank_col))
    return null_safe_join(df, ranks, [*keys, column])
