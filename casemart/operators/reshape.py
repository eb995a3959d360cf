"""Unpivot a wide row of aggregates into one row per aggregated column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_per_column(
    df: DataFrame,
    columns: Iterable[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
    label: str = "column_name",
) -> DataFrame:
    """Apply the same aggregates to several columns in one scan; return a row per group and column.

    ``build_aggregates`` maps a column name to aggregate expressions keyed by alias. Without ``by``,
    every column gets a row even if the table is empty.
    """
    agg_structs = [
        F.struct(
            F.lit(column).alias(label),
            *(expr.alias(name) for name, expr in build_aggregates(column).items()),
        )
        for column in columns
    ]
    wide = df.groupBy(*by).agg(F.array(*agg_structs).alias("figures"))
    return wide.select(*by, F.inline("figures"))
