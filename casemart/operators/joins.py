"""Joins for nullable or skewed keys, and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.values import quoted

# Maximum number of keys to broadcast, assuming about 100 bytes per key.
MAX_BROADCAST_KEYS = 500_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping one copy of the join keys.

    Spark broadcasts a side that it knows to be small. Otherwise adaptive query execution splits
    skewed partitions across tasks, but only if the join has its own shuffles. Null-safe keys
    guarantee those shuffles, even next to an aggregation on the same columns.
    """
    aliases = {key: f"_other_{index}" for index, key in enumerate(keys)}
    condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(keys_df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, an upper bound on the key count, is small enough."""
    return F.broadcast(keys_df) if max_rows <= MAX_BROADCAST_KEYS else keys_df


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether ``lookup_df`` has a row with the same keys."""
    lookup_keys = lookup_df.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return null_safe_join(df, lookup_keys, keys, "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row.

    A window would shuffle each group into one task; this aggregates in parallel and joins back.
    The input is read twice, so materialize it first if it is expensive to compute.
    """
    return null_safe_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
