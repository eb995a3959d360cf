"""Table profiling: shape, column types, summary statistics, value frequencies and samples."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from casemart.functions.values import finite_or_null, named, nan_as_null
from casemart.operators.cleanse import require_columns
from casemart.operators.distributions import exact_quantiles
from casemart.operators.joins import union_all
from casemart.operators.reshape import aggregate_per_column
from casemart.session import create_local_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Theta sketches keep the 2^14 smallest hashes. Distinct counts are exact up to that cardinality and
# have a standard error of 0.8 percent above it, regardless of row order and duplicates.
SKETCH_BITS = 14

# KLL sketches (Karnin, Lang and Liberty, 2016) of this size have about 0.03 percent rank error.
QUANTILE_SKETCH_SIZE = 4000

# Bracket half-widths around each quartile, in normalized rank. If all miss, every value is ranked.
BRACKET_MARGINS = (0.005, 0.1)


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row, column and cell counts."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        (F.count("*") * len(df.columns)).alias("cell_count"),
    )


def profile_column_types(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type, row count and non-null count (excluding NaN)."""
    dtypes = dict(df.dtypes)
    return aggregate_per_column(
        df,
        df.columns,
        lambda name: {
            "column_position": F.lit(df.columns.index(name) + 1),
            "data_type": F.lit(dtypes[name]),
            "row_count": F.count("*"),
            "non_null": F.count(nan_as_null(name, dtypes[name])),
        },
    )


def compute_column_profile(df: DataFrame) -> DataFrame:
    """Like :func:`profile_column_types`, plus exact distinct counts excluding and including null.

    Columns of the same type are unpivoted and counted together. Each column is read once, and each
    shuffled row holds one value instead of a field for every column.
    """
    structs_by_type = defaultdict(list)
    for position, (name, sql_type) in enumerate(df.dtypes, start=1):
        value = nan_as_null(name, sql_type).alias("value")
        structs_by_type[sql_type].append(
            F.struct(F.lit(position).alias("column_position"), value)
        )
    frequencies = union_all(
        df.select(F.inline(F.array(*structs)))
        .groupBy("column_position", "value")
        .count()
        .select("column_position", F.col("value").isNotNull().alias("filled"), "count")
        for structs in structs_by_type.values()
    )
    counts = frequencies.groupBy("column_position").agg(
        F.sum("count").alias("row_count"),
        (F.sum("count") * len(df.columns)).alias("cell_count"),
        F.sum(F.when(F.col("filled"), F.col("count"))).alias("non_null"),
        F.count_if("filled").alias("distinct_values"),
        F.count("*").alias("distinct_with_null"),
    )
    column_metadata = create_local_df(
        df.sparkSession,
        [
            (name, position, dtype)
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        ],
        "column_name string, column_position int, data_type string",
    )
    profile = column_metadata.join(counts, "column_position", "left").fillna(0)
    return profile.select(*column_metadata.columns, *counts.columns[1:])


def describe(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of each numeric column.

    Non-finite values are ignored. The first scan also brackets each quartile using a sketch. The
    second ranks the values inside the brackets and only counts the rest. If those counts place a
    quartile outside the brackets, its column is rescanned with wider ones.
    """
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if not numeric_columns:
        raise ValueError("the table has no numeric column")
    numeric_df = df.select(
        [finite_or_null(name).alias(name) for name in numeric_columns]
    )
    levels = [
        min(max(level + sign * margin, 0.0), 1.0)
        for margin in BRACKET_MARGINS
        for level in QUARTILES.values()
        for sign in (-1, 1)
    ]

    def build_aggregates(name: str) -> dict[str, Column]:
        value = named(name)
        return {
            "mean": F.avg(value),
            "std": F.stddev_samp(value),
            **_sketched(value, levels),
        }

    stats_rows = aggregate_per_column(
        numeric_df, numeric_columns, build_aggregates
    ).collect()
    finite_counts = {
        row.column_name: row.value_count for row in stats_rows if row.value_count
    }
    quartiles, step = {}, 2 * len(QUARTILES)
    for start in range(0, len(levels) + 1, step):
        brackets = {
            row.column_name: row.quantiles[start : start + step]
            or [row.min_value, row.max_value]
            for row in stats_rows
            if row.value_count and row.column_name not in quartiles
        }
        if brackets:
            quartiles |= _compute_bracketed_quartiles(
                numeric_df, finite_counts, brackets
            )
    null_quartiles = [None] * len(QUARTILES)
    summary_rows = [
        (r.column_name, r.value_count, r.mean, r.std, r.min_value)
        + (*quartiles.get(r.column_name, null_quartiles), r.max_value)
        for r in stats_rows
    ]
    fields = (
        f"{name} double"
        for name in ("mean", "std", "min_value", *QUARTILES, "max_value")
    )
    ddl = ", ".join(["column_name string", "value_count bigint", *fields])
    return create_local_df(df.sparkSession, summary_rows, ddl)


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], label: str = "column_name"
) -> DataFrame:
    """Summarize finite values per group and column: exact count and range, estimated quartiles."""
    numeric_df = df.select(*by, *(finite_or_null(name).alias(name) for name in columns))
    levels = list(QUARTILES.values())
    stats = aggregate_per_column(
        numeric_df, columns, lambda name: _sketched(named(name), levels), by, label
    )
    quartiles = [
        F.get("quantiles", index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    return stats.select(*by, label, "value_count", "min_value", *quartiles, "max_value")


def approx_distinct(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the non-null and approximate distinct counts per group and non-grouping column."""
    values = {
        name: nan_as_null(name, dtype) for name, dtype in df.dtypes if name not in by
    }
    hashes = {
        name: F.when(value.isNotNull(), F.xxhash64(value))
        for name, value in values.items()
    }

    def build_aggregates(name: str) -> dict[str, Column]:
        estimate = F.theta_sketch_estimate(F.theta_sketch_agg(named(name), SKETCH_BITS))
        return {"non_null": F.count(named(name)), "distinct_estimate": estimate}

    return aggregate_per_column(df.withColumns(hashes), values, build_aggregates, by)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` of each value except null and NaN, most frequent first."""
    require_columns(df, [column])
    values = df.select(nan_as_null(column, dict(df.dtypes)[column]).alias(column))
    grouped = values.filter(named(column).isNotNull()).groupBy(named(column))
    return grouped.agg(F.count("*").alias("row_count")).orderBy(
        F.desc("row_count"), named(column)
    )


def value_ranges(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` and each column's minimum and maximum per group."""
    min_max_exprs = [
        agg_func(named(name)).alias(f"{prefix}_{name}")
        for name in columns
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    return df.groupBy(*by).agg(F.count("*").alias("row_count"), *min_max_exprs)


def preview(df: DataFrame, first: Sequence[str] = (), count: int = 10) -> DataFrame:
    """Return the first ``count`` rows, sorted by ``first`` then the rest for determinism."""
    sort_columns = dict.fromkeys([*first, *df.columns])
    return df.orderBy(*(named(name).asc_nulls_last() for name in sort_columns)).limit(
        count
    )


def sample(stored: DataFrame, count: int = 10, seed: int = 0) -> DataFrame:
    """Sample exactly ``count`` rows (all if fewer) of a Parquet table, without replacement.

    Sampling is uniform. Each row is hashed with the seed and its file position, so duplicates are
    sampled independently and the task count has no effect. One scan keeps the smallest hashes.
    """
    row_id = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    # Hash the values too, since files in different partition directories may share a name.
    return stored.orderBy(
        F.xxhash64(F.lit(seed), *row_id, *map(named, stored.columns))
    ).limit(count)


def _sketched(value: Column, levels: Sequence[float]) -> dict[str, Column]:
    """Build aggregates for a double column: exact count, min and max, approximate ``quantiles``."""
    sketch = F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_double(sketch, F.lit(levels))
    return {
        "value_count": F.count(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "quantiles": F.when(F.count(value) > 0, quantiles),
    }


def _compute_bracketed_quartiles(
    df: DataFrame,
    finite_counts: Mapping[str, int],
    brackets: Mapping[str, Sequence[float]],
) -> dict[str, list[float]]:
    """Return exact quartiles for the columns whose brackets (low, high, low, ...) contain them."""
    ranges = {
        name: list(zip(bounds[::2], bounds[1::2])) for name, bounds in brackets.items()
    }
    binned = df.select(
        [_collapse_outside_brackets(named(n), ranges[n]).alias(n) for n in ranges]
    )
    values = binned.unpivot([], None, "column_name", "value").dropna()
    ddl = "column_name string, value_count bigint"
    counts = create_local_df(df.sparkSession, finite_counts.items(), ddl)
    quantile_rows = exact_quantiles(
        values, counts, ["column_name"], QUARTILES
    ).collect()
    return {
        name: quartiles
        for name, *quartiles, neighbours in quantile_rows
        if all(
            any(low <= value <= high for low, high in ranges[name])
            for value in neighbours
        )
    }


def _collapse_outside_brackets(
    value: Column, brackets: Sequence[tuple[float, float]]
) -> Column:
    """Replace the values in each gap outside the brackets with one placeholder from that gap."""
    binned = F.when(value.isNull(), None)
    for low, high in brackets:
        binned = binned.when(value < low, math.nextafter(low, -math.inf)).when(
            value <= high, value
        )
    return binned.otherwise(math.nextafter(brackets[-1][1], math.inf))
