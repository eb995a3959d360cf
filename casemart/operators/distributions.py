"""Exact quantiles and distribution distances, without holding a column's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casemart.functions.values import clamp, ratio
from casemart.operators.joins import null_safe_join
from casemart.operators.ranking import (
    SLICE_COLUMN,
    with_running_total,
    assign_range_slices,
)
from casemart.session import materialize

# Histogram bins per unit on the log scale. The full double range needs fewer than 400,000 bins.
_BANDS_PER_UNIT = 256


def exact_quantiles(
    df: DataFrame,
    group_sizes: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute named quantiles of ``value`` per group, using linear interpolation.

    ``group_sizes`` holds each group's ``value_count``. For 1, 2, 3 and 10 the quartiles are 1.75,
    2.5 and 4.75. The ``neighbours`` column lists the values used for interpolation.
    """
    value_counts = df.groupBy(*keys, "value").count()
    ranked = null_safe_join(
        with_running_total(value_counts, keys, "value", "count", "through"),
        group_sizes,
        keys,
    )
    quantiles, neighbours = [], []
    for name, probability in probabilities.items():
        position = (F.col("value_count") - 1) * probability
        lower, upper = (
            F.min(F.when(F.col("through") > index, F.col("value")))
            for index in (F.floor(position), F.ceil(position))
        )
        weight = F.min(position - F.floor(position))
        interpolated = F.when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )
        quantiles.append(interpolated.alias(name))
        neighbours += [lower, upper]
    return ranked.groupBy(*keys).agg(
        *quantiles, F.array(neighbours).alias("neighbours")
    )


def compute_ks_distance(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov ``distance`` per group.

    A row's finite ``value`` belongs to the first sample if ``is_a``, else to the second. The result
    includes the sample sizes, ``size_a`` and ``size_b``. The distance is null if a sample is empty.

    The first scan builds a fine-grained histogram, which gives the CDF difference at the end of
    each bin and an upper bound on the difference within it. The second scan keeps individual values
    only for bins whose bound exceeds the largest difference seen.
    """
    bin_id = F.floor(F.signum("value") * F.log1p(F.abs("value")) * _BANDS_PER_UNIT)
    binned = samples.withColumn("band", bin_id)
    counts = F.count_if("is_a").alias("in_a"), F.count_if(~F.col("is_a")).alias("in_b")
    window = Window.partitionBy(*keys)
    cdf_diff = F.col("gap")
    bound = F.greatest(
        cdf_diff + _sample_fraction(F.col("in_b"), "b"),
        _sample_fraction(F.col("in_a"), "a") - cdf_diff,
    )
    is_candidate = (F.col("least") < F.col("value")) & (
        bound > F.max(F.abs(cdf_diff)).over(window)
    )
    bins = materialize(
        binned.groupBy(*keys, "band")
        .agg(*counts, F.min("value").alias("least"), F.max("value").alias("value"))
        .withColumns(
            {f"size_{sample}": F.sum(f"in_{sample}").over(window) for sample in "ab"}
        )
        .withColumn("gap", _cdf_diff(window.orderBy("band")))
        .withColumn("is_open", is_candidate.eqNullSafe(True))
    )
    candidate_bins = materialize(bins.filter("is_open").select(*keys, "band"))
    candidate_rows = null_safe_join(
        binned, candidate_bins, candidate_bins.columns, "left_semi"
    )
    value_counts = candidate_rows.groupBy(*keys, "value").agg(*counts)
    counts_df = value_counts.union(
        bins.filter("NOT is_open").select(value_counts.columns)
    )
    return _compute_max_cdf_diff(
        counts_df, bins.select(*keys, "size_a", "size_b").distinct(), keys
    )


def _compute_max_cdf_diff(
    counts_df: DataFrame, sample_sizes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the maximum absolute CDF difference per group.

    Each range slice's local extremes are offset by the cumulative difference of preceding slices.
    """
    start = Window.unboundedPreceding
    slice_window = (
        Window.partitionBy(SLICE_COLUMN, *keys).orderBy("value").rowsBetween(start, 0)
    )
    preceding_window = (
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(start, -1)
    )
    slice_stats = (
        null_safe_join(
            assign_range_slices(counts_df, [*keys, "value"]), sample_sizes, keys
        )
        .withColumn("gap", _cdf_diff(slice_window))
        .groupBy(SLICE_COLUMN, *sample_sizes.columns)
        .agg(
            F.min("gap").alias("least"),
            F.max("gap").alias("most"),
            F.sum("in_a").alias("in_a"),
            F.sum("in_b").alias("in_b"),
        )
        .withColumn("shift", F.coalesce(_cdf_diff(preceding_window), F.lit(0.0)))
    )
    max_diff = F.greatest(
        *(F.abs(F.col("shift") + F.col(name)) for name in ("least", "most"))
    )
    return slice_stats.groupBy(*sample_sizes.columns).agg(
        clamp(F.max(max_diff), 0.0, 1.0).alias("distance")
    )


def _sample_fraction(count: Column, sample: str) -> Column:
    return ratio(count, F.col(f"size_{sample}"))


def _cdf_diff(window: WindowSpec) -> Column:
    return _sample_fraction(F.sum("in_a").over(window), "a") - _sample_fraction(
        F.sum("in_b").over(window), "b"
    )
