"""Compute an anomaly score per region and day across all six measures.

A day's features are the deviations of each measure's growth from the region's own recent growth.
A baseline distribution of deviations, including correlations, is fitted across all regions, and
the score is the Mahalanobis distance from it. This detects both a spike in a single measure and an
unusual combination of changes across measures.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.values import finite_or_null, median_of_sorted
from casemart.reports.series import (
    DAYS_PER_WEEK,
    day_window,
    change_from_previous_row,
    get_dated_facts,
)
from casemart.reports.star import sum_columns
from casemart.schemas import COUNTS, MEASURES, RATES
from casemart.session import materialize

# The 99.9th percentile of the Mahalanobis distance for a six-dimensional normal distribution.
_NORMAL_REACH = 4.74

# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349

_MIN_VARIANCE = 1e-8

# Real deviations are much heavier-tailed than a Gaussian, so this is far above _NORMAL_REACH.
THRESHOLD = 50.0


@dataclass(frozen=True)
class BaselineModel:
    """The centre and covariance of the deviations on inlier days."""

    centre: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, deviations: DataFrame, max_refits: int = 2) -> BaselineModel:
        """Initialize from medians and interquartile ranges, then iteratively refit on inliers."""
        quartiles = [
            F.percentile_approx(name, [0.25, 0.5, 0.75], 1000) for name in MEASURES
        ]
        q1, median, q3 = np.array(
            [q or [0.0] * 3 for q in deviations.agg(*quartiles).first()]
        ).T
        model = cls(median, np.diag(((q3 - q1) / _NORMAL_IQR) ** 2))
        mean_expr = F.array(*map(F.avg, MEASURES))
        moments_expr = F.array(
            *(F.avg(F.col(a) * F.col(b)) for a in MEASURES for b in MEASURES)
        )
        for _ in range(max_refits):
            inliers = deviations.filter(model.distance() <= _NORMAL_REACH)
            n_inliers, mean, moments = inliers.agg(
                F.count("*"), mean_expr, moments_expr
            ).first()
            if n_inliers <= len(MEASURES):
                break
            model = cls(
                np.array(mean),
                np.reshape(moments, (len(mean), -1)) - np.outer(mean, mean),
            )
        return model

    def distance(self) -> Column:
        """Return the Mahalanobis distance of each row's deviations from the baseline."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.covariance)
        whitening = (eigenvectors / np.sqrt(np.maximum(eigenvalues, _MIN_VARIANCE))).T
        offsets = self._offsets()
        whitened = [
            sum(offset * float(w) for offset, w in zip(offsets, row))
            for row in whitening
        ]
        return F.sqrt(sum(component**2 for component in whitened))

    def main_measure(self) -> Column:
        """Return the name of the measure with the largest absolute z-score."""
        stddevs = np.sqrt(np.maximum(np.diag(self.covariance), _MIN_VARIANCE))
        z_scores = [
            F.struct(
                (F.abs(offset) / float(stddev)).alias("size"), F.lit(name).alias("name")
            )
            for name, offset, stddev in zip(MEASURES, self._offsets(), stddevs)
        ]
        return F.greatest(*z_scores)["name"]

    def _offsets(self) -> list[Column]:
        return [
            F.col(name) - float(centre) for name, centre in zip(MEASURES, self.centre)
        ]


def daily_deviations(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return each measure's daily growth minus its median over the prior week, per region and day.

    Growth is noisier in small regions, so deviations are scaled by the square root of the region's
    previous case count. ``has_history`` is false when there is no earlier growth to compare with.
    """
    daily_measures = (
        get_dated_facts(facts, dates)
        .groupBy("region_key", "full_date")
        .agg(
            *sum_columns(*COUNTS),
            *(F.avg(finite_or_null(name)).alias(name) for name in RATES),
        )
        .withColumn("day", F.unix_date("full_date"))
    )
    scale = F.sqrt(F.greatest(F.lag("confirmed").over(day_window()), F.lit(1)))
    growth = daily_measures.withColumns(
        {"scale": scale, **{name: F.asinh(finite_or_null(name)) for name in MEASURES}}
    ).withColumns(
        {
            name: change_from_previous_row(name) / change_from_previous_row("day")
            for name in MEASURES
        }
    )
    prior_week = day_window().rangeBetween(-DAYS_PER_WEEK, -1)
    with_history = growth.withColumns(
        {
            f"usual_{name}": F.sort_array(F.collect_list(name).over(prior_week))
            for name in MEASURES
        }
    )
    deviations = [
        (
            (F.col(name) - median_of_sorted(F.col(f"usual_{name}"))) * F.col("scale")
        ).alias(name)
        for name in MEASURES
    ]
    has_history = (F.size("usual_confirmed") > 0).alias("has_history")
    return with_history.select(
        "region_key", "full_date", has_history, *deviations
    ).fillna(0.0)


def score_days(
    facts: DataFrame, dates: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``score``, the ``main_measure`` driving it and ``is_anomaly`` per region and day."""
    deviations = materialize(daily_deviations(facts, dates))
    model = BaselineModel.fit(deviations.filter("has_history"))
    has_history = F.col("has_history")
    scored = deviations.select(
        "region_key",
        "full_date",
        F.when(has_history, model.distance()).otherwise(0.0).alias("score"),
        F.when(has_history, model.main_measure()).alias("main_measure"),
    )
    return scored.withColumn("is_anomaly", F.col("score") > threshold)
