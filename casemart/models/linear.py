"""Linear models that are fitted by MLlib and applied as plain column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Light regularization keeps the fit solvable when features are constant or collinear.
_REG_PARAM = 1e-4

# Round weights to this precision, since their last digits depend on the task summation order.
_WEIGHT_DIGITS = 6


def fit_least_squares(
    examples: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit a linear regression and return its prediction expression.

    Returns a constant if the training set is empty or the target does not vary.
    """
    train_df = _build_training_set(examples, features, target)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(train_df)
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_probability(
    examples: DataFrame, features: Sequence[Column], outcome: Column
) -> Column:
    """Fit a logistic regression and return its probability expression.

    Falls back to the Laplace-smoothed positive rate unless both classes are present.
    """
    train_df = _build_training_set(examples, features, outcome)
    positives, total = train_df.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    model = LogisticRegression(regParam=_REG_PARAM, maxIter=30, tol=1e-4).fit(train_df)
    return 1 / (
        1 + F.exp(-_weighted_sum(features, model.coefficients, model.intercept))
    )


def _build_training_set(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return examples.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    def round_weight(weight: float) -> float:
        return round(float(weight), _WEIGHT_DIGITS) if math.isfinite(weight) else 0.0

    terms = (
        feature * round_weight(weight) for feature, weight in zip(features, weights)
    )
    return sum(terms, F.lit(round_weight(intercept)))
