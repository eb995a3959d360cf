"""One-week forecasts per region. Each model is trained on pooled data from all regions.

Both models take a ``cutoff`` day number. Training and prediction use only totals up to that day;
later totals supply the actuals for evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.values import clamp
from casemart.models.features import (
    MAX_LOG_GROWTH,
    MOMENTUM_FEATURES,
    log_cases,
    weekly_momentum,
)
from casemart.models.linear import fit_least_squares, fit_probability
from casemart.reports.series import DAYS_PER_WEEK
from casemart.session import materialize

HORIZONS = range(1, DAYS_PER_WEEK + 1)


def forecast_cases(days: DataFrame, cutoff: int) -> DataFrame:
    """Forecast each region's cumulative cases for the seven days after the cutoff.

    The regression target is the log ratio of the future daily increase to the current one.
    """
    cases = _build_forecast_origins(days, cutoff).withColumn(
        "horizon", F.explode(F.lit(list(HORIZONS)))
    )
    horizon = F.col("horizon")
    last_known = F.col("confirmed")
    actual = F.get("later", horizon - 1)
    features = [(horizon == step).cast("double") for step in HORIZONS[1:]]
    features += [
        F.col(name) * scale for name in MOMENTUM_FEATURES for scale in (1, horizon)
    ]
    log_growth = log_cases((actual - last_known) / horizon) - F.col("log_pace")
    is_plausible = (actual >= last_known) & (F.abs(log_growth) < MAX_LOG_GROWTH)
    train_df = cases.filter((F.col("day") + horizon <= cutoff) & is_plausible)
    predicted_log_growth = fit_least_squares(train_df, features, log_growth)
    daily_increase = F.expm1(
        F.col("log_pace") + clamp(F.col("learned"), -MAX_LOG_GROWTH, MAX_LOG_GROWTH)
    )
    cutoff_df = cases.filter(F.col("day") == cutoff).withColumn(
        "learned", predicted_log_growth
    )
    return cutoff_df.select(
        "region_key",
        F.date_from_unix_date(F.col("day") + horizon).alias("target_date"),
        last_known.alias("last_known"),
        actual.alias("actual"),
        F.greatest(last_known + horizon * daily_increase, last_known, F.lit(0.0)).alias(
            "forecast"
        ),
    )


def predict_surges(days: DataFrame, cutoff: int) -> DataFrame:
    """Predict each region's probability of a week-over-week rise in new cases after the cutoff."""
    total = F.col("confirmed")
    surged = F.element_at("later", -1) - total > total - F.col("earlier")
    origins = (
        _build_forecast_origins(days, cutoff)
        .withColumn("surged", surged)
        .dropna(subset="surged")
    )
    train_df = origins.filter(F.col("day") + DAYS_PER_WEEK <= cutoff)
    probability = fit_probability(
        train_df, [F.col(name) for name in MOMENTUM_FEATURES], F.col("surged")
    )
    cutoff_df = origins.filter(F.col("day") == cutoff)
    return cutoff_df.select("region_key", "surged", probability.alias("probability"))


def _build_forecast_origins(days: DataFrame, cutoff: int) -> DataFrame:
    return materialize(weekly_momentum(days, cutoff).filter(F.col("day") <= cutoff))
