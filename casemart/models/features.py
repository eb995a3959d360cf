"""Feature engineering for regional time series. No feature uses future data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.values import clamp, median_of_sorted
from casemart.reports.series import (
    DAYS_PER_WEEK,
    change_from_previous_row,
    value_at_day_offset,
)

MOMENTUM_FEATURES = (
    "weekly_growth",
    "earlier_growth",
    "recent_growth",
    "backlog",
    "relative_pace",
)
CURVE_POINTS = 13

# Log growth beyond this limit indicates a reporting error rather than a real wave of cases.
MAX_LOG_GROWTH = 1.5


def log_cases(cases: Column) -> Column:
    """Return ``log1p`` of a case count, clamping negative counts to zero and preserving nulls."""
    return F.log1p(F.when(cases < 0, 0).otherwise(cases))


def weekly_momentum(daily_df: DataFrame, anchor_day: int) -> DataFrame:
    """Return features per region for each day that is a whole number of weeks from ``anchor_day``.

    Reporting has weekly seasonality, so only days on the same weekday are comparable. Each row has
    the day's total, the total a week ``earlier``, the next seven totals in ``later``, the log of the
    week's median daily increase as ``log_pace``, and the ``MOMENTUM_FEATURES``. Medians make the
    daily rates robust to reporting backlogs and duplicate batch loads.
    """
    days_left = F.pmod(anchor_day - F.col("day"), DAYS_PER_WEEK)

    def collect_by_weekday(column: str) -> Column:
        exprs = (
            f"max(if(days_left = {offset}, {column}, NULL))"
            for offset in reversed(range(DAYS_PER_WEEK))
        )
        return F.expr(f"array({', '.join(exprs)})")

    def compute_log_growth(current: str, previous: str) -> Column:
        delta = F.coalesce(F.col(current) - F.col(previous), F.lit(0.0))
        return clamp(delta, -MAX_LOG_GROWTH, MAX_LOG_GROWTH)

    period_rates = {"week": F.col("paces"), "end": F.slice("paces", -3, 3)}
    total = F.col("confirmed")
    log_rate = F.coalesce("week", F.lit(0.0))
    weekly_df = (
        daily_df.withColumns(
            {
                "pace": change_from_previous_row("confirmed")
                / change_from_previous_row("day"),
                "days_left": days_left,
            }
        )
        .groupBy("region_key", (F.col("day") + days_left).alias("day"))
        .agg(
            collect_by_weekday("confirmed").alias("totals"),
            collect_by_weekday("pace").alias("paces"),
        )
        .withColumns(
            {
                name: F.sort_array(F.array_compact(rates))
                for name, rates in period_rates.items()
            }
        )
        .withColumns(
            {name: log_cases(median_of_sorted(F.col(name))) for name in period_rates}
        )
        .withColumn("confirmed", F.element_at("totals", -1))
    )
    lag_lead_columns = {
        "earlier": value_at_day_offset("confirmed", -DAYS_PER_WEEK),
        "later": value_at_day_offset("totals", DAYS_PER_WEEK),
        "week_1": value_at_day_offset("week", -DAYS_PER_WEEK),
        "week_2": value_at_day_offset("week", -2 * DAYS_PER_WEEK),
        "end_1": value_at_day_offset("end", -DAYS_PER_WEEK),
    }
    return (
        weekly_df.withColumns(lag_lead_columns)
        .withColumn("mean_pace", log_cases((total - F.col("earlier")) / DAYS_PER_WEEK))
        .filter(total.isNotNull())
        .select(
            *("region_key", "day", "confirmed", "earlier", "later"),
            log_rate.alias("log_pace"),
            compute_log_growth("week", "week_1").alias("weekly_growth"),
            compute_log_growth("week_1", "week_2").alias("earlier_growth"),
            compute_log_growth("end", "end_1").alias("recent_growth"),
            compute_log_growth("mean_pace", "week").alias("backlog"),
            (log_rate - log_cases(total)).alias("relative_pace"),
        )
    )


def weekly_curves(daily_df: DataFrame, last_day: int) -> DataFrame:
    """Return each region's ``curve``: totals on ``last_day`` and at twelve weekly steps before it.

    Curves are normalized to a peak of 1. Regions missing a sampled day or with no cases are dropped.
    """
    sample_days = [last_day - DAYS_PER_WEEK * weeks for weeks in range(CURVE_POINTS)]
    totals = F.array(
        *(F.max(F.when(F.col("day") == day, F.col("confirmed"))) for day in sample_days)
    )
    peak = F.array_max("totals")
    return (
        daily_df.filter(F.col("day").isin(sample_days))
        .groupBy("region_key")
        .agg(totals.alias("totals"), F.count("*").alias("points"))
        .filter((F.col("points") == CURVE_POINTS) & (peak > 0))
        .select(
            "region_key",
            F.transform("totals", lambda total: total / peak).alias("curve"),
        )
    )
