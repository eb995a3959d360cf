"""Reports that aggregate daily regional time series by country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.values import clamp, ratio
from casemart.operators.ranking import rank_descending
from casemart.reports import series
from casemart.reports.star import sum_columns
from casemart.schemas import COUNTS, REGION_NAME_COLUMNS


def compute_weekly_trend(daily_totals: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute each country's end-of-week cases, new cases and week-over-week growth.

    Weeks start on Monday.
    """
    weekly_totals = (
        series.get_period_end_totals(daily_totals, "week")
        .withColumn("new_confirmed", series.change_from_previous_row("confirmed"))
        .join(regions, "region_key")
        .groupBy("country_region", "week_start")
        .agg(F.count("*").alias("regions"), *sum_columns("confirmed", "new_confirmed"))
        .withColumn("day", F.unix_date("week_start"))
    )
    previous_week_window = series.day_window("country_region").rangeBetween(
        -series.DAYS_PER_WEEK, -series.DAYS_PER_WEEK
    )
    previous_new_cases = F.first("new_confirmed").over(previous_week_window)
    growth = F.when(
        previous_new_cases > 0, ratio(F.col("new_confirmed"), previous_new_cases)
    )
    return weekly_totals.withColumn("growth", growth).drop("day")


def compute_month_end_rollup(daily_totals: DataFrame, regions: DataFrame) -> DataFrame:
    """Roll up each region's last totals of each month to province, country and world levels."""
    keys = ["month_start", *REGION_NAME_COLUMNS]
    level = (
        F.when(F.grouping("country_region") == 1, "world")
        .when(F.grouping("province_state") == 1, "country")
        .otherwise("province")
    )
    return (
        series.get_period_end_totals(daily_totals, "month")
        .join(regions, "region_key")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(level.alias("level"), F.count("*").alias("regions"), *sum_columns(*COUNTS))
        .select("month_start", "level", *REGION_NAME_COLUMNS, "regions", *COUNTS)
    )


def compute_latest_ranking(daily_totals: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each region's latest totals, peak active cases and rank within its country.

    Regions are ranked by confirmed cases. Tied peaks resolve to the earliest date.
    """
    peak = F.max(F.struct("active", (-F.col("day")).alias("earliness")))
    latest_totals = daily_totals.groupBy("region_key").agg(
        F.max("full_date").alias("last_date"),
        *(
            F.max_by(name, "day").alias(name)
            for name in ("confirmed", "deaths", "active")
        ),
        peak["active"].alias("peak_active"),
        F.date_from_unix_date(-peak["earliness"]).alias("peak_date"),
    )
    region_totals = regions.join(latest_totals, "region_key")
    return rank_descending(
        region_totals, ["country_region"], "confirmed", "country_rank"
    )


def compute_weekday_pattern(
    daily_totals: DataFrame, regions: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute mean new cases per country and weekday, relative to the country's overall mean."""
    weekdays = dates.groupBy("full_date").agg(F.min("day_of_week").alias("day_of_week"))
    weekday_totals = (
        _compute_daily_changes(daily_totals, regions)
        .join(weekdays, "full_date")
        .groupBy("country_region", "day_of_week")
        .agg(F.count("*").alias("observations"), *sum_columns("new_confirmed"))
    )
    country_window = Window.partitionBy("country_region")
    weekday_mean = F.col("new_confirmed") / F.col("observations")
    overall_mean = F.sum("new_confirmed").over(country_window) / F.sum(
        "observations"
    ).over(country_window)
    return weekday_totals.withColumn("weekday_index", ratio(weekday_mean, overall_mean))


def compute_death_lag_correlations(
    daily_totals: DataFrame, regions: DataFrame, max_lag: int = 21, min_pairs: int = 14
) -> DataFrame:
    """Compute the Pearson correlation of new cases with later new deaths, per country and lag."""
    country_changes = (
        _compute_daily_changes(daily_totals, regions)
        .groupBy("country_region", "day")
        .agg(*sum_columns("new_confirmed", "new_deaths"))
    )
    lead_row = F.struct(
        F.col("day").alias("later_day"), F.col("new_deaths").alias("later_deaths")
    )
    lead_rows = F.collect_list(lead_row).over(
        series.day_window("country_region").rangeBetween(0, max_lag)
    )
    cases, deaths = "new_confirmed", "later_deaths"
    has_variance = (F.min(cases) < F.max(cases)) & (F.min(deaths) < F.max(deaths))
    pearson = ratio(
        F.covar_pop(cases, deaths), F.stddev_pop(cases) * F.stddev_pop(deaths)
    )
    return (
        country_changes.withColumn("ahead", lead_rows)
        .select("country_region", "day", cases, F.inline("ahead"))
        .groupBy(
            "country_region", (F.col("later_day") - F.col("day")).alias("lag_days")
        )
        .agg(
            F.count("*").alias("pairs"),
            F.when(has_variance, clamp(pearson, -1.0, 1.0)).alias("correlation"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def _compute_daily_changes(daily_totals: DataFrame, regions: DataFrame) -> DataFrame:
    changes = {
        f"new_{name}": series.day_over_day_change(name)
        for name in ("confirmed", "deaths")
    }
    return (
        daily_totals.withColumns(changes)
        .dropna(subset="new_confirmed")
        .join(regions, "region_key")
    )
