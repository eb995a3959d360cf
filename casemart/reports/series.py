"""Time series per region.

Every series starts from :func:`compute_daily_region_totals`, which pre-aggregates the facts before
the shuffle. Each region's window partition therefore holds at most one row per calendar day,
regardless of how many locations the region has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casemart.functions.values import median_of_sorted
from casemart.reports.star import aggregate_totals, with_dates
from casemart.schemas import COUNTS

DAYS_PER_WEEK = 7


def day_window(partition_key: str = "region_key") -> WindowSpec:
    """Return a window ordered by ``day``, so range frames are measured in calendar days."""
    return Window.partitionBy(partition_key).orderBy("day")


def get_dated_facts(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the facts with a non-null region key and a match in the date dimension."""
    return with_dates(facts.filter(F.col("region_key").isNotNull()), dates)


def compute_daily_region_totals(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Sum facts by region and date, adding ``day`` as the number of days since the Unix epoch."""
    totals = aggregate_totals(get_dated_facts(facts, dates), "region_key", "full_date")
    return totals.withColumn("day", F.unix_date("full_date"))


def get_last_day(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return a single row with the latest epoch day on which any region has facts."""
    return get_dated_facts(facts, dates).agg(F.unix_date(F.max("full_date")))


def change_from_previous_row(column: str) -> Column:
    """Return the change in ``column`` since the region's previous row."""
    return F.col(column) - F.lag(column).over(day_window())


def day_over_day_change(column: str) -> Column:
    """Return the change since the previous calendar day, or null if the region has no row for it."""
    return F.when(
        change_from_previous_row("day") == 1, change_from_previous_row(column)
    )


def value_at_day_offset(column: str, offset_days: int) -> Column:
    """Return the region's value ``offset_days`` later (earlier if negative), or null if missing."""
    return F.first(column).over(day_window().rangeBetween(offset_days, offset_days))


def compute_new_cases(daily_totals: DataFrame) -> DataFrame:
    """Compute new cases and deaths since each region's previous report.

    ``avg_7d`` is the seven-day rolling average of new cases.
    """
    changes = daily_totals.withColumns(
        {
            "days_since": change_from_previous_row("day"),
            "new_confirmed": change_from_previous_row("confirmed"),
            "new_deaths": change_from_previous_row("deaths"),
        }
    )
    rolling_sum = F.sum("new_confirmed").over(
        day_window().rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    return changes.select(
        "region_key",
        "full_date",
        "confirmed",
        "days_since",
        "new_confirmed",
        "new_deaths",
        (rolling_sum / DAYS_PER_WEEK).alias("avg_7d"),
    )


def forward_fill(daily_totals: DataFrame, end_day: Column) -> DataFrame:
    """Forward-fill each region's totals over missing dates, through epoch day ``end_day``."""
    span_end = F.coalesce(F.lead("day").over(day_window()) - 1, F.col("until"))
    spans = daily_totals.withColumn("until", end_day).withColumn(
        "span", span_end - F.col("day")
    )
    filled = spans.withColumn("age_days", F.explode(F.sequence(F.lit(0), "span")))
    filled_date = F.date_add("full_date", "age_days").alias("full_date")
    return filled.select("region_key", filled_date, "confirmed", "deaths", "age_days")


def repair_cumulative(daily_totals: DataFrame) -> DataFrame:
    """Apply downward revisions retroactively so that cumulative cases never decrease.

    Ordering by descending date turns the minimum over all later totals into a running minimum.
    """
    desc_window = Window.partitionBy("region_key").orderBy(F.desc("day"))
    running_min = F.min("confirmed").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_totals.withColumn("repaired", running_min).select(
        "region_key",
        "full_date",
        F.col("confirmed").alias("reported"),
        "repaired",
        (F.col("repaired") - F.lead("repaired").over(desc_window)).alias(
            "new_confirmed"
        ),
    )


def detect_anomalies(
    daily_totals: DataFrame,
    lookback_days: int = 14,
    min_days: int = 7,
    spike_factor: float = 4,
) -> DataFrame:
    """Find days when a region's new cases are negative (``drop``) or unusually high (``spike``).

    A spike exceeds ``spike_factor`` times a positive baseline. The baseline is the median daily
    increase over the preceding ``lookback_days`` and requires at least ``min_days`` observations.
    """
    increase = F.col("increase")
    baseline = F.col("baseline")
    history = F.col("earlier")
    anomaly_type = F.when(increase < 0, "drop").when(
        (baseline > 0) & (increase > spike_factor * baseline), "spike"
    )
    lookback_window = day_window().rangeBetween(-lookback_days, -1)
    return (
        daily_totals.withColumn("increase", day_over_day_change("confirmed"))
        .withColumn(
            "earlier", F.sort_array(F.collect_list(increase).over(lookback_window))
        )
        .withColumn(
            "baseline", F.when(F.size(history) >= min_days, median_of_sorted(history))
        )
        .select(
            "region_key",
            "full_date",
            anomaly_type.alias("kind"),
            "increase",
            "baseline",
        )
        .dropna(subset="kind")
    )


def apply_holt_smoothing(
    daily_totals: DataFrame, level_weight: float = 0.5, trend_weight: float = 0.3
) -> DataFrame:
    """Apply Holt's linear smoothing to cumulative cases and forecast seven days ahead.

    Observations may be irregularly spaced. Each one updates the level and trend by a fraction of
    its forecast error.
    """

    def build_state(point: Column, level: Column, trend: Column) -> Column:
        point_fields = (point[name].alias(name) for name in ("day", "confirmed"))
        return F.struct(*point_fields, level.alias("level"), trend.alias("trend"))

    def append_next_state(states: Column, point: Column) -> Column:
        previous = F.element_at(states, -1)
        gap_days = point["day"] - previous["day"]
        forecast_error = (
            point["confirmed"] - previous["level"] - gap_days * previous["trend"]
        )
        level = point["confirmed"] - (1 - level_weight) * forecast_error
        trend = (
            previous["trend"] + trend_weight * level_weight * forecast_error / gap_days
        )
        return F.array_append(states, build_state(point, level, trend))

    points = F.col("points")
    initial_state = build_state(
        points[0], points[0]["confirmed"].cast("double"), F.lit(0.0)
    )
    states = F.aggregate(
        F.slice(points, 2, F.size(points)), F.array(initial_state), append_next_state
    )
    sorted_points = F.sort_array(F.collect_list(F.struct("day", "confirmed")))
    series = (
        daily_totals.repartition("region_key")
        .groupBy("region_key")
        .agg(sorted_points.alias("points"))
    )
    return series.select("region_key", F.inline(states)).select(
        "region_key",
        F.date_from_unix_date("day").alias("full_date"),
        "confirmed",
        "level",
        (F.col("level") + DAYS_PER_WEEK * F.col("trend")).alias("projected_7d"),
    )


def fit_growth(daily_totals: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit exponential growth to positive totals per region and month by log-linear least squares."""
    log_total = F.log("confirmed")
    elapsed_days = F.dayofmonth("full_date") - 1
    return (
        daily_totals.filter(F.col("confirmed") > 0)
        .groupBy("region_key", F.trunc("full_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("days_used"),
            F.exp(F.regr_intercept(log_total, elapsed_days)).alias("fitted_start"),
            F.exp(F.regr_slope(log_total, elapsed_days)).alias("daily_factor"),
        )
        .filter(F.col("days_used") >= min_days)
    )


def get_period_end_totals(daily_totals: DataFrame, period: str) -> DataFrame:
    """Return each region's totals on its last reported ``day`` of each ``week`` or ``month``.

    Repartitioning by region lets this aggregation and any downstream window or join by region
    share a single shuffle.
    """
    period_start = F.trunc("full_date", period).alias(f"{period}_start")
    grouped = daily_totals.repartition("region_key").groupBy("region_key", period_start)
    period_end_counts = [F.max_by(name, "day").alias(name) for name in COUNTS]
    return grouped.agg(F.max("day").alias("day"), *period_end_counts)
