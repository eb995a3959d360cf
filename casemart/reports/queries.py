"""Report entry points. Each one queries the warehouse at ``warehouse_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.operators.batches import get_latest_batch
from casemart.operators.ranking import get_top_rows
from casemart.reports import countries, places, series, star, summaries
from casemart.schemas import BRONZE, DATE_DIM, FACTS, GOLD, REGION_DIM
from casemart.sources.warehouse import Warehouse, read_table, read_tables


def fact_region_join(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Inner join the fact table to the region dimension to add region names."""
    return star.with_regions(*read_tables(spark, warehouse_dir, FACTS, REGION_DIM))


def star_join(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Denormalize the star schema by joining the fact table to both dimensions."""
    return star.join_dimensions(
        *read_tables(spark, warehouse_dir, FACTS, REGION_DIM, DATE_DIM)
    )


def star_filter(
    spark: SparkSession,
    warehouse_dir: str,
    year: int = 2025,
    month: int = 3,
    country: str = "Ulvarin Union",
) -> DataFrame:
    """Return the denormalized facts for one country and month."""
    facts, regions, dates = read_tables(
        spark, warehouse_dir, FACTS, REGION_DIM, DATE_DIM
    )
    return star.get_country_facts(
        star.filter_facts_by_month(facts, dates, year, month), regions, dates, country
    )


def grouped_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the fact row count, total confirmed cases and total deaths per date."""
    return star.aggregate_daily_totals(read_table(spark, warehouse_dir, FACTS))


def daily_totals(spark: SparkSession, warehouse_dir: str, dates: int = 10) -> DataFrame:
    """Return fact row counts, confirmed cases and deaths for the latest dates, newest first."""
    table = Warehouse(spark, warehouse_dir).table(FACTS)
    facts = table.read(
        table.newest_partitions(dates) if table.is_partitioned() else None
    )
    return get_top_rows(star.aggregate_daily_totals(facts), "date_key", dates)


def top_regions(
    spark: SparkSession,
    warehouse_dir: str,
    date_key: int = 20250325,
    count: int = 20,
    factor: float = 100.0,
) -> DataFrame:
    """Return one date's top facts by confirmed cases, with region names and fatality rates."""
    facts, regions = read_tables(spark, warehouse_dir, FACTS, REGION_DIM)
    return star.get_top_facts_by_confirmed(facts, regions, date_key, count, factor)


def region_daily_metrics(
    spark: SparkSession,
    warehouse_dir: str,
    year: int = 2025,
    month: int = 3,
    country: str = "Ulvarin Union",
) -> DataFrame:
    """Return daily metrics for one country and month, ordered by date and province."""
    facts, regions, dates = read_tables(
        spark, warehouse_dir, FACTS, REGION_DIM, DATE_DIM
    )
    return star.get_daily_metrics(
        star.filter_facts_by_month(facts, dates, year, month), regions, dates, country
    )


def country_daily_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Build the dashboard table of totals, fatality rate and world share per country and day."""
    sandbox = Warehouse(spark, warehouse_dir).sandbox(share=GOLD)
    summaries.store_country_totals(sandbox)
    return sandbox.read(summaries.COUNTRY_TOTALS)


def approx_weekly_coverage(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Estimate each country's rolling seven-day distinct region count from stored daily sketches."""
    sandbox = Warehouse(spark, warehouse_dir).sandbox(share=GOLD)
    summaries.store_coverage(sandbox)
    return summaries.estimate_rolling_coverage(sandbox.read(summaries.COUNTRY_COVERAGE))


def incidence_comparison(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compare each region's cases per 100,000 people with its country's rate."""
    return star.compute_relative_incidence(
        *read_tables(spark, warehouse_dir, FACTS, REGION_DIM)
    )


def daily_new_cases(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each region's new cases and deaths, with a seven-day rolling average of new cases."""
    return series.compute_new_cases(_read_daily_region_totals(spark, warehouse_dir))


def filled_region_series(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Forward-fill each region's daily series through the latest date reported by any region."""
    facts, dates = read_tables(spark, warehouse_dir, FACTS, DATE_DIM)
    end_day = series.get_last_day(facts, dates).scalar()
    return series.forward_fill(
        series.compute_daily_region_totals(facts, dates), end_day
    )


def cumulative_repair(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each region's cumulative cases with downward revisions applied retroactively."""
    return series.repair_cumulative(_read_daily_region_totals(spark, warehouse_dir))


def spike_alerts(
    spark: SparkSession,
    warehouse_dir: str,
    lookback_days: int = 14,
    min_days: int = 7,
    spike_factor: float = 4.0,
) -> DataFrame:
    """Return the days when a region's new cases spike above their baseline or are negative."""
    return series.detect_anomalies(
        _read_daily_region_totals(spark, warehouse_dir),
        lookback_days,
        min_days,
        spike_factor,
    )


def smoothed_trend(
    spark: SparkSession,
    warehouse_dir: str,
    level_weight: float = 0.5,
    trend_weight: float = 0.3,
) -> DataFrame:
    """Return each region's smoothed cumulative cases with a seven-day forecast."""
    return series.apply_holt_smoothing(
        _read_daily_region_totals(spark, warehouse_dir), level_weight, trend_weight
    )


def growth_rate_fit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Fit an exponential growth curve per region and month."""
    return series.fit_growth(_read_daily_region_totals(spark, warehouse_dir))


def weekly_country_trend(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each country's end-of-week cases, new cases and week-over-week growth."""
    regions = read_table(spark, warehouse_dir, REGION_DIM)
    return countries.compute_weekly_trend(
        _read_daily_region_totals(spark, warehouse_dir), regions
    )


def month_end_rollup(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return month-end cumulative counts at province, country and world levels."""
    regions = read_table(spark, warehouse_dir, REGION_DIM)
    return countries.compute_month_end_rollup(
        _read_daily_region_totals(spark, warehouse_dir), regions
    )


def latest_region_ranking(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each region's latest totals, peak active cases and rank within its country."""
    regions = read_table(spark, warehouse_dir, REGION_DIM)
    return countries.compute_latest_ranking(
        _read_daily_region_totals(spark, warehouse_dir), regions
    )


def weekday_pattern(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the day-of-week seasonality of each country's reported new cases."""
    regions, dates = read_tables(spark, warehouse_dir, REGION_DIM, DATE_DIM)
    return countries.compute_weekday_pattern(
        _read_daily_region_totals(spark, warehouse_dir), regions, dates
    )


def death_lag_correlation(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Correlate each country's new cases with its new deaths at lags of up to three weeks."""
    regions = read_table(spark, warehouse_dir, REGION_DIM)
    return countries.compute_death_lag_correlations(
        _read_daily_region_totals(spark, warehouse_dir), regions
    )


def location_identity(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Group the keys that identify the same location across name, code and spelling changes."""
    return places.resolve_location_identities(read_table(spark, warehouse_dir, BRONZE))


def hotspot_clusters(
    spark: SparkSession,
    warehouse_dir: str,
    min_rate: float = 5000.0,
    distance_km: float = 50.0,
) -> DataFrame:
    """Find outbreak clusters in the latest bronze batch. Clusters may cross borders."""
    latest_batch = get_latest_batch(read_table(spark, warehouse_dir, BRONZE))
    return places.find_outbreak_areas(latest_batch, min_rate, distance_km)


def _read_daily_region_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return series.compute_daily_region_totals(
        *read_tables(spark, warehouse_dir, FACTS, DATE_DIM)
    )
