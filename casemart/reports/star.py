"""Star schema joins, aggregations and standard reports.

Counts are cumulative and semi-additive: sum them across regions for one date, never across dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.values import is_finite, ratio, rounded_rate
from casemart.operators.joins import flag_matches, null_safe_join, with_group_aggregates
from casemart.operators.ranking import sort_rows, get_top_rows
from casemart.schemas import COUNTS, FACT_KEYS, REGION_NAME_COLUMNS

INCIDENCE_RATE_SCALE = 100_000.0


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column name."""
    return [F.sum(name).alias(name) for name in columns]


def aggregate_totals(facts: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count (``records``) and the sums of the four count columns per group."""
    return facts.groupBy(*keys).agg(
        F.count("*").alias("records"), *sum_columns(*COUNTS)
    )


def aggregate_by_region_date(facts: DataFrame) -> DataFrame:
    """Compute totals per region and date key. Pre-aggregating reduces region skew before joins."""
    return aggregate_totals(facts, *FACT_KEYS)


def summarize_by_date(facts: DataFrame) -> DataFrame:
    """Compute totals and the distinct region count (``regions``) per date key."""
    region_count = F.count("region_key").alias("regions")
    by_date = aggregate_by_region_date(facts).groupBy("date_key")
    return by_date.agg(*sum_columns("records"), region_count, *sum_columns(*COUNTS))


def with_regions(facts: DataFrame, regions: DataFrame, how: str = "inner") -> DataFrame:
    """Join facts to the region dimension, whose keys are never null."""
    filtered_facts = (
        facts.filter(F.isnotnull("region_key")) if how == "inner" else facts
    )
    return null_safe_join(filtered_facts, regions, ["region_key"], how)


def with_dates(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Join facts to the date dimension, which is safe to broadcast at one row per day."""
    return facts.join(F.broadcast(dates), "date_key")


def join_dimensions(
    facts: DataFrame, regions: DataFrame, dates: DataFrame
) -> DataFrame:
    """Inner join facts to the date and region dimensions."""
    return with_regions(with_dates(facts, dates), regions)


def with_stored_key(regions: DataFrame, previous_regions: DataFrame) -> DataFrame:
    """Add ``stored_key``: the region key if present in the previous snapshot, otherwise null."""
    flagged_df = flag_matches(regions, previous_regions, ["region_key"], "stored_key")
    return flagged_df.withColumn(
        "stored_key", F.when(F.col("stored_key"), F.col("region_key"))
    )


def aggregate_daily_totals(facts: DataFrame) -> DataFrame:
    """Compute the record count, total confirmed cases and total deaths per date."""
    return facts.groupBy("date_key").agg(
        F.count("*").alias("records"),
        F.sum("confirmed").alias("total_confirmed"),
        F.sum("deaths").alias("total_deaths"),
    )


def get_top_facts_by_confirmed(
    facts: DataFrame,
    regions: DataFrame,
    date_key: int,
    limit: int = 20,
    factor: float = 100,
) -> DataFrame:
    """Return one date's top fact rows by confirmed cases, without aggregating them.

    ``fatality_pct`` is the stored ratio multiplied by ``factor``. The ratio is already a
    percentage, so pass 1 to report it as one; the default preserves the report's legacy output.
    """
    joined_df = with_regions(facts.filter(F.col("date_key") == date_key), regions)
    top_df = get_top_rows(
        joined_df,
        "confirmed",
        limit,
        (*REGION_NAME_COLUMNS, "deaths", "case_fatality_ratio"),
    )
    fatality_pct = rounded_rate(F.col("case_fatality_ratio"), factor).alias(
        "fatality_pct"
    )
    return top_df.select(*REGION_NAME_COLUMNS, "confirmed", "deaths", fatality_pct)


def filter_facts_by_month(
    facts: DataFrame, dates: DataFrame, year: int, month: int
) -> DataFrame:
    """Filter facts to one month, using literal date keys to enable partition pruning."""
    month_dates = dates.filter((F.col("year") == year) & (F.col("month") == month))
    return facts.filter(
        F.col("date_key").isin([row.date_key for row in month_dates.collect()])
    )


def get_country_facts(
    facts: DataFrame, regions: DataFrame, dates: DataFrame, country: str
) -> DataFrame:
    """Return one country's facts joined to both dimensions."""
    return join_dimensions(
        facts, regions.filter(F.col("country_region") == country), dates
    )


def get_daily_metrics(
    facts: DataFrame, regions: DataFrame, dates: DataFrame, country: str
) -> DataFrame:
    """Return one country's facts sorted by date and province.

    Scan position is the tiebreaker, which lets the sort spread a skewed province across partitions.
    """
    indexed_df = facts.withColumn("position", F.monotonically_increasing_id())
    country_df = get_country_facts(indexed_df, regions, dates, country)
    rate = rounded_rate(F.col("incident_rate")).alias("incident_rate")
    sorted_df = sort_rows(country_df, ["full_date", "province_state", "position"])
    return sorted_df.select("full_date", "country_region", *COUNTS, rate)


def aggregate_country_totals(
    facts: DataFrame, regions: DataFrame, dates: DataFrame
) -> DataFrame:
    """Count ``regions`` and sum the four count columns per date and country."""
    region_totals = aggregate_totals(
        with_dates(facts, dates), "region_key", "full_date"
    )
    by_country = with_regions(region_totals, regions).groupBy(
        "full_date", "country_region"
    )
    return by_country.agg(F.count("*").alias("regions"), *sum_columns(*COUNTS))


def with_percentage_metrics(totals: DataFrame) -> DataFrame:
    """Add the case fatality percentage and the daily share of global cases to country totals."""
    confirmed = F.col("confirmed")
    return with_group_aggregates(
        totals, ["full_date"], F.sum(confirmed).alias("world")
    ).select(
        *totals.columns,
        ratio(F.col("deaths") * 100.0, confirmed).alias("fatality_pct"),
        ratio(confirmed, F.col("world")).alias("world_share"),
    )


def compute_relative_incidence(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute each region's cases per 100,000 people relative to its country's, per date.

    Rates cannot be averaged directly, so each fact is weighted by the population its rate implies.
    """
    confirmed = F.col("confirmed")
    rate = F.col("incident_rate")
    valid_facts = facts.filter(
        (confirmed > 0) & (rate > 0) & is_finite("incident_rate")
    )
    totals = valid_facts.groupBy(*FACT_KEYS).agg(
        F.sum(confirmed * INCIDENCE_RATE_SCALE).alias("cases"),
        F.sum(confirmed * INCIDENCE_RATE_SCALE / rate).alias("population"),
    )
    country_incidence = (F.sum("cases") / F.sum("population")).alias(
        "country_incidence"
    )
    incidence = F.col("cases") / F.col("population")
    joined_df = with_regions(totals, regions)
    return with_group_aggregates(
        joined_df, ["date_key", "country_region"], country_incidence
    ).select(
        "date_key",
        "region_key",
        "country_region",
        "population",
        incidence.alias("incidence"),
        "country_incidence",
        ratio(incidence, F.col("country_incidence")).alias("relative_incidence"),
    )
