"""Build star schema rows from silver: new dates, new regions and facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.dates import SATURDAY, SUNDAY, calendar_columns, date_key
from casemart.functions.keys import surrogate_key
from casemart.operators.joins import flag_matches, null_safe_join
from casemart.schemas import BATCH_DATE, COUNTS, RATES, REGION_NAME_COLUMNS


def calendar_rows(
    reports: DataFrame,
    iso_year: bool = False,
    weekend: Sequence[int] = (SATURDAY, SUNDAY),
) -> DataFrame:
    """Return one calendar row per batch date; gaps between batches are not filled."""
    dates = reports.select(BATCH_DATE).dropna().distinct()
    return dates.select(calendar_columns(F.col(BATCH_DATE), iso_year, weekend))


def find_new_dates(reports: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Return calendar rows for the batch dates missing from the date dimension."""
    return calendar_rows(reports).join(date_dim, "date_key", "left_anti")


def get_distinct_regions(reports: DataFrame) -> DataFrame:
    """Return each distinct (country, province) pair with its ``first_seen`` date."""
    return reports.groupBy(*REGION_NAME_COLUMNS).agg(
        F.min(BATCH_DATE).alias("first_seen")
    )


def find_new_regions(reports: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Return the distinct regions missing from the dimension; null provinces match each other."""
    return null_safe_join(
        get_distinct_regions(reports), region_dim, REGION_NAME_COLUMNS, "left_anti"
    )


def derive_region_key() -> Column:
    """Derive a region's surrogate key from its name columns."""
    return surrogate_key(*map(F.col, REGION_NAME_COLUMNS))


def assign_surrogate_keys(new_regions: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Assign each new region a ``region_key`` derived from its name columns.

    Existing keys are opaque and may come from other environments. If a derived key collides with
    one, the new region gets a random UUID instead, so materialize the result before use.
    """
    keyed = new_regions.withColumn("region_key", derive_region_key())
    key = F.when(F.col("taken"), F.expr("uuid()")).otherwise(F.col("region_key"))
    flagged = flag_matches(keyed, region_dim, ["region_key"], "taken")
    return flagged.select(key.alias("region_key"), *new_regions.columns)


def build_region_key_lookup(region_dim: DataFrame) -> DataFrame:
    """Return one key per (country, province) pair, taking the smallest if there are duplicates."""
    return region_dim.groupBy(*REGION_NAME_COLUMNS).agg(
        F.min("region_key").alias("region_key")
    )


def with_region_key(reports: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Add each report's ``region_key``, or null if it has no match. The join never fans out."""
    return null_safe_join(
        reports, build_region_key_lookup(region_dim), REGION_NAME_COLUMNS, "left"
    )


def to_facts(keyed_reports: DataFrame) -> DataFrame:
    """Convert silver rows with region keys to one fact each. Counties are not aggregated."""
    return keyed_reports.select(
        *(F.col(name).cast("bigint") for name in COUNTS),
        *RATES,
        "region_key",
        date_key(F.col(BATCH_DATE)).alias("date_key"),
    )
