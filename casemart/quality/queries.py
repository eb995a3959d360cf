"""Data quality and profiling queries that run against the warehouse at ``warehouse_dir``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import LOOSE_DATE_PATTERNS, date_key, date_literal
from casemart.operators import constraints, profiling
from casemart.operators.joins import union_all
from casemart.plans.dimensions import calendar_rows
from casemart.plans.gold import NAME_WIDTHS
from casemart.plans.silver import REPORT_RULES
from casemart.quality import arrivals, layers
from casemart.schemas import (
    BATCH_DATE,
    BRONZE,
    DATE_DIM,
    FACTS,
    LANDING_FILES,
    LANDING_LINES,
    MEASURES,
    RATES,
    REGION_DIM,
    REGION_NAME_COLUMNS,
    SILVER,
    STAGED_FACTS,
    STAGED_REGIONS,
)
from casemart.sources.deliveries import audit_deliveries
from casemart.sources.warehouse import Warehouse, read_table, read_tables


def file_manifest(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List each delivery with its file name validity, batch date and whether it is the latest."""
    return arrivals.build_manifest(read_table(spark, warehouse_dir, LANDING_FILES))


def landing_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each delivery's data line count and validation result without loading it."""
    audited = audit_deliveries(
        *read_tables(spark, warehouse_dir, LANDING_FILES, LANDING_LINES)
    )
    return audited.select("file_id", "file_name", "data_lines", "verdict")


def normalize_dates(
    spark: SparkSession,
    warehouse_dir: str,
    patterns: Sequence[str] = LOOSE_DATE_PATTERNS,
) -> DataFrame:
    """Parse the date in each delivery's file name and normalize it to a standard format."""
    return arrivals.parse_file_dates(
        read_table(spark, warehouse_dir, LANDING_FILES), patterns
    )


def expected_files(
    spark: SparkSession,
    warehouse_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Report the arrival status and delay of the file expected for each date in a range.

    The range defaults to that of deliveries with valid file names. Bronze, silver and fact reads
    are limited to this range.
    """
    read = Warehouse(spark, warehouse_dir).read
    earliest, latest = arrivals.get_delivery_date_range(read(LANDING_FILES))
    first, last = first or earliest, last or latest
    bounds = date_literal(first), date_literal(last)
    reports = (
        read(spec).filter(F.col(BATCH_DATE).between(*bounds))
        for spec in (BRONZE, SILVER)
    )
    facts = read(FACTS).filter(F.col("date_key").between(*map(date_key, bounds)))
    stored_dates = union_all(
        df.select("date_key") for df in (*map(calendar_rows, reports), facts)
    )
    return arrivals.build_arrival_calendar(
        read(LANDING_FILES), stored_dates, first, last
    )


def schema_evolution(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Track added, removed, reordered and retyped columns across the daily files."""
    return arrivals.detect_schema_changes(
        *read_tables(spark, warehouse_dir, LANDING_FILES, LANDING_LINES)
    )


def redelivery_diff(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the lines a redelivery adds or removes relative to the previous delivery."""
    return arrivals.diff_redeliveries(
        *read_tables(spark, warehouse_dir, LANDING_FILES, LANDING_LINES)
    )


def check_domain(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count values that violate the type or length constraints of their target layer."""
    read = Warehouse(spark, warehouse_dir).read
    checks = {
        LANDING_LINES: arrivals.count_domain_violations(
            read(LANDING_FILES), read(LANDING_LINES)
        ),
        SILVER: constraints.count_too_long(read(SILVER), NAME_WIDTHS),
        STAGED_REGIONS: constraints.count_too_long(
            read(STAGED_REGIONS), REGION_DIM.widths
        ),
    }
    return union_all(
        _with_labels(counts, source=spec.name) for spec, counts in checks.items()
    )


def check_not_null(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count missing values in incoming rows for the columns their target table requires."""
    read = Warehouse(spark, warehouse_dir).read
    source_to_target = {BRONZE: SILVER, STAGED_REGIONS: REGION_DIM, STAGED_FACTS: FACTS}
    return union_all(
        _with_labels(
            constraints.count_missing(read(source), target.required),
            table_name=source.name,
        )
        for source, target in source_to_target.items()
    )


def check_primary_key(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Find dimension keys that would be null or duplicated if all incoming rows were appended."""
    read = Warehouse(spark, warehouse_dir).read
    pending_loads = [
        (REGION_DIM, "region_key", read(STAGED_REGIONS)),
        (DATE_DIM, "date_key", calendar_rows(read(SILVER))),
    ]
    return union_all(
        constraints.find_primary_key_violations(read(spec), incoming, [key]).select(
            F.lit(spec.name).alias("dimension"),
            F.col(key).cast("string").alias("key_value"),
            "stored_rows",
            "new_rows",
        )
        for spec, key, incoming in pending_loads
    )


def check_unique(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Find duplicate country and province pairs across stored and staged regions."""
    stored, staged = read_tables(spark, warehouse_dir, REGION_DIM, STAGED_REGIONS)
    duplicates = constraints.find_unique_violations(
        stored, staged, REGION_NAME_COLUMNS, "region_key"
    )
    return duplicates.withColumnRenamed("new_rows", "staged_rows")


def check_foreign_key(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count stored and staged facts whose region or date key is missing from its dimension."""
    read = Warehouse(spark, warehouse_dir).read
    return union_all(
        _with_labels(
            constraints.count_orphans(read(fact_spec), read(dimension_spec), key),
            table_name=fact_spec.name,
            column_name=key,
        )
        for fact_spec in (FACTS, STAGED_FACTS)
        for dimension_spec, key in ((REGION_DIM, "region_key"), (DATE_DIM, "date_key"))
    )


def layer_reconciliation(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Reconcile row counts per date across layers to find stalled or partially loaded batches."""
    return layers.reconcile_row_counts(
        *read_tables(spark, warehouse_dir, BRONZE, SILVER, DATE_DIM, FACTS)
    )


def measure_consistency(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count raw reports with inconsistent measures per batch and country."""
    return layers.count_inconsistent_reports(read_table(spark, warehouse_dir, BRONZE))


def location_spellings(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List every raw spelling of a country or province with its normalized name."""
    return layers.find_spelling_variants(read_table(spark, warehouse_dir, BRONZE))


def reporting_gaps(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Find consecutive loaded dates on which a previously seen region has no facts."""
    return layers.find_reporting_gaps(read_table(spark, warehouse_dir, FACTS))


def batch_drift(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute each measure's distribution drift between consecutive silver batches."""
    return layers.compute_drift(read_table(spark, warehouse_dir, SILVER))


def profile_shape(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the row, column and cell counts of the raw reports."""
    return profiling.shape(read_table(spark, warehouse_dir, BRONZE))


def profile_schema(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Profile the raw reports' column types and completeness without shuffling column values."""
    return profiling.profile_column_types(read_table(spark, warehouse_dir, BRONZE))


def profile_columns(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Profile the raw reports' shape, column types, completeness and exact distinct counts."""
    return profiling.compute_column_profile(read_table(spark, warehouse_dir, BRONZE))


def profile_describe(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each numeric bronze column."""
    return profiling.describe(read_table(spark, warehouse_dir, BRONZE))


def approx_distinct_profile(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each bronze column per batch."""
    dated_reports = read_table(spark, warehouse_dir, BRONZE).filter(
        F.col(BATCH_DATE).isNotNull()
    )
    return profiling.approx_distinct(dated_reports, by=[BATCH_DATE])


def approx_quartiles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute the approximate quartiles of each fact measure per date."""
    facts = read_table(spark, warehouse_dir, FACTS)
    return profiling.approx_quartiles(facts, MEASURES, by=["date_key"], label="measure")


def value_counts(
    spark: SparkSession, warehouse_dir: str, column: str = "country_region"
) -> DataFrame:
    """Count raw reports per value of ``column``, most frequent first."""
    return profiling.value_counts(read_table(spark, warehouse_dir, BRONZE), column)


def value_ranges(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the range of both rate columns per batch for the rows that pass cleaning."""
    cleaned = REPORT_RULES.apply(read_table(spark, warehouse_dir, BRONZE))
    ranges = profiling.value_ranges(cleaned, RATES, by=[BATCH_DATE])
    return ranges.withColumnRenamed("row_count", "clean_rows")


def preview_rows(spark: SparkSession, warehouse_dir: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` raw reports, ordered by batch date and ``combined_key``."""
    reports = read_table(spark, warehouse_dir, BRONZE)
    return profiling.preview(reports, (BATCH_DATE, "combined_key"), count)


def sample_rows(
    spark: SparkSession, warehouse_dir: str, count: int = 10, seed: int = 0
) -> DataFrame:
    """Return a random sample of raw reports that is deterministic for a given ``seed``."""
    return profiling.sample(read_table(spark, warehouse_dir, BRONZE), count, seed)


def _with_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")
