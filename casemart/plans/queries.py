"""Dry runs of the load jobs and previews of their intermediate steps.

The warehouse at ``warehouse_dir`` is never modified. Functions that write run their job in a
sandbox, log its report and return its output.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.errors import InvalidFileError
from casemart.functions.dates import FRIDAY, SATURDAY, SUNDAY, date_key_of, date_literal
from casemart.operators.batches import count_rows_per_batch
from casemart.operators.joins import flag_matches, null_safe_join, union_all
from casemart.plans import (
    bronze,
    corrections,
    derived,
    dimensions,
    gold,
    locations,
    regions,
    runs,
    silver,
)
from casemart.plans.status import SUCCESS
from casemart.reports import star, summaries
from casemart.schemas import (
    BATCH_DATE,
    BRONZE,
    COUNTS,
    DATE_DIM,
    DIMENSIONS,
    FACT_KEYS,
    FACTS,
    GOLD,
    LANDING_FILES,
    LANDING_LINES,
    MEASURES,
    REGION_DIM,
    REGION_NAME_COLUMNS,
    SILVER,
    STAGED_FACTS,
    STAGED_REGIONS,
)
from casemart.session import create_local_df
from casemart.sources.archive import (
    LINES_PER_PART,
    restore_daily_deliveries,
    restore_deliveries,
)
from casemart.sources.database import Database
from casemart.sources.deliveries import get_latest_deliveries, parse_file_metadata
from casemart.sources.warehouse import Warehouse, read_table, read_tables

log = logging.getLogger(__name__)

_REJECTION_COLUMNS = (
    BATCH_DATE,
    "combined_key",
    "country_region",
    *COUNTS,
    "rule",
    "failed_column",
)


def bronze_ingest(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Ingest all valid deliveries into an empty bronze table and return that table."""
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox()
    log.info("%s", bronze.ingest_folder(sandbox, restore_deliveries(source)))
    return sandbox.read(BRONZE)


def ingest_quarantine(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Ingest the latest deliveries with line-level validation and return the quarantined lines."""
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox()
    files_df = parse_file_metadata(get_latest_deliveries(source.read(LANDING_FILES)))
    log.info(
        "%s",
        bronze.ingest_with_quarantine(sandbox, files_df, source.read(LANDING_LINES)),
    )
    return sandbox.read(bronze.QUARANTINE).drop(BATCH_DATE)


def silver_cleanse(
    spark: SparkSession, warehouse_dir: str, batch_date: date | None = None
) -> DataFrame:
    """Clean one bronze batch (default: latest) into an empty silver table and return it."""
    sandbox = Warehouse(spark, warehouse_dir).sandbox(share=[BRONZE])
    log.info("%s", silver.cleanse_batch(sandbox, batch_date))
    return sandbox.read(SILVER)


def silver_backfill(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Backfill the existing silver table from all bronze batches and return the full table."""
    sandbox = Warehouse(spark, warehouse_dir).sandbox(branch=[SILVER], share=[BRONZE])
    log.info("%s", silver.cleanse_batches(sandbox))
    return sandbox.read(SILVER)


def append_sink(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Append cleaned bronze rows to silver, keeping existing rows, and return the full table."""
    source = Warehouse(spark, warehouse_dir)
    silver_table = source.sandbox(copy=[SILVER]).table(SILVER)
    log.info(
        "%d rows appended",
        silver_table.append(silver.REPORT_RULES.apply(source.read(BRONZE))),
    )
    return silver_table.read()


def stage_metrics(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Clean all bronze batches into an empty silver table and return per-batch metrics."""
    reports = silver.cleanse_batches(
        Warehouse(spark, warehouse_dir).sandbox(share=[BRONZE])
    )
    ddl = "batch_date date, rows_read bigint, rows_kept bigint, rows_removed bigint, status string"
    return create_local_df(spark, map(astuple, reports), ddl)


def rejected_rows(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Record the rejected bronze rows and return each with the first cleaning rule it violates."""
    sandbox = Warehouse(spark, warehouse_dir).sandbox(share=[BRONZE])
    log.info("%d rows rejected", silver.record_rejections(sandbox))
    return sandbox.read(silver.REJECTED_REPORTS).select(*_REJECTION_COLUMNS)


def calendar_attributes(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the date key and calendar attributes for each silver date."""
    return dimensions.calendar_rows(read_table(spark, warehouse_dir, SILVER))


def date_delta(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return calendar rows for the bronze dates missing from the date dimension."""
    return dimensions.find_new_dates(
        *read_tables(spark, warehouse_dir, BRONZE, DATE_DIM)
    )


def date_dimension(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Insert missing silver dates into the date dimension and return the new rows."""
    source = Warehouse(spark, warehouse_dir)
    return gold.extend_dates(source.sandbox(copy=[DATE_DIM]), source.read(SILVER))


def calendar_iso_variant(
    spark: SparkSession,
    warehouse_dir: str,
    iso_year: bool = True,
    weekend: Sequence[int] = (FRIDAY, SATURDAY, SUNDAY),
) -> DataFrame:
    """Return calendar rows for bronze dates, by default with the ISO year and a three-day weekend.

    ``weekend`` takes ISO weekday numbers, from Monday (1) to Sunday (7).
    """
    return dimensions.calendar_rows(
        read_table(spark, warehouse_dir, BRONZE), iso_year, weekend
    )


def distinct_regions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the distinct silver regions with the date each was first seen."""
    return dimensions.get_distinct_regions(read_table(spark, warehouse_dir, SILVER))


def region_delta(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return silver regions missing from the dimension, even if they violate its constraints."""
    return dimensions.find_new_regions(
        *read_tables(spark, warehouse_dir, SILVER, REGION_DIM)
    )


def surrogate_key(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each existing region with the ``derived_key`` a star schema rebuild would assign."""
    region_dim_df = read_table(spark, warehouse_dir, REGION_DIM)
    return region_dim_df.withColumn("derived_key", dimensions.derive_region_key())


def region_dimension(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Insert missing silver regions into the region dimension and return the new rows."""
    source = Warehouse(spark, warehouse_dir)
    result = gold.extend_regions(source.sandbox(copy=[REGION_DIM]), source.read(SILVER))
    log.info("%d regions have names that are too long to store", result.too_long)
    return result.added


def region_lookup(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return all silver rows with their region key, which is null for unmatched regions."""
    return dimensions.with_region_key(
        *read_tables(spark, warehouse_dir, SILVER, REGION_DIM)
    )


def fact_key_lookup(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Convert all silver rows to facts. Regions missing from the dimension get a null key."""
    return dimensions.to_facts(region_lookup(spark, warehouse_dir))


def fact_table(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Load all silver batches against the existing dimensions and return the resulting facts."""
    sandbox = Warehouse(spark, warehouse_dir).sandbox(copy=DIMENSIONS, share=[SILVER])
    log.info("%s", gold.load_batches(sandbox))
    return sandbox.read(FACTS)


def gold_load(
    spark: SparkSession, warehouse_dir: str, batch_date: date | None = None
) -> DataFrame:
    """Load one silver batch (default: latest) into the existing star schema and return its facts.

    ``stored_key`` holds a fact's region key if the region existed before the load.
    """
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox(copy=DIMENSIONS, branch=[FACTS], share=[SILVER])
    report = gold.load_batch(sandbox, batch_date)
    log.info("%s", report)
    loaded_date_keys = (
        [date_key_of(report.batch_date)] if report.status == SUCCESS else []
    )
    regions_df = star.with_stored_key(sandbox.read(REGION_DIM), source.read(REGION_DIM))
    facts_df = star.with_regions(
        sandbox.table(FACTS).read(loaded_date_keys), regions_df
    )
    return facts_df.select("date_key", *REGION_NAME_COLUMNS, "stored_key", *MEASURES)


def gold_backfill_restart(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Simulate restarting a gold backfill after the dimension load and return a per-date summary.

    ``state`` is ``loaded`` or ``refused`` for dates in silver, and ``untouched`` otherwise.
    """
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox(copy=DIMENSIONS, branch=[FACTS], share=[SILVER])
    log.info("stopped after %s", gold.load_dimensions(sandbox)[0])
    reports = gold.load_batches(sandbox)
    log.info("restarted with %s", reports)
    statuses = [(date_key_of(report.batch_date), report.status) for report in reports]
    states_df = create_local_df(spark, statuses, "date_key bigint, state string")
    states_df = states_df.replace(SUCCESS, "loaded")
    dates_df = (
        sandbox.read(DATE_DIM).select("date_key").join(states_df, "date_key", "left")
    )
    summary_df = dates_df.join(
        star.summarize_by_date(sandbox.read(FACTS)), "date_key", "left"
    )
    return summary_df.fillna("untouched").fillna(0)


def star_rebuild(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rebuild silver and the star schema from bronze and return totals per date and region."""
    sandbox = Warehouse(spark, warehouse_dir).sandbox(share=[BRONZE])
    log.info("%s", runs.rebuild_star(sandbox))
    totals_df = star.aggregate_by_region_date(sandbox.read(FACTS))
    enriched_df = star.join_dimensions(
        totals_df, sandbox.read(REGION_DIM), sandbox.read(DATE_DIM)
    )
    return enriched_df.select(
        "full_date", "day_name", *REGION_NAME_COLUMNS, "records", *COUNTS
    )


def daily_run(
    spark: SparkSession,
    warehouse_dir: str,
    run_date: date | None = None,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Load one day's file (default: latest valid file) through all existing layers.

    Deliveries are restored from the archive only as they are attempted. Returns the run report as
    a single row, or an empty DataFrame if no file is valid.
    """
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox(copy=DIMENSIONS, branch=[BRONZE, SILVER, FACTS])
    reports = []
    for day, landing in restore_daily_deliveries(
        source, run_date and [run_date], lines_per_part
    ):
        try:
            reports.append(runs.run_day(sandbox, landing, day))
            break
        except InvalidFileError as error:
            log.warning("%s", error)
    return runs.to_run_log_df(spark, reports).drop("verdict", "stopped_at")


def history_backfill(
    spark: SparkSession,
    warehouse_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Backfill the existing layers from pending files and return totals per date and region."""
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox(copy=DIMENSIONS, branch=[BRONZE, SILVER, FACTS])
    landing = restore_deliveries(source)
    runs.backfill(sandbox, landing, first, last)
    totals_df = star.aggregate_by_region_date(sandbox.read(FACTS))
    enriched_df = star.with_regions(totals_df, sandbox.read(REGION_DIM), "left")
    return enriched_df.groupBy("date_key", *REGION_NAME_COLUMNS).agg(
        *star.sum_columns("records", *COUNTS)
    )


def derived_refresh(
    spark: SparkSession, warehouse_dir: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Build the derived tables, restate each given date and return the union of three tables.

    ``dates`` defaults to all dates that have a valid file and rows in bronze or the fact table.
    The ``source`` column identifies each row's table by its query name; columns that belong only
    to the other tables are null.
    """
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox(copy=DIMENSIONS, branch=[BRONZE, SILVER, FACTS])
    log.info("%s", derived.refresh(sandbox))
    for day, landing in restore_daily_deliveries(
        source, _find_redelivered_days(source) if dates is None else dates
    ):
        try:
            log.info("%s, %s", *derived.restate_day(sandbox, landing, day))
        except InvalidFileError as error:
            log.warning("%s", error)
    dfs_by_query = {
        "country_daily_totals": sandbox.read(summaries.COUNTRY_TOTALS),
        "rejected_rows": sandbox.read(silver.REJECTED_REPORTS).select(
            *_REJECTION_COLUMNS
        ),
        "location_history": sandbox.read(locations.LOCATION_HISTORY),
    }
    return union_all(
        df.select(F.lit(name).alias("source"), "*") for name, df in dfs_by_query.items()
    )


def checked_fact_append(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Append the valid staged facts to the fact table and return totals per date."""
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox(copy=[FACTS], share=DIMENSIONS)
    report = corrections.append_facts(
        sandbox, source.read(STAGED_FACTS), load_id="staged"
    )
    log.info(
        "%d rows appended, %d set aside", report.rows_appended, report.rows_set_aside
    )
    append_counts_df = create_local_df(
        spark, report.appended.items(), "date_key bigint, appended bigint"
    )
    totals_df = star.aggregate_totals(sandbox.read(FACTS), "date_key").join(
        append_counts_df, "date_key", "left"
    )
    return totals_df.fillna(0).select("date_key", "records", "appended", *COUNTS)


def fact_upsert(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Upsert the staged facts into the fact table and return all facts with their ``origin``."""
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox(branch=[FACTS], share=DIMENSIONS)
    upserted_df = corrections.upsert_facts(
        sandbox, source.read(STAGED_FACTS), load_id="staged"
    )
    keys_df = upserted_df.select(*FACT_KEYS).distinct()
    counts_by_date = count_rows_per_batch(upserted_df, "date_key")
    replaced_df = null_safe_join(
        source.table(FACTS).read(counts_by_date), keys_df, FACT_KEYS, "left_semi"
    )
    keys_df = flag_matches(keys_df, replaced_df, FACT_KEYS, "had_facts")
    had_facts = F.col("had_facts")
    origin = (
        F.when(had_facts, "replaced").when(~had_facts, "inserted").otherwise("kept")
    )
    affected_df = null_safe_join(
        sandbox.table(FACTS).read(counts_by_date), keys_df, FACT_KEYS, "left"
    )
    unaffected_df = sandbox.read(FACTS).filter(~F.col("date_key").isin(*counts_by_date))
    return union_all([affected_df, unaffected_df]).select(
        *FACT_KEYS, *MEASURES, origin.alias("origin")
    )


def region_merge(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Merge the staged regions into the dimension and return the staged-to-target key map."""
    source = Warehouse(spark, warehouse_dir)
    return regions.merge_regions(
        source.sandbox(copy=[REGION_DIM]), source.read(STAGED_REGIONS)
    )


def bronze_deduplicate(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Deduplicate bronze by location and date and store the result.

    Returns the rows where both keys are non-null, with their ``copies`` count.
    """
    sandbox = Warehouse(spark, warehouse_dir).sandbox(share=[BRONZE])
    log.info("%d rows kept", locations.store_deduplicated(sandbox))
    deduplicated_df = sandbox.read(locations.DEDUPLICATED_REPORTS).dropna(
        subset=locations.LOCATION_DAY_KEYS
    )
    return deduplicated_df.select(
        *locations.LOCATION_DAY_KEYS, "last_update", *COUNTS, "copies"
    )


def location_history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Build the location history from the latest batch, merge in older batches and return it."""
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox()
    reports_df = source.read(BRONZE)
    is_latest = F.col(BATCH_DATE) == date_literal(
        source.table(BRONZE).newest_partition()
    )
    for batches_df in (reports_df.filter(is_latest), reports_df.filter(~is_latest)):
        locations.update_history(sandbox, batches_df)
    return sandbox.read(locations.LOCATION_HISTORY)


def _find_redelivered_days(warehouse: Warehouse) -> list[date]:
    """Return the delivery dates that already have rows in bronze or the fact table."""
    files_df = parse_file_metadata(warehouse.read(LANDING_FILES))
    days = sorted(count_rows_per_batch(files_df, "batch_date").keys() - {None})
    bronze_counts = count_rows_per_batch(warehouse.table(BRONZE).read(days))
    fact_counts = count_rows_per_batch(
        warehouse.table(FACTS).read(list(map(date_key_of, days))), "date_key"
    )
    return [
        day for day in days if day in bronze_counts or date_key_of(day) in fact_counts
    ]
