"""Gold layer: load silver batches into the star schema's dimension and fact tables.

Dimensions are written before facts and only have missing rows inserted, while facts overwrite
their date partitions. Loads are therefore idempotent and safe to rerun after a failure.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.errors import ConstraintError
from casemart.functions.dates import date_literal
from casemart.operators.batches import count_rows_per_batch
from casemart.operators.constraints import enforce_not_null, has_null, is_too_long
from casemart.operators.joins import null_safe_join
from casemart.plans import dimensions
from casemart.plans.status import FAILED, REFUSED, SUCCESS
from casemart.schemas import (
    BATCH_DATE,
    DATE_DIM,
    FACTS,
    REGION_DIM,
    REGION_NAME_COLUMNS,
    SILVER,
    Field,
    TableSpec,
    make_fields,
)
from casemart.session import (
    create_local_df,
    materialize,
    materialize_and_count,
    run_concurrently,
)
from casemart.sources.warehouse import Warehouse

NAME_WIDTHS = {name: REGION_DIM.widths[name] for name in REGION_NAME_COLUMNS}

OVERLONG_REGIONS = TableSpec(
    "overlong_regions",
    (*make_fields("string", *REGION_NAME_COLUMNS), Field("first_seen", "date")),
)


@dataclass(frozen=True)
class LoadReport:
    """Status and row counts of a batch load. A new region counts towards its earliest batch."""

    batch_date: date | None
    rows_read: int
    status: str
    date_dim_records: int = 0
    region_dim_records: int = 0
    fact_records: int = 0


@dataclass(frozen=True)
class NewRegions:
    """The inserted regions, their count per date, and the number rejected for overlong names."""

    added: DataFrame
    per_date: dict[date, int]
    too_long: int


def extend_dates(warehouse: Warehouse, reports: DataFrame) -> DataFrame:
    """Insert missing batch dates into the date dimension and return the new rows, one per day."""
    table = warehouse.target(DATE_DIM)
    new_rows = dimensions.find_new_dates(reports, table.read()).collect()
    new_dates = create_local_df(warehouse.spark, new_rows, DATE_DIM.ddl)
    if new_rows:
        table.append(new_dates.coalesce(1))
    return new_dates


def extend_regions(warehouse: Warehouse, reports: DataFrame) -> NewRegions:
    """Insert missing regions into the region dimension.

    Regions whose names exceed the column widths are written to ``overlong_regions`` instead.
    """
    table = warehouse.target(REGION_DIM)
    region_dim = table.read()
    is_overlong = is_too_long(NAME_WIDTHS)
    keyed = dimensions.assign_surrogate_keys(
        dimensions.find_new_regions(reports, region_dim), region_dim
    )
    new_regions, overlong_count = materialize_and_count(keyed, is_overlong)
    if overlong_count:
        overlong_table = warehouse.target(OVERLONG_REGIONS)
        overlong = new_regions.filter(is_overlong).select(OVERLONG_REGIONS.columns)
        overlong_table.append(
            null_safe_join(
                overlong, overlong_table.read(), REGION_NAME_COLUMNS, "left_anti"
            )
        )
    valid_regions = new_regions.filter(~is_overlong)
    inserts = valid_regions.select(REGION_DIM.columns)
    counts_by_date = count_rows_per_batch(valid_regions, "first_seen")
    if counts_by_date:
        table.append(inserts)
    return NewRegions(inserts, counts_by_date, overlong_count)


def build_validated_facts(warehouse: Warehouse, reports: DataFrame) -> DataFrame:
    """Build facts from silver rows after checking that both foreign keys exist in the dimensions.

    Region keys are looked up once per distinct (country, province) pair. The rows are then joined
    to that lookup, which contains only the batch's regions.
    """
    region_dim, date_dim = (
        warehouse.target(spec).read() for spec in (REGION_DIM, DATE_DIM)
    )
    keyed = dimensions.with_region_key(
        reports.select(*REGION_NAME_COLUMNS).distinct(), region_dim
    )
    (region_keys, missing_region_count), missing_date_count = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize_and_count(keyed, F.isnull("region_key")),
            lambda: len(dimensions.find_new_dates(reports, date_dim).collect()),
        ],
    )
    if missing_region_count or missing_date_count:
        raise ConstraintError(
            f"facts refer to {missing_region_count} regions and {missing_date_count} dates that aren't stored"
        )
    return dimensions.to_facts(
        null_safe_join(reports, region_keys, REGION_NAME_COLUMNS)
    )


def violates_constraints() -> Column:
    """Return whether a silver row has a null in a required column or a name too long for gold."""
    return has_null(SILVER.required) | is_too_long(NAME_WIDTHS)


def load_dimensions(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> tuple[list[LoadReport], DataFrame]:
    """Run the first load phase: validate the batches and insert the valid ones' dates and regions.

    A batch with an invalid row is marked ``REFUSED``, and a date without rows ``FAILED``. Silver is
    scanned once to build a summary per date and region, which all later steps use. Returns the load
    reports and a lookup from region names to dimension keys for the valid batches.
    """
    batches = warehouse.table(SILVER).read(dates).dropna(subset=BATCH_DATE)
    summary = batches.groupBy(BATCH_DATE, *REGION_NAME_COLUMNS).agg(
        F.count("*").alias("rows"), F.count_if(violates_constraints()).alias("unfit")
    )
    summary = materialize(
        dimensions.with_region_key(summary, warehouse.target(REGION_DIM).read())
    )
    is_new = F.isnull("region_key")
    batch_stats = summary.groupBy(BATCH_DATE).agg(
        F.sum("rows"), F.sum("unfit"), F.bool_or(is_new)
    )
    reports_by_date, has_new_regions = {
        day: LoadReport(day, 0, FAILED) for day in dates or ()
    }, False
    for day, row_count, invalid_count, batch_has_new_regions in batch_stats.collect():
        reports_by_date[day] = LoadReport(
            day, row_count, REFUSED if invalid_count else SUCCESS
        )
        has_new_regions |= batch_has_new_regions and not invalid_count
    reports = [reports_by_date[day] for day in sorted(reports_by_date)]

    valid_dates = _get_successful_dates(reports)
    summary = summary.filter(F.col(BATCH_DATE).isin(*map(date_literal, valid_dates)))
    dates_df = create_local_df(
        warehouse.spark, [(day,) for day in valid_dates], f"{BATCH_DATE} date"
    )
    existing_keys = summary.filter(~is_new).select(REGION_DIM.columns).distinct()
    no_new_regions = NewRegions(existing_keys.limit(0), {}, 0)
    new_dates, new_regions = run_concurrently(
        warehouse.spark,
        [
            lambda: {
                row.full_date for row in extend_dates(warehouse, dates_df).collect()
            },
            lambda: (
                extend_regions(warehouse, summary.filter(is_new))
                if has_new_regions
                else no_new_regions
            ),
        ],
    )
    updated_reports = [
        replace(
            report,
            date_dim_records=int(report.batch_date in new_dates),
            region_dim_records=new_regions.per_date.get(report.batch_date, 0),
        )
        for report in reports
    ]
    return updated_reports, existing_keys.union(new_regions.added)


def load_batches(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> list[LoadReport]:
    """Load the silver batches for the given dates (default: all): dimensions first, then facts.

    A fact with no matching region in the dimension fails the write before it commits.
    """
    reports, region_keys = load_dimensions(warehouse, dates)
    valid_dates = _get_successful_dates(reports)
    if not valid_dates:
        return reports
    keyed = null_safe_join(
        warehouse.table(SILVER).read(valid_dates),
        region_keys,
        REGION_NAME_COLUMNS,
        "left",
    )
    facts = enforce_not_null(dimensions.to_facts(keyed), ["region_key"], FACTS.name)
    rows_written = warehouse.table(FACTS).replace(facts, regroup=len(valid_dates) > 1)
    reports = [
        replace(r, fact_records=r.rows_read) if r.status == SUCCESS else r
        for r in reports
    ]
    if rows_written != sum(report.fact_records for report in reports):
        raise RuntimeError("silver changed while it was loaded; load its dates again")
    return reports


def load_batch(warehouse: Warehouse, batch_date: date | None = None) -> LoadReport:
    """Load one silver batch into the star schema, by default the latest."""
    batch_date = batch_date or warehouse.table(SILVER).newest_partition()
    if batch_date is None:
        return LoadReport(None, 0, FAILED)
    (report,) = load_batches(warehouse, [batch_date])
    return report


def _get_successful_dates(reports: list[LoadReport]) -> list[date]:
    return [report.batch_date for report in reports if report.status == SUCCESS]
