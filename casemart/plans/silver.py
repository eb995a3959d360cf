"""Silver layer: drop bronze rows with missing or negative values and standardize region names."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.errors import ConstraintError
from casemart.functions.text import title_case
from casemart.functions.values import any_of
from casemart.operators.cleanse import CleaningRules
from casemart.operators.constraints import has_null
from casemart.plans.status import FAILED, REFUSED, SUCCESS
from casemart.schemas import (
    BATCH_DATE,
    BRONZE,
    MEASURES,
    SILVER,
    TableSpec,
    make_fields,
    get_unconstrained_fields,
)
from casemart.sources.warehouse import Warehouse

REPORT_RULES = CleaningRules(
    removed=("fips", "admin2", "last_update", "lat", "long_", "combined_key"),
    required=(BATCH_DATE, "country_region", *MEASURES),
    not_negative=("deaths", "confirmed", "recovered", "active", "incident_rate"),
    title_cased=("province_state", "country_region"),
    with_placeholders=("province_state",),
)

REJECTED_REPORTS = TableSpec(
    "rejected_reports",
    (
        *get_unconstrained_fields(BRONZE),
        *make_fields("string", "rule", "failed_column", required=True),
    ),
    partition_by=BATCH_DATE,
)


@dataclass(frozen=True)
class CleanseReport:
    """Row counts and status from cleaning one batch.

    The status is ``FAILED`` if the batch has no valid rows, and ``REFUSED`` if a cleaned name
    exceeds its silver column width.
    """

    batch_date: date | None
    rows_read: int
    rows_kept: int
    rows_removed: int
    status: str

    @classmethod
    def of(
        cls, batch_date: date | None, rows_read: int, rows_kept: int
    ) -> CleanseReport:
        return cls(
            batch_date,
            rows_read,
            rows_kept,
            rows_read - rows_kept,
            SUCCESS if rows_kept else FAILED,
        )


def check_batches(
    warehouse: Warehouse,
    dates: Collection[date] | None = None,
    rules: CleaningRules = REPORT_RULES,
) -> list[CleanseReport]:
    """Validate the given bronze batches (default: all) in one scan and return a report for each.

    Nothing is written. Raises ``ConstraintError`` if a row passes the cleaning rules but has a
    null in a required silver column.
    """
    bronze_df = warehouse.table(BRONZE).read(dates).dropna(subset=BATCH_DATE)
    is_valid = rules.keeps(bronze_df)
    conditions = (
        is_valid,
        is_valid & has_null(SILVER.required),
        is_valid & _exceeds_silver_widths(),
    )
    counts_df = bronze_df.groupBy(BATCH_DATE).agg(
        F.count("*"), *map(F.count_if, conditions)
    )
    reports = {day: CleanseReport.of(day, 0, 0) for day in dates or ()}
    for (
        day,
        rows_read,
        rows_kept,
        rows_incomplete,
        rows_too_long,
    ) in counts_df.collect():
        if rows_incomplete:
            raise ConstraintError(
                f"{rows_incomplete} clean rows of {day} lack a required value"
            )
        report = CleanseReport.of(day, rows_read, rows_kept)
        reports[day] = replace(report, status=REFUSED) if rows_too_long else report
    return [reports[day] for day in sorted(reports)]


def write_batches(
    warehouse: Warehouse,
    checked: Sequence[CleanseReport],
    rules: CleaningRules = REPORT_RULES,
) -> list[date]:
    """Clean the batches that passed validation, write them to silver and return their dates."""
    bronze_table = warehouse.table(BRONZE)
    valid_dates = [report.batch_date for report in checked if report.status == SUCCESS]
    if valid_dates:
        needs_repartition = len(valid_dates) > 1 and not bronze_table.is_partitioned()
        warehouse.table(SILVER).replace(
            rules.apply(bronze_table.read(valid_dates)), regroup=needs_repartition
        )
    return valid_dates


def cleanse_batches(
    warehouse: Warehouse,
    dates: Collection[date] | None = None,
    rules: CleaningRules = REPORT_RULES,
) -> list[CleanseReport]:
    """Clean the given bronze batches (default: all) and overwrite their silver partitions.

    A failed or refused batch leaves its partition unchanged.
    """
    reports = check_batches(warehouse, dates, rules)
    write_batches(warehouse, reports, rules)
    return reports


def cleanse_batch(
    warehouse: Warehouse, batch_date: date | None = None
) -> CleanseReport:
    """Clean one bronze batch (default: latest) and write it to silver."""
    batch_date = batch_date or warehouse.table(BRONZE).newest_partition()
    if batch_date is None:
        return CleanseReport.of(None, 0, 0)
    (report,) = cleanse_batches(warehouse, [batch_date])
    return report


def get_rejected_rows(reports_df: DataFrame) -> DataFrame:
    """Return rejected rows with all input columns, plus the first failed ``rule`` and column."""
    rejected_df = reports_df.filter(~REPORT_RULES.keeps(reports_df))
    annotated_df = rejected_df.withColumn(
        "failure", REPORT_RULES.first_failure(reports_df)
    )
    return annotated_df.select(*reports_df.columns, "failure.*")


def record_rejections(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> int:
    """Write the rejected rows of the given bronze batches (default: all) and return their count."""
    rejected_df = get_rejected_rows(warehouse.table(BRONZE).read(dates))
    return warehouse.table(REJECTED_REPORTS).refresh(rejected_df, dates)


def _exceeds_silver_widths() -> Column:
    """Return a condition that is true if a title-cased name exceeds its silver column width.

    Title casing at most triples a string's length, so a cheap length check skips it for most rows.
    """
    return any_of(
        (F.length(name) * 3 > width) & (F.length(title_case(F.col(name))) > width)
        for name, width in SILVER.widths.items()
    )
