"""End-to-end pipeline runs: daily load, backfill and full rebuild from bronze."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casemart.errors import EmptyInputError
from casemart.plans import bronze, gold, silver
from casemart.plans.status import FAILED, REFUSED, SUCCESS
from casemart.schemas import DATE_DIM, FACTS, REGION_DIM, SILVER, TableSpec, make_fields
from casemart.session import create_local_df
from casemart.sources.landing import Delivery, LandingFolder
from casemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Pipeline metrics and status for one file. ``stopped_at`` names the failed stage, if any."""

    file_name: str
    rows_read: int
    rows_transformed: int
    rows_removed: int
    date_dim_records: int
    region_dim_records: int
    fact_records: int
    verified_count: int
    status: str
    verdict: str
    stopped_at: str | None


RUN_LOG = TableSpec(
    "run_log",
    (
        *make_fields("string", "file_name"),
        *make_fields("bigint", "rows_read", "rows_transformed", "rows_removed"),
        *make_fields(
            "bigint", "date_dim_records", "region_dim_records", "fact_records"
        ),
        *make_fields("bigint", "verified_count"),
        *make_fields("string", "status", "verdict", "stopped_at"),
    ),
)


@dataclass(frozen=True)
class RebuildReport:
    """Row counts written per table, and the batch dates that were not loaded to silver or gold."""

    rows_written: dict[str, int]
    empty_batches: list[date]
    refused_batches: list[date]


def load_deliveries(
    warehouse: Warehouse, landing: LandingFolder, deliveries: Sequence[Delivery]
) -> list[RunReport]:
    """Load audited deliveries through bronze, silver and gold, each under its own batch date.

    Each stage processes all dates together. A date that fails a stage skips the downstream layers,
    which keep their existing data for that date.
    """
    ingest_reports = bronze.ingest(warehouse, landing, deliveries)
    ingested_dates = [
        delivery.batch_date
        for delivery, report in zip(deliveries, ingest_reports)
        if report.status == SUCCESS
    ]
    cleanse_reports = {
        r.batch_date: r for r in silver.cleanse_batches(warehouse, ingested_dates)
    }
    cleansed_dates = [
        day for day, report in cleanse_reports.items() if report.status == SUCCESS
    ]
    load_reports = {
        r.batch_date: r for r in gold.load_batches(warehouse, cleansed_dates)
    }
    run_reports = [
        _build_run_report(
            report,
            cleanse_reports.get(delivery.batch_date),
            load_reports.get(delivery.batch_date),
        )
        for delivery, report in zip(deliveries, ingest_reports)
    ]
    for report in run_reports:
        log.info("%s", report)
    return run_reports


def run_day(
    warehouse: Warehouse, landing: LandingFolder, run_date: date | None = None
) -> RunReport:
    """Load one day's file (default: latest valid file) through all layers.

    A missing or refused file raises an error before anything is written.
    """
    if run_date:
        delivery = bronze.require_accepted(landing, landing.name_for(run_date))
    else:
        delivery = bronze.get_latest_accepted(landing)
    (report,) = load_deliveries(warehouse, landing, [delivery])
    return report


def backfill(
    warehouse: Warehouse,
    landing: LandingFolder,
    first: date | None = None,
    last: date | None = None,
) -> list[RunReport]:
    """Load pending files of any age in one run, optionally limited to an inclusive date range."""
    file_names = None
    if first or last:
        dated_files = landing.names_by_date().items()
        file_names = [
            name
            for day, name in dated_files
            if (first or date.min) <= day <= (last or date.max)
        ]
    return load_deliveries(warehouse, landing, landing.audit(file_names))


def record_runs(
    warehouse: Warehouse, reports: Sequence[RunReport], load_id: str
) -> None:
    """Append the reports from one load to the warehouse's run log."""
    warehouse.table(RUN_LOG).append_once(
        to_run_log_df(warehouse.spark, reports).coalesce(1), load_id
    )


def to_run_log_df(spark: SparkSession, reports: Sequence[RunReport]) -> DataFrame:
    """Convert run reports to a DataFrame with the run log schema."""
    return create_local_df(spark, map(astuple, reports), RUN_LOG.ddl)


def rebuild_star(warehouse: Warehouse) -> RebuildReport:
    """Truncate silver and gold and rebuild them from all bronze batches.

    Dates that are no longer in bronze are lost. Bronze is validated before truncating, and
    ``EmptyInputError`` is raised if it has no valid batch to replace the existing data. The fact
    table is truncated first to preserve referential integrity.
    """
    cleanse_reports = silver.check_batches(warehouse)
    has_rows = (not warehouse.target(spec).read().isEmpty() for spec in (SILVER, FACTS))
    if not any(report.status == SUCCESS for report in cleanse_reports) and any(
        has_rows
    ):
        raise EmptyInputError(
            "bronze holds no clean batch to rebuild the later layers from"
        )
    for spec in (FACTS, REGION_DIM, DATE_DIM, SILVER):
        warehouse.table(spec).truncate()
    load_reports = gold.load_batches(
        warehouse, silver.write_batches(warehouse, cleanse_reports)
    )
    return RebuildReport(
        rows_written={
            SILVER.name: sum(report.rows_kept for report in cleanse_reports),
            DATE_DIM.name: sum(report.date_dim_records for report in load_reports),
            REGION_DIM.name: sum(report.region_dim_records for report in load_reports),
            FACTS.name: sum(report.fact_records for report in load_reports),
        },
        empty_batches=[
            report.batch_date for report in cleanse_reports if report.status == FAILED
        ],
        refused_batches=sorted(
            r.batch_date
            for r in (*cleanse_reports, *load_reports)
            if r.status == REFUSED
        ),
    )


def _build_run_report(
    ingest_report: bronze.IngestReport,
    cleanse_report: silver.CleanseReport | None,
    load_report: gold.LoadReport | None,
) -> RunReport:
    if ingest_report.status == REFUSED:
        status, stopped_at = REFUSED, "landing"
    elif cleanse_report is None:
        status, stopped_at = FAILED, "bronze"
    elif load_report is None:
        status, stopped_at = FAILED, "silver"
    elif load_report.status != SUCCESS:
        status, stopped_at = FAILED, "gold"
    else:
        status, stopped_at = SUCCESS, None
    cleanse_report = cleanse_report or silver.CleanseReport.of(None, 0, 0)
    load_report = load_report or gold.LoadReport(None, 0, FAILED)
    return RunReport(
        file_name=ingest_report.file_name,
        rows_read=ingest_report.rows_read,
        rows_transformed=cleanse_report.rows_kept,
        rows_removed=cleanse_report.rows_removed,
        date_dim_records=load_report.date_dim_records,
        region_dim_records=load_report.region_dim_records,
        fact_records=load_report.fact_records,
        verified_count=ingest_report.rows_loaded,
        status=status,
        verdict=ingest_report.verdict,
        stopped_at=stopped_at,
    )
