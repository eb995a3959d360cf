"""Bronze layer: ingest delivered files as typed rows, with the batch date from the file name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.errors import InvalidFileError
from casemart.operators.batches import count_rows_per_batch, stamp_batch
from casemart.plans.status import FAILED, REFUSED, SUCCESS
from casemart.schemas import BATCH_DATE, BRONZE, Field, TableSpec, make_fields
from casemart.session import materialize, run_concurrently
from casemart.sources import deliveries
from casemart.sources.landing import Delivery, LandingFolder
from casemart.sources.warehouse import Warehouse

QUARANTINE = TableSpec(
    "quarantined_lines",
    (
        Field("line_id", "bigint"),
        *make_fields("string", "file_name", "reason", "bad_column", "line_text"),
        Field(BATCH_DATE, "date", required=True),
    ),
    partition_by=BATCH_DATE,
)


@dataclass(frozen=True)
class IngestReport:
    """The result of ingesting one file.

    ``rows_loaded`` is counted in bronze after the write, and must equal ``rows_read``.
    """

    file_name: str
    rows_read: int
    rows_loaded: int
    verdict: str
    status: str

    @classmethod
    def of(cls, delivery: Delivery, rows_loaded: int) -> IngestReport:
        load_status = SUCCESS if rows_loaded == delivery.data_lines else FAILED
        status = load_status if delivery.accepted else REFUSED
        return cls(
            delivery.name, delivery.data_lines, rows_loaded, delivery.verdict, status
        )


@dataclass(frozen=True)
class SalvageReport:
    """Loaded and quarantined row counts for a file with malformed lines."""

    file_name: str
    rows_loaded: int
    rows_quarantined: int


def ingest(
    warehouse: Warehouse, landing: LandingFolder, audited: Sequence[Delivery]
) -> list[IngestReport]:
    """Load the deliveries that passed the audit, overwriting their date partitions in bronze."""
    accepted = [delivery for delivery in audited if delivery.accepted]
    row_counts = {}
    if accepted:
        bronze = warehouse.table(BRONZE)
        bronze.replace(landing.read(accepted), regroup=False)
        row_counts = count_rows_per_batch(
            bronze.read([delivery.batch_date for delivery in accepted])
        )
    return [
        IngestReport.of(delivery, row_counts.get(delivery.batch_date, 0))
        for delivery in audited
    ]


def ingest_folder(warehouse: Warehouse, landing: LandingFolder) -> list[IngestReport]:
    """Load every valid file in the landing folder; a rejected file doesn't block the others."""
    return ingest(warehouse, landing, landing.audit())


def ingest_file(
    warehouse: Warehouse, landing: LandingFolder, file_name: str
) -> IngestReport:
    """Load one file, failing before anything is written if it is missing or invalid."""
    (report,) = ingest(warehouse, landing, [require_accepted(landing, file_name)])
    return report


def require_accepted(landing: LandingFolder, file_name: str) -> Delivery:
    """Audit one file; raise ``FileNotFoundError`` if missing or ``InvalidFileError`` if invalid."""
    (delivery,) = landing.audit([file_name])
    if not delivery.accepted:
        raise InvalidFileError(f"{file_name} is refused: {delivery.verdict}")
    return delivery


def get_latest_accepted(landing: LandingFolder) -> Delivery:
    """Return the accepted delivery with the latest date. Older files aren't read."""
    for name in reversed(landing.names_by_date().values()):
        (delivery,) = landing.audit([name])
        if delivery.accepted:
            return delivery
    raise FileNotFoundError(f"{landing.path} holds no acceptable file")


def ingest_with_quarantine(
    warehouse: Warehouse, file_metadata: DataFrame, lines: DataFrame
) -> list[SalvageReport]:
    """Load valid lines into bronze and invalid lines into the quarantine table.

    Only files with a valid name and header are used. Their date partitions are overwritten in both
    tables, so loading a corrected file also clears its quarantined lines.
    """
    valid_files = file_metadata.dropna(subset=["batch_date", "columns"])
    is_invalid = F.col("reason").isNotNull()
    parsed = materialize(
        deliveries.data_lines(valid_files, lines)
        .transform(deliveries.split_lines)
        .transform(deliveries.judge_lines)
        .transform(deliveries.convert_values)
        .transform(stamp_batch, F.col("batch_date"))
        .withColumn("line_text", F.when(is_invalid, F.col("line_text")))
        .select(*dict.fromkeys(BRONZE.columns + QUARANTINE.columns))
    )
    names_by_date = dict(valid_files.select("batch_date", "file_name").collect())

    def overwrite_partitions(spec: TableSpec, condition: Column) -> dict:
        return warehouse.table(spec).restate(
            parsed.filter(condition).select(spec.columns), names_by_date
        )

    loaded_counts, quarantined_counts = run_concurrently(
        warehouse.spark,
        [
            lambda: overwrite_partitions(BRONZE, ~is_invalid),
            lambda: overwrite_partitions(QUARANTINE, is_invalid),
        ],
    )
    return [
        SalvageReport(name, loaded_counts.get(day, 0), quarantined_counts.get(day, 0))
        for day, name in sorted(names_by_date.items())
    ]
