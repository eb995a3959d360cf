"""Streaming loads into the same tables that the batch jobs write.

Each function starts a query that resumes from its checkpoint without losing or duplicating rows. No
watermark is set, so late-arriving rows are always loaded.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemart.operators.batches import count_rows_per_batch
from casemart.operators.constraints import is_too_long
from casemart.operators.joins import broadcast_if_small, null_safe_join
from casemart.plans import corrections, gold, runs
from casemart.plans.silver import REPORT_RULES
from casemart.schemas import (
    BATCH_DATE,
    BRONZE,
    FACT_KEYS,
    FACTS,
    SILVER,
    STAGED_FACTS,
    TableSpec,
    get_unconstrained_fields,
)
from casemart.session import materialize, materialize_and_count, run_concurrently
from casemart.sources.landing import LandingFolder
from casemart.sources.warehouse import Warehouse
from casemart.streaming.runtime import READ_ALL_FILES_OPTIONS, start

QUARANTINED_REPORTS = TableSpec("unfit_reports", get_unconstrained_fields(SILVER))
DISTINCT_REPORTS = TableSpec(
    "distinct_reports", get_unconstrained_fields(BRONZE), partition_by=BATCH_DATE
)
DELIVERED_FACTS = TableSpec(
    "delivered_facts", STAGED_FACTS.fields, partition_by="date_key"
)


def watch_landing(
    warehouse: Warehouse,
    landing: LandingFolder,
    checkpoint: str,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Load each new file in the landing folder through bronze, silver and gold once.

    The stream carries only paths; the files are read in parallel splits by the batch load, which
    overwrites whole date partitions and so is idempotent. Every file, accepted or rejected, gets a
    row in the run log. Deliveries must be moved in atomically, and a corrected one is loaded with
    a daily run.
    """
    spark = warehouse.spark
    run_log = warehouse.target(runs.RUN_LOG)

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        names = {landing.delivery_of(row.path) for row in batch_df.collect()}
        # A zero-byte file triggers a micro-batch but produces no row in it.
        if empty_files := landing.names_without_bytes():
            logged_df = (
                run_log.read()
                .select("file_name")
                .filter(F.col("file_name").isin(empty_files))
            )
            names |= empty_files - {
                row.file_name for row in logged_df.distinct().collect()
            }
        reports = runs.load_deliveries(warehouse, landing, landing.audit(names))
        runs.record_runs(warehouse, reports, load_id)

    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = spark.readStream.load(
        landing.path, "binaryFile", schema, **READ_ALL_FILES_OPTIONS
    )
    return start(files_df.select("path"), load_batch, checkpoint, poll_seconds)


def cleanse_reports(
    warehouse: Warehouse,
    raw: DataFrame,
    checkpoint: str,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Cleanse a stream of bronze rows into silver, quarantining rows that exceed length limits."""
    too_long = is_too_long(SILVER.widths)

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        warehouse.table(SILVER).append_once(
            _quarantine_invalid_rows(warehouse, batch_df, too_long, load_id), load_id
        )

    return start(REPORT_RULES.apply(raw), append_batch, checkpoint, poll_seconds)


def load_star(
    warehouse: Warehouse,
    clean: DataFrame,
    checkpoint: str,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Stream silver rows into the star schema, quarantining rows that violate gold constraints."""

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        valid_df = _quarantine_invalid_rows(
            warehouse, batch_df, gold.violates_constraints(), load_id
        )
        dimension_loaders = (gold.extend_dates, gold.extend_regions)
        run_concurrently(
            warehouse.spark,
            [partial(loader, warehouse, valid_df) for loader in dimension_loaders],
        )
        warehouse.table(FACTS).append_once(
            gold.build_validated_facts(warehouse, valid_df), load_id
        )

    return start(clean, load_batch, checkpoint, poll_seconds)


def pass_distinct(
    warehouse: Warehouse,
    raw: DataFrame,
    checkpoint: str,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Deduplicate a stream of bronze rows, however far apart the duplicates arrive.

    Duplicates may arrive at any time, so streaming state would grow as large as the table. Each
    micro-batch is anti-joined against the table instead. Duplicates share a date, so only the
    affected partitions are read, and only rows whose hash matches an incoming row are compared in
    full. Duplicates within a micro-batch are combined map-side, before the shuffle.
    """
    table = warehouse.target(DISTINCT_REPORTS)
    row_hash = F.xxhash64(*BRONZE.columns)

    def append_new_rows(batch_df: DataFrame, load_id: str) -> None:
        partition_counts = count_rows_per_batch(batch_df)
        hashes_df = broadcast_if_small(
            batch_df.select(row_hash.alias("content")), sum(partition_counts.values())
        )
        candidates_df = table.read(partition_counts).join(
            hashes_df, row_hash == F.col("content"), "left_semi"
        )
        table.append_once(
            null_safe_join(
                batch_df.distinct(), candidates_df, BRONZE.columns, "left_anti"
            ),
            load_id,
        )

    return start(raw, append_new_rows, checkpoint, poll_seconds)


def apply_corrections(
    warehouse: Warehouse,
    staged: DataFrame,
    checkpoint: str,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Upsert a stream of staged facts into the fact table, keeping the latest delivery per key.

    Deliveries may span micro-batches and arrive out of order. All valid rows are therefore logged,
    and each region and date that a micro-batch touches is recomputed from the log.
    """
    delivery_log = warehouse.target(DELIVERED_FACTS)

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        valid_df, _ = corrections.quarantine_invalid_facts(
            warehouse, batch_df, STAGED_FACTS.columns, load_id
        )
        delivery_log.append_once(valid_df, load_id)
        partition_counts = count_rows_per_batch(valid_df, "date_key")
        keys_df = broadcast_if_small(
            valid_df.select(*FACT_KEYS), sum(partition_counts.values())
        )
        affected_df = null_safe_join(
            delivery_log.read(partition_counts), keys_df, FACT_KEYS, "left_semi"
        )
        latest_df = materialize(corrections.get_latest_deliveries(affected_df))
        warehouse.table(FACTS).upsert(latest_df.select(FACTS.columns), FACT_KEYS)

    return start(staged, upsert_batch, checkpoint, poll_seconds)


def _quarantine_invalid_rows(
    warehouse: Warehouse, df: DataFrame, is_invalid: Column, load_id: str
) -> DataFrame:
    """Append invalid silver rows to the quarantine table and return the valid rows."""
    df, invalid_count = materialize_and_count(df, is_invalid)
    if invalid_count:
        warehouse.table(QUARANTINED_REPORTS).append_once(df.filter(is_invalid), load_id)
    return df.filter(~is_invalid)
