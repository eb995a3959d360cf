"""Late-arriving and corrected facts: validate staged rows, then append or upsert them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.values import any_of, is_missing
from casemart.operators.batches import count_rows_per_batch
from casemart.operators.joins import flag_matches, with_group_aggregates
from casemart.schemas import (
    DATE_DIM,
    FACT_KEYS,
    FACTS,
    REGION_DIM,
    STAGED_FACTS,
    Field,
    TableSpec,
)
from casemart.session import materialize, materialize_and_count
from casemart.sources.warehouse import Warehouse

REJECTED_FACTS = TableSpec(
    "rejected_facts", (*STAGED_FACTS.fields, Field("reason", "string"))
)


@dataclass(frozen=True)
class AppendReport:
    """Appended row counts per date key, and the number of rejected rows."""

    appended: dict[int, int]
    rows_set_aside: int

    @property
    def rows_appended(self) -> int:
        return sum(self.appended.values())


def with_rejection_reason(
    staged: DataFrame,
    region_dim: DataFrame,
    date_dim: DataFrame,
    required: Sequence[str],
) -> DataFrame:
    """Add ``reason``: the first constraint that a staged row violates, or null if it is valid."""
    reason = (
        F.when(
            any_of(is_missing(name, STAGED_FACTS.types[name]) for name in required),
            "missing",
        )
        .when(
            F.col("region_key").isNotNull() & ~F.col("known_region"), "unknown_region"
        )
        .when(~F.col("known_date"), "unknown_date")
    )
    flagged = flag_matches(staged, region_dim, ["region_key"], "known_region")
    flagged = flag_matches(flagged, date_dim, ["date_key"], "known_date")
    return flagged.select(*staged.columns, reason.alias("reason"))


def quarantine_invalid_facts(
    warehouse: Warehouse, staged: DataFrame, required: Sequence[str], load_id: str
) -> tuple[DataFrame, int]:
    """Quarantine invalid rows with their reason; return the valid rows and the rejected count."""
    is_invalid = F.col("reason").isNotNull()
    flagged = with_rejection_reason(
        staged, warehouse.read(REGION_DIM), warehouse.read(DATE_DIM), required
    )
    flagged, rejected_count = materialize_and_count(flagged, is_invalid)
    if rejected_count:
        warehouse.table(REJECTED_FACTS).append_once(flagged.filter(is_invalid), load_id)
    return flagged.filter(~is_invalid).drop("reason"), rejected_count


def append_facts(warehouse: Warehouse, staged: DataFrame, load_id: str) -> AppendReport:
    """Append the valid staged rows by column name. Idempotent for a given ``load_id``."""
    valid_facts, rejected_count = quarantine_invalid_facts(
        warehouse, staged, FACTS.required, load_id
    )
    is_new_load = warehouse.table(FACTS).append_once(
        valid_facts.select(FACTS.columns), load_id
    )
    return AppendReport(
        count_rows_per_batch(valid_facts, "date_key") if is_new_load else {},
        rejected_count,
    )


def get_latest_deliveries(staged: DataFrame) -> DataFrame:
    """Return all rows with the latest ``staged_at`` for each region and date."""
    with_latest = with_group_aggregates(
        staged, FACT_KEYS, F.max("staged_at").alias("newest")
    )
    return with_latest.filter(F.col("staged_at") >= F.col("newest")).drop("newest")


def upsert_facts(warehouse: Warehouse, staged: DataFrame, load_id: str) -> DataFrame:
    """Upsert the latest valid delivery for each region and date; return the upserted rows."""
    valid_facts, _ = quarantine_invalid_facts(
        warehouse, staged, STAGED_FACTS.columns, load_id
    )
    corrections = materialize(get_latest_deliveries(valid_facts))
    warehouse.table(FACTS).upsert(corrections.select(FACTS.columns), FACT_KEYS)
    return corrections
