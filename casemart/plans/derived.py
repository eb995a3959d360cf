"""Refresh the tables derived from the bronze and gold layers."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from casemart.plans import locations, runs, silver
from casemart.reports import summaries
from casemart.schemas import BRONZE, GOLD, LAYER_TABLES
from casemart.session import run_concurrently
from casemart.sources.landing import LandingFolder
from casemart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshReport:
    """The number of rows written to each date-partitioned table."""

    rejected_reports: int
    deduplicated_reports: int
    country_daily_totals: int
    country_coverage: int


def refresh(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> RefreshReport:
    """Recompute the derived tables and the location history for the given dates (default: all).

    Only those dates are read from bronze and the fact table. No stale rows remain: each table ends
    up the same as after a full rebuild.
    """
    warehouse.require([BRONZE, *GOLD])
    steps = (
        silver.record_rejections,
        locations.store_deduplicated,
        summaries.store_country_totals,
        summaries.store_coverage,
        locations.restate_history,
    )
    *row_counts, _ = run_concurrently(
        warehouse.spark, [partial(step, warehouse, dates) for step in steps]
    )
    return RefreshReport(*row_counts)


def restate_day(
    warehouse: Warehouse, landing: LandingFolder, day: date
) -> tuple[runs.RunReport, RefreshReport]:
    """Load a day's corrected file into the existing layers, then refresh that day's derived data.

    Nothing is written if a layer is absent or the file is missing or invalid. Both steps overwrite
    existing data, so it is safe to rerun after a failure at any point.
    """
    warehouse.require(LAYER_TABLES)
    return runs.run_day(warehouse, landing, day), refresh(warehouse, [day])
