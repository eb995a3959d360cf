"""Location-level tables, keyed by the bronze ``combined_key`` column."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.dates import date_literal
from casemart.functions.values import nan_as_null
from casemart.operators.batches import count_rows_per_batch
from casemart.operators.constraints import has_null
from casemart.operators.ranking import get_top_row_per_group
from casemart.schemas import (
    BATCH_DATE,
    BRONZE,
    COUNTS,
    Field,
    TableSpec,
    get_unconstrained_fields,
)
from casemart.session import materialize
from casemart.sources.warehouse import Warehouse

LOCATION_KEY = "combined_key"
LOCATION_DAY_KEYS = (BATCH_DATE, LOCATION_KEY)
TRACKED_COLUMNS = ("fips", "lat", "long_")


def _bronze_fields(names: Sequence[str]) -> tuple[Field, ...]:
    return tuple(Field(name, BRONZE.types[name]) for name in names)


DEDUPLICATED_REPORTS = TableSpec(
    "deduplicated_reports",
    (*get_unconstrained_fields(BRONZE), Field("copies", "bigint", required=True)),
    partition_by=BATCH_DATE,
)

LOCATION_SNAPSHOTS = TableSpec(
    "location_sightings",
    _bronze_fields((LOCATION_KEY, "last_update", *TRACKED_COLUMNS, BATCH_DATE)),
    partition_by=BATCH_DATE,
)

LOCATION_HISTORY = TableSpec(
    "location_history",
    (
        Field(LOCATION_KEY, "string", required=True),
        Field("version", "int", required=True),
        *_bronze_fields(TRACKED_COLUMNS),
        Field("valid_from", "date", required=True),
        Field("valid_to", "date"),
    ),
)


def deduplicate(reports_df: DataFrame) -> DataFrame:
    """Keep the latest report per location and date, with the group's row count in ``copies``.

    Ties are broken by the highest case counts. Rows with a null date or location key cannot be
    matched and are all retained.
    """
    has_null_key = has_null(LOCATION_DAY_KEYS)
    order_columns = ("last_update", *COUNTS)
    latest_df = get_top_row_per_group(
        reports_df.filter(~has_null_key),
        LOCATION_DAY_KEYS,
        order_columns,
        count_as="copies",
    )
    return latest_df.unionByName(
        reports_df.filter(has_null_key).withColumn("copies", F.lit(1))
    )


def store_deduplicated(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> int:
    """Write a deduplicated copy of the given bronze batches (default: all).

    Removes both repeated loads and superseded same-day reports.
    """
    deduplicated_df = deduplicate(warehouse.table(BRONZE).read(dates))
    return warehouse.table(DEDUPLICATED_REPORTS).refresh(deduplicated_df, dates)


def build_daily_snapshots(reports_df: DataFrame) -> DataFrame:
    """Return the latest FIPS code and coordinates for each location and date."""
    columns = [
        nan_as_null(f.name, f.type).alias(f.name) for f in LOCATION_SNAPSHOTS.fields
    ]
    valid_df = reports_df.filter(~has_null(LOCATION_DAY_KEYS)).select(columns)
    return get_top_row_per_group(
        valid_df, LOCATION_DAY_KEYS, ("last_update", *TRACKED_COLUMNS)
    )


def build_scd2_versions(snapshots_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows, versioning each location on FIPS code or coordinate changes."""
    location_window = Window.partitionBy(LOCATION_KEY).orderBy(BATCH_DATE)
    tracked_values = F.struct(*TRACKED_COLUMNS)
    has_changed = ~tracked_values.eqNullSafe(
        F.lag(tracked_values).over(location_window)
    )
    version_starts_df = snapshots_df.withColumn("changed", has_changed).filter(
        "changed"
    )
    return version_starts_df.select(
        LOCATION_KEY,
        F.row_number().over(location_window).alias("version"),
        *TRACKED_COLUMNS,
        F.col(BATCH_DATE).alias("valid_from"),
        F.lead(BATCH_DATE).over(location_window).alias("valid_to"),
    )


def update_history(warehouse: Warehouse, reports_df: DataFrame) -> None:
    """Merge bronze batches into the location history. Batches may arrive in any order.

    A late-arriving batch can split an existing version, so the daily snapshots are stored too.
    """
    dates = count_rows_per_batch(reports_df).keys() - {None}
    if dates:
        incoming_df = reports_df.select(LOCATION_SNAPSHOTS.columns)
        snapshots_table = warehouse.table(LOCATION_SNAPSHOTS)
        snapshots_table.merge(
            lambda existing_df: build_daily_snapshots(
                existing_df.unionByName(incoming_df)
            ),
            dates,
        )
        _rebuild_versions(warehouse, min(dates))


def restate_history(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> None:
    """Recompute the history for the given dates (default: all) from current bronze data.

    Existing snapshots for those dates are replaced rather than merged.
    """
    snapshots_df = materialize(
        build_daily_snapshots(warehouse.table(BRONZE).read(dates))
    )
    warehouse.table(LOCATION_SNAPSHOTS).refresh(snapshots_df, dates)
    if dates is None:
        warehouse.table(LOCATION_HISTORY).overwrite(build_scd2_versions(snapshots_df))
    elif dates:
        _rebuild_versions(warehouse, min(dates))


def _rebuild_versions(warehouse: Warehouse, start_date: date) -> None:
    """Rebuild the SCD Type 2 versions from ``start_date`` onward.

    Older snapshots are not read, since the versions that began earlier already summarize them.
    """
    is_affected = F.col(BATCH_DATE) >= date_literal(start_date)
    affected_df = warehouse.target(LOCATION_SNAPSHOTS).read().filter(is_affected)

    def merge_versions(history_df: DataFrame) -> DataFrame:
        version_starts_df = history_df.select(
            LOCATION_KEY, *TRACKED_COLUMNS, F.col("valid_from").alias(BATCH_DATE)
        )
        return build_scd2_versions(
            version_starts_df.filter(~is_affected).unionByName(
                affected_df.select(version_starts_df.columns)
            )
        )

    warehouse.table(LOCATION_HISTORY).merge(merge_versions)
