"""Daily country summary tables that serve dashboards without scanning the fact table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.dates import date_key_of
from casemart.operators.profiling import SKETCH_BITS
from casemart.reports import star
from casemart.schemas import (
    COUNTS,
    DATE_DIM,
    FACTS,
    REGION_DIM,
    Field,
    TableSpec,
    make_fields,
)
from casemart.session import materialize
from casemart.sources.warehouse import Warehouse

_COUNTRY_DAY_FIELDS = (
    Field("full_date", "date", required=True),
    Field("country_region", "string", required=True),
)

COUNTRY_TOTALS = TableSpec(
    "country_daily_totals",
    (
        *_COUNTRY_DAY_FIELDS,
        *make_fields("bigint", "regions", *COUNTS),
        *make_fields("double", "fatality_pct", "world_share"),
    ),
    partition_by="full_date",
)

COUNTRY_COVERAGE = TableSpec(
    "country_coverage",
    (
        *_COUNTRY_DAY_FIELDS,
        Field("records", "bigint"),
        Field("region_sketch", "binary"),
    ),
    partition_by="full_date",
)


def store_country_totals(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> int:
    """Refresh the dashboard totals for the given dates (all dates by default)."""
    facts = _read_facts(warehouse, dates)
    totals = star.aggregate_country_totals(
        facts, warehouse.read(REGION_DIM), warehouse.read(DATE_DIM)
    )
    return warehouse.table(COUNTRY_TOTALS).refresh(
        star.with_percentage_metrics(materialize(totals)), dates
    )


def store_coverage(warehouse: Warehouse, dates: Collection[date] | None = None) -> int:
    """Refresh each country's fact count and region theta sketch for ``dates`` (all by default)."""
    totals = star.aggregate_by_region_date(_read_facts(warehouse, dates))
    sketch = F.theta_sketch_agg(F.xxhash64("region_key"), SKETCH_BITS)
    summaries = (
        star.join_dimensions(
            totals, warehouse.read(REGION_DIM), warehouse.read(DATE_DIM)
        )
        .groupBy("full_date", "country_region")
        .agg(*star.sum_columns("records"), sketch.alias("region_sketch"))
    )
    return warehouse.table(COUNTRY_COVERAGE).refresh(materialize(summaries), dates)


def estimate_rolling_coverage(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct reporting regions over a trailing window, per country and date with facts."""
    age = F.col("age")
    region_estimate = F.theta_sketch_estimate(
        F.theta_union_agg("region_sketch", SKETCH_BITS)
    )
    return (
        summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy("country_region", F.date_add("full_date", age).alias("full_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("records"))).alias("records"),
            region_estimate.alias(f"regions_{days}d"),
        )
        .dropna(subset="records")
    )


def _read_facts(warehouse: Warehouse, dates: Collection[date] | None) -> DataFrame:
    return warehouse.table(FACTS).read(
        None if dates is None else list(map(date_key_of, dates))
    )
