"""Streaming materialized views: dashboard totals, quality metrics and latest reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemart.operators.batches import count_rows_per_batch
from casemart.operators.cleanse import drop_missing, drop_negatives
from casemart.operators.ranking import get_top_row_per_group
from casemart.quality.layers import count_rejections_by_rule
from casemart.reports.star import sum_columns, with_regions
from casemart.schemas import (
    BATCH_DATE,
    FACT_KEYS,
    REGION_DIM,
    Field,
    TableSpec,
    make_fields,
)
from casemart.session import materialize
from casemart.sources.warehouse import Warehouse
from casemart.streaming.runtime import start

_SUM_COLUMNS = ("records", "total_confirmed", "total_deaths")

LIVE_TOTALS = TableSpec(
    "live_totals",
    (
        Field("date_key", "bigint", required=True),
        Field("country_region", "string"),
        *make_fields("bigint", *_SUM_COLUMNS, "max_confirmed"),
        Field("last_load", "string"),
        Field("month_key", "bigint", required=True),
    ),
    partition_by="month_key",
)

QUALITY_METRICS = TableSpec(
    "quality_metrics",
    (
        Field(BATCH_DATE, "date"),
        *make_fields(
            "bigint", "rows_read", "dropped_missing", "dropped_negative", "rows_kept"
        ),
        Field("loss_share", "double"),
        Field("newest_update", "timestamp_ntz"),
    ),
)

LATEST_REPORTS = TableSpec(
    "current_figures",
    (
        Field("combined_key", "string", required=True),
        Field(BATCH_DATE, "date", required=True),
        Field("last_update", "timestamp_ntz"),
        *make_fields("int", "confirmed", "deaths", required=True),
        *make_fields("bigint", "reports", "bucket", required=True),
    ),
    partition_by="bucket",
)

# Number of hash partitions in LATEST_REPORTS. An upsert rewrites only the affected partitions.
LABEL_BUCKETS = 16


def maintain_totals(
    warehouse: Warehouse,
    facts: DataFrame,
    checkpoint: str,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Incrementally update totals per date and country from a stream of facts.

    The target table holds the state. Each micro-batch is pre-aggregated by region before the
    dimension join, so a skewed region contributes one row per date, and is then merged into the
    stored totals. Each total records the last load applied, which makes retries idempotent.
    """
    table = warehouse.table(LIVE_TOTALS)
    keys = ("month_key", "date_key", "country_region")
    agg_exprs = (
        *sum_columns(*_SUM_COLUMNS),
        F.max("max_confirmed").alias("max_confirmed"),
    )

    def update_totals(batch_df: DataFrame, load_id: str) -> None:
        region_totals = batch_df.groupBy(*FACT_KEYS).agg(
            F.count("*").alias("records"),
            F.sum("confirmed").alias("total_confirmed"),
            F.sum("deaths").alias("total_deaths"),
            F.max("confirmed").alias("max_confirmed"),
        )
        enriched = with_regions(region_totals, warehouse.read(REGION_DIM), "left")
        with_month_key = enriched.withColumn("month_key", F.expr("date_key div 100"))
        batch_totals = materialize(with_month_key.groupBy(*keys).agg(*agg_exprs))

        def merge_totals(stored: DataFrame) -> DataFrame:
            applied = (
                stored.filter(F.col("last_load") == load_id)
                .select("month_key")
                .distinct()
            )
            pending = batch_totals.join(applied, "month_key", "left_anti")
            totals = (
                stored.drop("last_load")
                .unionByName(pending)
                .groupBy(*keys)
                .agg(*agg_exprs)
            )
            return totals.withColumn("last_load", F.lit(load_id))

        table.merge(merge_totals, count_rows_per_batch(batch_totals, "month_key"))

    return start(facts, update_totals, checkpoint, poll_seconds)


def monitor_quality(
    warehouse: Warehouse,
    raw: DataFrame,
    checkpoint: str,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Track how many rows cleansing rejects from each batch. State holds one row per day."""
    table = warehouse.table(QUALITY_METRICS)

    def publish(metrics: DataFrame, _load_id: str) -> None:
        table.overwrite(metrics.repartition(1))

    reject_counts = count_rejections_by_rule(raw)
    return start(
        reject_counts, publish, checkpoint, poll_seconds, "complete", state_partitions=4
    )


def maintain_current_figures(
    warehouse: Warehouse,
    raw: DataFrame,
    checkpoint: str,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Upsert the latest report per location; a late, older report only increments ``reports``."""
    table = warehouse.table(LATEST_REPORTS)
    order_by = (BATCH_DATE, "last_update", "confirmed", "deaths")
    valid_df = (
        raw.select("combined_key", *order_by)
        .transform(drop_missing, ["combined_key", BATCH_DATE])
        .transform(drop_negatives, ["confirmed", "deaths"])
    )
    latest_df = get_top_row_per_group(
        valid_df, ["combined_key"], order_by, count_as="reports"
    )

    def upsert(updates_df: DataFrame, _load_id: str) -> None:
        bucket = F.pmod(F.xxhash64("combined_key"), LABEL_BUCKETS)
        table.upsert(
            materialize(updates_df.withColumn("bucket", bucket)), ["combined_key"]
        )

    return start(latest_df, upsert, checkpoint, poll_seconds, output_mode="update")
