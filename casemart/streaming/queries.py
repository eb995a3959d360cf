"""Replay stored data through the streaming jobs.

Each function streams a table from the warehouse at ``warehouse_dir`` through one job in chunks,
restarting the job between chunks, and returns the output that the job wrote to a sandbox.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemart.functions.dates import date_key
from casemart.operators.batches import count_rows_per_batch
from casemart.operators.joins import null_safe_join, union_all
from casemart.reports import star
from casemart.schemas import (
    BATCH_DATE,
    BRONZE,
    COUNTS,
    DATE_DIM,
    DIMENSIONS,
    FACT_KEYS,
    FACTS,
    REGION_DIM,
    REGION_NAME_COLUMNS,
    SILVER,
    STAGED_FACTS,
)
from casemart.sources.archive import LINES_PER_PART, restore_deliveries
from casemart.sources.landing import LandingFolder
from casemart.sources.warehouse import Warehouse
from casemart.streaming import loads, views
from casemart.streaming.runtime import deliver, replay_as_stream


def file_arrival_stream(
    spark: SparkSession,
    warehouse_dir: str,
    instalments: int = 3,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Replay deliveries into a watched landing folder; return row counts per date and layer."""
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox()
    pending_files = restore_deliveries(source, lines_per_part).entries()

    def start_ingestion(input_dir: str, checkpoint: str) -> StreamingQuery:
        return loads.watch_landing(sandbox, LandingFolder(spark, input_dir), checkpoint)

    deliver(
        spark,
        [pending_files[i::instalments] for i in range(instalments)],
        start_ingestion,
    )
    bronze, silver = (
        sandbox.read(spec).groupBy(BATCH_DATE).agg(F.count("*").alias(name))
        for spec, name in ((BRONZE, "bronze_rows"), (SILVER, "silver_rows"))
    )
    gold = star.summarize_by_date(sandbox.read(FACTS)).select(
        "date_key",
        F.col("records").alias("fact_rows"),
        "regions",
        F.col("confirmed").alias("total_confirmed"),
        F.col("deaths").alias("total_deaths"),
    )
    keyed_bronze = bronze.withColumn("date_key", date_key(F.col(BATCH_DATE)))
    layer_counts = keyed_bronze.join(silver, BATCH_DATE, "left").join(
        gold, "date_key", "left"
    )
    return layer_counts.drop("date_key").fillna(0)


def stream_silver_cleanse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Stream bronze rows through the cleansing job and return the silver table."""
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox()
    replay_as_stream(
        source.read(BRONZE), BRONZE, partial(loads.cleanse_reports, sandbox)
    )
    return sandbox.read(SILVER)


def stream_gold_load(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Stream silver rows into a star schema with an empty fact table and return its totals.

    ``stored_key`` is the region's key if the region existed before the stream started.
    """
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox(copy=DIMENSIONS)
    replay_as_stream(source.read(SILVER), SILVER, partial(loads.load_star, sandbox))
    regions = star.with_stored_key(sandbox.read(REGION_DIM), source.read(REGION_DIM))
    totals = star.aggregate_by_region_date(sandbox.read(FACTS))
    return star.join_dimensions(totals, regions, sandbox.read(DATE_DIM)).select(
        "date_key", *REGION_NAME_COLUMNS, "stored_key", "records", "confirmed", "deaths"
    )


def stream_deduplicate(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Deduplicate a stream of bronze rows and return the output table."""
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox()
    replay_as_stream(source.read(BRONZE), BRONZE, partial(loads.pass_distinct, sandbox))
    return sandbox.read(loads.DISTINCT_REPORTS)


def stream_fact_upsert(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Upsert a stream of staged facts; return old and new totals per corrected region and date."""
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox(branch=[FACTS], share=DIMENSIONS)
    replay_as_stream(
        source.read(STAGED_FACTS),
        STAGED_FACTS,
        partial(loads.apply_corrections, sandbox),
    )
    delivered = sandbox.read(loads.DELIVERED_FACTS)
    corrected_keys = delivered.groupBy(*FACT_KEYS).agg(
        F.max("staged_at").alias("staged_at")
    )
    dates = count_rows_per_batch(delivered, "date_key")
    current, previous = (
        warehouse.table(FACTS).read(dates) for warehouse in (sandbox, source)
    )
    current = current.select(*FACT_KEYS, F.lit(1).alias("records"), *COUNTS)
    previous = previous.select(
        *FACT_KEYS, F.col("confirmed").alias("previous_confirmed")
    )
    combined = null_safe_join(union_all([current, previous]), corrected_keys, FACT_KEYS)
    return combined.groupBy(*corrected_keys.columns).agg(
        *star.sum_columns("records", *COUNTS, "previous_confirmed")
    )


def stream_daily_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Incrementally aggregate a stream of facts and return the totals per date and country."""
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox(share=[REGION_DIM])
    replay_as_stream(source.read(FACTS), FACTS, partial(views.maintain_totals, sandbox))
    return sandbox.read(views.LIVE_TOTALS).drop("last_load", "month_key")


def stream_quality_monitor(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Stream bronze rows and return per-batch metrics on the rows that cleansing rejects."""
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox()
    replay_as_stream(
        source.read(BRONZE), BRONZE, partial(views.monitor_quality, sandbox)
    )
    return sandbox.read(views.QUALITY_METRICS)


def stream_latest_reports(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Stream bronze rows and return the latest report for each location."""
    source = Warehouse(spark, warehouse_dir)
    sandbox = source.sandbox()
    replay_as_stream(
        source.read(BRONZE), BRONZE, partial(views.maintain_current_figures, sandbox)
    )
    return sandbox.read(views.LATEST_REPORTS).drop("bucket")
