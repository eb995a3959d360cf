"""Queries that move the data at ``warehouse_dir`` through files, the catalog and databases."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.values import all_of, is_finite
from casemart.operators.joins import union_all
from casemart.operators.reshape import aggregate_per_column
from casemart.schemas import BATCH_DATE, LAYER_TABLES, LAYERS, RATES, SILVER
from casemart.session import create_local_df, materialize
from casemart.sources import catalog
from casemart.sources.archive import restore_deliveries
from casemart.sources.database import Database, Keys
from casemart.sources.warehouse import Warehouse, read_table

log = logging.getLogger(__name__)

LATEST_SILVER_BATCH = """
SELECT *, ingested_at AS max_date
FROM silver_reports
WHERE ingested_at = (SELECT max(ingested_at) FROM silver_reports)
"""


def csv_scan(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Restore the landing folder and read all accepted files with their fields as strings."""
    landing = restore_deliveries(Warehouse(spark, warehouse_dir))
    return landing.scan([delivery for delivery in landing.audit() if delivery.accepted])


def input_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the data line count and verdict of each dated file in the restored landing folder."""
    deliveries = restore_deliveries(Warehouse(spark, warehouse_dir)).audit()
    rows = [
        (d.name, d.batch_date, d.data_lines, d.verdict)
        for d in deliveries
        if d.batch_date
    ]
    ddl = "file_name string, batch_date date, data_lines bigint, verdict string"
    return create_local_df(spark, rows, ddl)


def sql_source(
    spark: SparkSession, warehouse_dir: str, query: str = LATEST_SILVER_BATCH
) -> DataFrame:
    """Run a read-only SQL query on the layer tables; defaults to the latest silver batch."""
    return catalog.run_sql(Warehouse(spark, warehouse_dir), query)


def warehouse_bootstrap(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Register and populate a new warehouse's layer tables, then count non-nulls per column.

    The temporary schemas get a unique prefix and are dropped once the counts are materialized.
    """
    source = Warehouse(spark, warehouse_dir)
    target = source.sandbox()
    prefix = f"trial_{uuid.uuid4().hex}_"
    try:
        catalog.register_layer_tables(target, prefix)
        target.copy_from(source, LAYER_TABLES)
        table_names = catalog.register_layer_tables(target, prefix)
        count_dfs = [
            aggregate_per_column(
                spark.table(table_names[spec]),
                spec.columns,
                lambda name: {"row_count": F.count("*"), "non_null": F.count(name)},
            ).select(
                F.lit(layer).alias("layer"), F.lit(spec.name).alias("table_name"), "*"
            )
            for layer, specs in LAYERS.items()
            for spec in specs
        ]
        return materialize(union_all(count_dfs))
    finally:
        for layer in LAYERS:
            spark.sql(
                f"DROP SCHEMA IF EXISTS {catalog.schema_name(layer, prefix)} CASCADE"
            )


def database_exchange(
    spark: SparkSession,
    warehouse_dir: str,
    database: Database | None = None,
    schema: str = "silver",
    table: str | None = None,
) -> DataFrame:
    """Append the silver rows to a database table, then read it back and aggregate it.

    Rows with a non-finite rate are excluded, since many databases cannot store those values. By
    default the rows are written to a new table in the session's database.
    """
    database = database or Database.of_session(spark)
    table = table or f"reports_{uuid.uuid4().hex[:20]}"
    reports_df = read_table(spark, warehouse_dir, SILVER)
    valid_df = reports_df.filter(all_of(is_finite(name) for name in RATES))
    database.create_table(SILVER, schema, table, Keys(indexed=BATCH_DATE))
    log.info(
        "%d rows written to %s.%s",
        database.append(valid_df, schema, table),
        schema,
        table,
    )
    return (
        database.read_table(SILVER.columns, schema, table, split_on=BATCH_DATE)
        .groupBy(BATCH_DATE, "country_region")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("province_state").isNull()).alias("null_provinces"),
            F.sum("confirmed").alias("total_confirmed"),
            F.sum("deaths").alias("total_deaths"),
            F.max("incident_rate").alias("max_incident_rate"),
        )
    )
