"""SQL access to the warehouse: catalog tables for external tools and views for ad hoc queries."""

from __future__ import annotations

import re

from pyspark.errors import ParseException
from pyspark.sql import DataFrame

from casemart.functions.values import quoted
from casemart.schemas import LAYER_TABLES, LAYERS, TableSpec
from casemart.sources.storage import Storage
from casemart.sources.warehouse import Warehouse


def schema_name(layer: str, prefix: str = "") -> str:
    """Return a layer's quoted schema name. A prefix lets environments share a catalog."""
    return quoted(prefix + layer)


def register_layer_tables(
    warehouse: Warehouse, prefix: str = ""
) -> dict[TableSpec, str]:
    """Create the three layer schemas and five tables if missing; return the qualified table names.

    These are external tables over the warehouse directories, so rerunning loses no data. It also
    syncs newly loaded date partitions to the catalog.
    """
    spark = warehouse.spark
    storage = Storage(spark, warehouse.root)

    def prepare_location(folder: str) -> str:
        storage.make_folder(folder)
        escaped_path = (
            storage.absolute(folder).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"LOCATION '{escaped_path}'"

    table_names = {}
    for layer, specs in LAYERS.items():
        schema = schema_name(layer, prefix)
        schema_path = f"{warehouse.root}/_schemas/{layer}"
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} {prepare_location(schema_path)}"
        )
        for spec in specs:
            table_name = table_names[spec] = f"{schema}.{spec.name}"
            partition_clause = (
                f"PARTITIONED BY ({spec.partition_by})" if spec.partition_by else ""
            )
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({spec.ddl}) "
                f"USING parquet {partition_clause} {prepare_location(warehouse.table(spec).path)}"
            )
            if spec.partition_by:
                spark.sql(f"REPAIR TABLE {table_name} SYNC PARTITIONS")
            spark.catalog.refreshTable(table_name)
    return table_names


def run_sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a read-only query, registering the layer tables it references as temporary views."""
    tokens = set(re.findall(r"\w+", query.lower()))
    for spec in (spec for spec in LAYER_TABLES if spec.name in tokens):
        warehouse.read(spec).createOrReplaceTempView(spec.name)
    # Only queries are valid inside parentheses, so DDL and DML fail to parse instead of running.
    try:
        return warehouse.spark.sql(f"({query.strip().rstrip(';')}\n)")
    except ParseException as error:
        raise ValueError(
            f"not a valid read-only query: {error.getMessage()}"
        ) from error
