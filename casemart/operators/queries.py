"""Queries that apply individual operators to whole tables in the warehouse at ``warehouse_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators import cleanse
from casemart.operators.batches import get_latest_batch
from casemart.operators.cleanse import CleaningRules
from casemart.plans.silver import REPORT_RULES
from casemart.schemas import BATCH_DATE, BRONZE, FACTS, SILVER, STAGED_FACTS
from casemart.sources.warehouse import Warehouse, read_table

CUSTOMER_RULES = CleaningRules(
    removed=("c_nationkey",),
    required=("c_name", "c_acctbal"),
    not_negative=("c_acctbal",),
    title_cased=("c_name", "c_mktsegment"),
    with_placeholders=("c_mktsegment",),
)


def configurable_cleanse(
    spark: SparkSession,
    warehouse_dir: str,
    table: str = "customer",
    rules: CleaningRules = CUSTOMER_RULES,
) -> DataFrame:
    """Apply the five cleaning rules to any table, using the columns configured in ``rules``."""
    return rules.apply(
        spark.read.parquet(Warehouse(spark, warehouse_dir).path_of(table))
    )


def drop_columns(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the bronze reports without the columns that silver drops."""
    return cleanse.drop_columns(
        read_table(spark, warehouse_dir, BRONZE), REPORT_RULES.removed
    )


def drop_nulls(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the bronze reports that have a value in every column that silver requires."""
    return cleanse.drop_missing(
        read_table(spark, warehouse_dir, BRONZE), REPORT_RULES.required
    )


def drop_negatives(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the bronze reports whose counts and incidence rate are all non-negative."""
    reports = read_table(spark, warehouse_dir, BRONZE)
    return cleanse.drop_negatives(reports, REPORT_RULES.not_negative)


def title_case(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the bronze reports with country and province trimmed and title-cased."""
    reports = read_table(spark, warehouse_dir, BRONZE)
    return cleanse.title_case_columns(reports, REPORT_RULES.title_cased)


def standardize_nulls(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the bronze reports with placeholder provinces replaced by a standard marker."""
    reports = read_table(spark, warehouse_dir, BRONZE)
    return cleanse.standardize_placeholders(reports, REPORT_RULES.with_placeholders)


def conform_schema(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Conform the staged facts to the fact table schema, matching columns by name, not position."""
    staged = read_table(spark, warehouse_dir, STAGED_FACTS)
    return cleanse.conform_to_schema(staged.drop("staged_at"), FACTS.types)


def latest_bronze(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the latest bronze batch."""
    return get_latest_batch(read_table(spark, warehouse_dir, BRONZE))


def latest_silver(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the latest silver batch."""
    return get_latest_batch(read_table(spark, warehouse_dir, SILVER))


def max_batch_date(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the date of the latest bronze batch."""
    return read_table(spark, warehouse_dir, BRONZE).agg(
        F.max(BATCH_DATE).alias("max_date")
    )


def latest_batch_count(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the row count of the latest bronze batch."""
    return latest_bronze(spark, warehouse_dir).agg(F.count("*").alias("row_count"))
