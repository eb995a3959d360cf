"""Warehouse layer audits: row count reconciliation, consistency, reporting gaps and drift."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.dates import date_key
from casemart.functions.text import replace_placeholders, title_case
from casemart.functions.values import finite_or_null, ratio
from casemart.operators.batches import count_rows_per_batch
from casemart.operators.cleanse import MISSING, NEGATIVE
from casemart.operators.distributions import compute_ks_distance
from casemart.operators.joins import union_all, with_group_aggregates
from casemart.plans.silver import REPORT_RULES
from casemart.schemas import BATCH_DATE, COUNTS, MEASURES
from casemart.session import create_local_df

RATIO_TOLERANCE = 0.0001


def reconcile_row_counts(
    bronze: DataFrame, silver: DataFrame, date_dim: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compare row counts across layers per date and report the first layer that is out of sync."""
    batch_date_key = date_key(F.col(BATCH_DATE)).alias("date_key")
    count_columns = ("bronze_rows", "clean_rows", "silver_rows", "fact_rows")
    bronze_rows, clean_rows, silver_rows, fact_rows = map(F.col, count_columns)
    is_clean = REPORT_RULES.keeps(bronze)
    layer_counts = [
        bronze.filter(F.isnotnull(BATCH_DATE))
        .groupBy(BATCH_DATE)
        .agg(
            F.count("*").alias("bronze_rows"), F.count_if(is_clean).alias("clean_rows")
        )
        .select(batch_date_key, "bronze_rows", "clean_rows"),
        silver.groupBy(BATCH_DATE)
        .count()
        .select(batch_date_key, F.col("count").alias("silver_rows")),
        facts.groupBy("date_key").agg(F.count("*").alias("fact_rows")),
        date_dim.select("date_key", F.lit(True).alias("in_date_dim")),
    ]
    state = (
        F.when((bronze_rows > 0) & (clean_rows != silver_rows), "silver_behind")
        .when((silver_rows > 0) & (silver_rows != fact_rows), "gold_behind")
        .when(fact_rows == 0, "no_facts")
        .otherwise("ok")
    )
    latest_date_key = bronze.agg(date_key(F.max(BATCH_DATE))).scalar()
    return (
        union_all(layer_counts)
        .groupBy("date_key")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns),
            (F.count("in_date_dim") > 0).alias("in_date_dim"),
        )
        .withColumns(
            {
                "newest_bronze": F.col("date_key").eqNullSafe(latest_date_key),
                "state": state,
            }
        )
    )


def count_rejections_by_rule(reports: DataFrame) -> DataFrame:
    """Count the raw rows rejected by each cleaning rule type per batch. Supports streaming."""
    rule = F.col("rule")
    return (
        reports.withColumn("rule", REPORT_RULES.first_failure(reports)["rule"])
        .groupBy(BATCH_DATE)
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(rule == MISSING).alias("dropped_missing"),
            F.count_if(rule == NEGATIVE).alias("dropped_negative"),
            F.count_if(rule.isNull()).alias("rows_kept"),
            (F.count(rule) / F.count("*")).alias("loss_share"),
            F.max("last_update").alias("newest_update"),
        )
    )


def count_inconsistent_reports(reports: DataFrame) -> DataFrame:
    """Count raw reports with inconsistent case counts or fatality ratios per batch and country."""
    confirmed, deaths, recovered, active = (
        F.col(name).cast("bigint") for name in COUNTS
    )
    reported_ratio = F.col("case_fatality_ratio")
    exceeds_tolerance = (
        F.abs(reported_ratio - ratio(100 * deaths, confirmed)) > RATIO_TOLERANCE
    )
    return reports.groupBy(BATCH_DATE, "country_region").agg(
        F.count("*").alias("reports"),
        F.count_if(active != confirmed - deaths - recovered).alias("active_mismatch"),
        F.count_if(deaths + recovered > confirmed).alias("over_resolved"),
        F.count_if(
            (confirmed > 0) & ~F.isnan(reported_ratio) & exceeds_tolerance
        ).alias("ratio_mismatch"),
    )


def find_spelling_variants(reports: DataFrame) -> DataFrame:
    """List each raw spelling with its normalized value and that value's number of variants."""
    name_columns = REPORT_RULES.title_cased
    raw_values = (
        reports.select(*name_columns)
        .unpivot([], list(name_columns), "column_name", "raw_value")
        .dropna()
    )
    value_counts = raw_values.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )
    title_cased = F.col("clean_value")
    has_placeholders = F.col("column_name").isin(*REPORT_RULES.with_placeholders)
    normalized = value_counts.withColumn(
        "clean_value", title_case(F.col("raw_value"))
    ).withColumn(
        "clean_value",
        F.when(has_placeholders, replace_placeholders(title_cased)).otherwise(
            title_cased
        ),
    )
    # Referencing row_count gives both join sides the same subplan, so Spark reuses the exchange
    # and scans and shuffles only once.
    variant_count = F.count_if(F.col("row_count") > 0).alias("spellings")
    return with_group_aggregates(
        normalized, ["column_name", "clean_value"], variant_count
    ).select("column_name", "raw_value", "clean_value", "row_count", "spellings")


def find_reporting_gaps(facts: DataFrame) -> DataFrame:
    """Find consecutive loaded dates with no facts for a region, after that region's first fact.

    Loaded dates are indexed sequentially, so gaps show up as jumps in a region's indexes without
    generating rows for missing dates. The index has at most one row per calendar day.
    """
    loaded_dates = sorted(count_rows_per_batch(facts, "date_key"))
    date_index = create_local_df(
        facts.sparkSession, enumerate(loaded_dates), "number int, date_key bigint"
    )
    region_window = Window.partitionBy("region_key").orderBy("number")
    gaps = (
        facts.select("region_key", "date_key")
        .dropna()
        .distinct()
        .join(F.broadcast(date_index), "date_key")
        .select(
            "region_key",
            (F.col("number") + 1).alias("first"),
            (F.lead("number", default=len(loaded_dates)).over(region_window) - 1).alias(
                "last"
            ),
        )
        .filter("first <= last")
    )
    for bound in ("first", "last"):
        gaps = gaps.join(
            F.broadcast(date_index.toDF(bound, f"{bound}_date_key")), bound
        )
    return gaps.select(
        "region_key",
        "first_date_key",
        "last_date_key",
        (F.col("last") - F.col("first") + 1).cast("bigint").alias("missed_days"),
        (F.col("last") == len(loaded_dates) - 1).alias("ongoing"),
    )


def compute_drift(reports: DataFrame) -> DataFrame:
    """Compute each measure's Kolmogorov-Smirnov distance between consecutive batches."""
    batch_pairs = create_local_df(
        reports.sparkSession,
        itertools.pairwise(sorted(count_rows_per_batch(reports))),
        f"previous_date date, {BATCH_DATE} date",
    )
    # At most two rows per calendar day: each batch is compared with the previous and next batch.
    pair_lookup = batch_pairs.select(
        BATCH_DATE, F.explode(F.array(batch_pairs.columns)).alias("batch")
    )
    finite_measures = [finite_or_null(name).alias(name) for name in MEASURES]
    samples = (
        reports.select(F.col(BATCH_DATE).alias("batch"), *finite_measures)
        .join(F.broadcast(pair_lookup), "batch")
        .withColumn("is_a", F.col("batch") == F.col(BATCH_DATE))
        .unpivot([BATCH_DATE, "is_a"], list(MEASURES), "measure", "value")
        .dropna(subset="value")
    )
    keys = [BATCH_DATE, "measure"]
    expected_rows = batch_pairs.withColumn("measure", F.explode(F.lit(list(MEASURES))))
    return expected_rows.join(compute_ks_distance(samples, keys), keys, "left").select(
        *keys,
        "previous_date",
        F.coalesce("size_a", F.lit(0)).alias("value_count"),
        "distance",
    )
