"""Test the query plan properties needed to scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from casemart.operators import queries as operators
from casemart.operators.joins import with_group_aggregates
from casemart.plans import dimensions
from casemart.quality import queries as quality
from casemart.reports import queries as reports
from casemart.reports import star
from casemart.schemas import BRONZE, FACTS
from tests.builders import make_fact, make_report, overwrite_table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.fixture
def large_tables(configure):
    """Simulate large tables by disabling auto-broadcast and lowering AQE skew join thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )


@pytest.fixture
def skewed(spark):
    country = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 997).cast("string")
    )
    return spark.range(30_000, numPartitions=8).select(
        F.sha1(F.col("id").cast("string")).alias("payload"),
        country.alias("country_region"),
        F.when(country != "hot", country).alias("province_state"),
    )


def test_region_lookup_uses_skew_join(large_tables, skewed):
    regions_df = skewed.withColumnRenamed("payload", "region_key")
    keyed_df = dimensions.with_region_key(skewed, regions_df)
    assert len(keyed_df.collect()) == 30_000
    assert "skew=true" in get_executed_plan(keyed_df)


def test_group_aggregates_use_skew_join(large_tables, skewed):
    result_df = with_group_aggregates(
        skewed, ["country_region"], F.count("*").alias("size")
    )
    assert max(row.size for row in result_df.collect()) == 10_000
    assert "skew=true" in get_executed_plan(result_df)


def test_star_join_uses_skew_join(large_tables, skewed):
    facts_df = skewed.select("payload", F.col("country_region").alias("region_key"))
    joined_df = star.with_regions(facts_df, facts_df.select("region_key").distinct())
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_filters_are_pushed_down_to_large_table_scans(spark, stored_dir):
    assert "IsNotNull(region_key)" in get_executed_plan(
        reports.fact_region_join(spark, stored_dir)
    )
    plan = get_executed_plan(quality.expected_files(spark, stored_dir))
    assert plan.count("GreaterThanOrEqual(ingested_at") == 2
    assert "GreaterThanOrEqual(date_key" in plan


def test_sample_uses_single_scan_without_shuffle(spark, stored_dir):
    plan = get_executed_plan(quality.sample_rows(spark, stored_dir))
    assert plan.count("FileScan") == 1
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_top_regions_pushes_down_date_filter_and_prunes_columns(spark, stored_dir):
    plan = get_executed_plan(reports.top_regions(spark, stored_dir))
    assert "EqualTo(date_key,20250325)" in plan and "TakeOrderedAndProject" in plan
    assert "recovered" not in plan


def test_daily_totals_reads_only_latest_partitions(spark, warehouse):
    overwrite_table(warehouse, FACTS, [make_fact(date_key=key) for key in (9, 10, 11)])
    files = reports.daily_totals(spark, warehouse.root, dates=2).inputFiles()
    assert sorted(re.findall(r"date_key=(\d+)", " ".join(files))) == ["10", "11"]


def test_latest_bronze_uses_partition_pruning(spark, warehouse):
    overwrite_table(warehouse, BRONZE, [make_report()])
    plan = get_executed_plan(operators.latest_bronze(spark, warehouse.root))
    assert re.search(r"PartitionFilters: \[[^\]]*Subquery", plan)


@pytest.mark.parametrize(
    "query",
    [
        reports.daily_new_cases,
        reports.filled_region_series,
        reports.cumulative_repair,
        reports.spike_alerts,
        reports.smoothed_trend,
        reports.weekly_country_trend,
        reports.month_end_rollup,
        reports.death_lag_correlation,
        quality.reporting_gaps,
    ],
)
def test_time_series_are_aggregated_before_first_shuffle(spark, stored_dir, query):
    plan = get_executed_plan(query(spark, stored_dir))
    plan_above_scan = plan[: plan.index("case_facts")]
    assert (
        "HashAggregate"
        in plan_above_scan[plan_above_scan.rindex("Exchange hashpartitioning") :]
    )
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "query", [reports.incidence_comparison, quality.location_spellings]
)
def test_join_with_group_totals_scans_source_once(spark, stored_dir, query):
    result_df = query(spark, stored_dir)
    result_df.collect()
    final_plan = get_executed_plan(result_df).split("== Initial Plan ==")[0]
    assert len(re.findall("case_facts|bronze_reports", final_plan)) == 1
