"""Compare every query that has a SQL equivalent against DuckDB, on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from casemart.cli import get_named_queries
from casemart.operators import queries as operators
from casemart.operators import sql as operators_sql
from casemart.plans import queries as plans
from casemart.quality import queries as quality
from casemart.quality import sql as quality_sql
from casemart.reports import queries as reports
from casemart.reports import sql as reports_sql
from casemart.schemas import (
    LANDING_FILES,
    LANDING_LINES,
    LAYER_TABLES,
    STAGED_FACTS,
    STAGED_REGIONS,
)
from casemart.sources import queries as sources
from casemart.sources import sql as sources_sql
from tests.builders import write_parquet_file
from tests.compare import assert_matches_sql, fetch


@pytest.fixture(scope="module")
def comparisons(request, spark, stored_dir, awkward_dir):
    """Run the selected comparisons concurrently, since a small query leaves most cores idle."""
    warehouse_dirs = {"ordinary": stored_dir, "awkward": awkward_dir}

    def compare(data, query, statement):
        assert_matches_sql(
            query(spark, warehouse_dirs[data]), warehouse_dirs[data], statement
        )

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        cases = [test.callspec.params for test in selected_tests]
        yield {
            (case["data"], case["query"]): pool.submit(compare, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_database_exchange_accepts_shared_folder_as_path_or_uri(
    spark, awkward_dir, monkeypatch, tmp_path, scheme
):
    monkeypatch.setattr(
        "casemart.session.shared_folder", lambda _: f"{scheme}{tmp_path}"
    )
    round_trip_df = sources.database_exchange(spark, awkward_dir)
    assert_matches_sql(round_trip_df, awkward_dir, sources_sql.ROUND_TRIP_TOTALS)
    assert len(list(tmp_path.glob("*/database-*/data"))) == 1


def test_cleaning_rules_apply_to_any_table(spark, stored_dir):
    cleaned_df = operators.configurable_cleanse(spark, stored_dir)
    assert_matches_sql(cleaned_df, stored_dir, operators_sql.CLEAN_CUSTOMERS)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (reports.daily_totals, reports_sql.LATEST_DATE_TOTALS),
        (reports.top_regions, reports_sql.LARGEST_FACTS),
        (quality.value_counts, quality_sql.COUNTRY_FREQUENCIES),
        (quality.preview_rows, quality_sql.REPORTS_PREVIEW),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_sorted_results_match_sql_order(spark, stored_dir, query, statement):
    rows = query(spark, stored_dir).collect()
    assert [repr(tuple(row)) for row in rows] == list(
        map(repr, fetch(stored_dir, statement))
    )


def test_region_daily_metrics_sorts_by_date_and_province_nulls_last(spark, awkward_dir):
    actual = reports.region_daily_metrics(spark, awkward_dir).collect()
    expected = fetch(awkward_dir, reports_sql.COUNTRY_MONTH_FACTS)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]


def test_every_query_raises_on_missing_tables(spark, warehouse):
    for query in get_named_queries().values():
        with pytest.raises(
            (FileNotFoundError, AnalysisException), match="no table|PATH_NOT_FOUND"
        ):
            query(spark, warehouse.root)


def test_every_query_runs_on_empty_tables(spark, warehouse):
    for spec in (
        *LAYER_TABLES,
        LANDING_FILES,
        LANDING_LINES,
        STAGED_FACTS,
        STAGED_REGIONS,
    ):
        write_parquet_file(Path(warehouse.root), spec, [])
    queries_requiring_data = {
        operators.configurable_cleanse,
        sources.database_exchange,
        plans.append_sink,
    }
    queries_to_run = [
        query
        for query in get_named_queries().values()
        if query not in queries_requiring_data
    ]
    with ThreadPoolExecutor(4) as pool:
        results = list(
            pool.map(
                lambda query: query(spark, warehouse.root).collect(), queries_to_run
            )
        )
    assert results[queries_to_run.index(reports.daily_totals)] == []
    assert len(results[queries_to_run.index(quality.check_not_null)]) == 17
