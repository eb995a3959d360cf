"""Test profiling, sampling and order statistics against NumPy and exact SQL results."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemart.operators import profiling, ranking
from casemart.quality import layers
from casemart.quality import queries as quality
from casemart.quality.sql import unpivot_finite_values, nan_to_null
from casemart.reports import queries as reports
from casemart.schemas import MEASURES, REPORT_COLUMNS, SILVER
from casemart.session import create_local_df, materialize
from tests.builders import INF, NAN, collect_sorted_values, make_df, make_report
from tests.compare import assert_same_rows, fetch

parametrize_warehouses = pytest.mark.parametrize(
    "folder", ["stored_dir", "awkward_dir"]
)


def test_quartiles_are_interpolated(spark):
    rows = [(value, None, "text") for value in (1.0, 2.0, 3.0, 10.0, NAN, INF, None)]
    stats_df = profiling.describe(
        create_local_df(spark, rows, "a double, b int, c string")
    )
    stddev = float(np.std([1, 2, 3, 10], ddof=1))
    assert_same_rows(
        stats_df,
        [("a", 4, 4.0, stddev, 1.0, 1.75, 2.5, 4.75, 10.0), ("b", 0, *[None] * 7)],
    )


def test_quartiles_are_exact_for_large_input(spark, many_partitions):
    df = spark.range(60_002, numPartitions=5).select(
        F.exp(F.randn(1)).alias("skewed"),
        F.when(F.col("id") % 3 == 0, 7)
        .otherwise(F.col("id") % 1000 - 400)
        .alias("hot"),
        (F.col("id") > 30_000).cast("int").alias("step"),
    )
    pandas_df = df.toPandas()
    for row in profiling.describe(df).collect():
        expected = np.quantile(pandas_df[row.column_name], [0.25, 0.5, 0.75])
        assert [row.q25, row.q50, row.q75] == pytest.approx(expected, rel=1e-12)


def test_quartiles_are_exact_when_sketch_bounds_are_wrong(spark, monkeypatch):
    original_sketched = profiling._sketched
    monkeypatch.setattr(
        profiling,
        "_sketched",
        lambda v, probabilities: original_sketched(v, [x / 3 for x in probabilities]),
    )
    stats = profiling.describe(spark.range(10_002)).first()
    assert (stats.q25, stats.q50, stats.q75) == (2500.25, 5000.5, 7500.75)


def test_ranks_are_correct_across_partitions(spark, many_partitions):
    rows = [(i, "hot" if i % 3 else f"small {i % 7}", i * 37 % 101) for i in range(600)]
    ranked_df = ranking.rank_descending(
        create_local_df(spark, rows, "id int, g string, v int"), ["g"], "v", "r"
    )
    expected = [
        (*row, 1 + sum(g == row[1] and v > row[2] for _, g, v in rows)) for row in rows
    ]
    assert_same_rows(ranked_df, expected)


@pytest.mark.parametrize(
    "centre", [0, 300, -1e6], ids=["many bands", "few bands", "one band"]
)
def test_drift_matches_ks_statistic_across_partitions(spark, many_partitions, centre):
    rng = np.random.default_rng(3)
    baseline = centre + np.sort(rng.normal(0, 1, 900))
    current = centre + np.sort(rng.normal(0.2, 2, 500))
    rows = [
        make_report(ingested_at=date(2025, 1, 1), incident_rate=v) for v in baseline
    ]
    rows += [
        make_report(ingested_at=date(2025, 2, 1), incident_rate=v) for v in current
    ] * 2
    points = np.concatenate([baseline, current])
    ecdfs = [
        np.searchsorted(batch, points, side="right") / len(batch)
        for batch in (baseline, current)
    ]
    distances = {
        row.measure: row.distance
        for row in layers.compute_drift(make_df(spark, SILVER, rows)).collect()
    }
    assert distances.pop("incident_rate") == pytest.approx(
        np.abs(ecdfs[0] - ecdfs[1]).max()
    )
    assert set(distances.values()) == {0.0}


def test_sample_depends_only_on_seed_and_table(spark, configure):
    df = materialize(spark.range(500))
    sampled_ids = collect_sorted_values(profiling.sample(df, 10, seed=1), "id")
    assert len(set(sampled_ids)) == 10
    configure({"spark.sql.files.minPartitionNum": "1"})
    assert collect_sorted_values(profiling.sample(df, 10, seed=1), "id") == sampled_ids
    assert collect_sorted_values(profiling.sample(df, 10, seed=2), "id") != sampled_ids


def test_sample_returns_all_rows_of_small_table(spark):
    rows = [(1, None), (None, 1), (None, 1), (None, None)]
    assert_same_rows(
        profiling.sample(materialize(create_local_df(spark, rows, "a int, b int"))),
        rows,
    )


def test_duplicate_rows_are_sampled_independently(spark):
    value = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("value")
    df = materialize(spark.range(9000).select(value))
    sample_counts = Counter(collect_sorted_values(profiling.sample(df, 600), "value"))
    assert sample_counts.total() == 600
    assert 160 < sample_counts.pop(-1) < 240
    assert set(sample_counts.values()) == {1}


@parametrize_warehouses
def test_sampled_reports_are_subset_of_bronze(spark, request, folder):
    folder = request.getfixturevalue(folder)
    sample_counts = Counter(
        repr(tuple(row)) for row in quality.sample_rows(spark, folder).collect()
    )
    assert sample_counts.total() == 10
    assert sample_counts <= Counter(map(repr, fetch(folder, "FROM bronze_reports")))


@parametrize_warehouses
def test_approx_distinct_is_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact_counts = {}
    for name in REPORT_COLUMNS:
        counts_sql = f"""SELECT ingested_at, count({nan_to_null(name)}), count(DISTINCT {nan_to_null(name)})
                     FROM bronze_reports WHERE ingested_at IS NOT NULL GROUP BY ALL"""
        exact_counts |= {
            (day, name): day_counts for day, *day_counts in fetch(folder, counts_sql)
        }
    rows = quality.approx_distinct_profile(spark, folder).collect()
    assert len(rows) == len(exact_counts)
    for day, name, non_null, estimate in rows:
        assert non_null == exact_counts[day, name][0]
        assert estimate == pytest.approx(exact_counts[day, name][1], rel=0.05, abs=2)


def test_approx_distinct_ignores_duplicates_at_high_cardinality(spark):
    df = spark.range(100_000, numPartitions=1)
    estimate, estimate_with_duplicates = (
        profiling.approx_distinct(input_df, by=[]).first().distinct_estimate
        for input_df in (df, df.union(df).repartition(5))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(100_000, rel=0.05)


def assert_near_quartiles(row, values):
    assert row.value_count == len(values)
    assert (row.min_value, row.max_value) == (
        min(values, default=None),
        max(values, default=None),
    )
    for name, probability in profiling.QUARTILES.items():
        assert (row[name] is None) == (not values)
        assert (
            sum(v < row[name] for v in values) <= (probability + 0.01) * len(values) + 1
        )
        assert (
            sum(v <= row[name] for v in values)
            >= (probability - 0.01) * len(values) - 1
        )


@parametrize_warehouses
def test_approx_quartiles_are_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    values_by_group = defaultdict(list)
    for day, name, value in fetch(
        folder, unpivot_finite_values("case_facts", MEASURES, "date_key")
    ):
        values_by_group[day, name] += [] if value is None else [value]
    rows = quality.approx_quartiles(spark, folder).collect()
    assert len(rows) == len(values_by_group)
    for row in rows:
        assert_near_quartiles(row, values_by_group[row.date_key, row.measure])


def test_quartile_sketches_merge_across_tasks(spark):
    df = spark.range(200_000, numPartitions=8)
    assert_near_quartiles(
        profiling.approx_quartiles(df, ["id"], by=[]).first(), range(200_000)
    )


@parametrize_warehouses
def test_approx_weekly_coverage_is_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    region_keys = defaultdict(list)
    facts_sql = """SELECT country_region, full_date, region_key
               FROM case_facts JOIN date_dim USING (date_key) JOIN region_dim USING (region_key)"""
    for country, day, key in fetch(folder, facts_sql):
        region_keys[country, day.toordinal()].append(key)
    rows = reports.approx_weekly_coverage(spark, folder).collect()
    assert len(rows) == len(region_keys)
    for country, day, record_count, estimate in rows:
        weekly_keys = {
            key
            for lag in range(7)
            for key in region_keys[country, day.toordinal() - lag]
        }
        assert record_count == len(region_keys[country, day.toordinal()])
        assert estimate >= 1 and estimate == pytest.approx(
            len(weekly_keys), rel=0.05, abs=2
        )
