"""Test model accuracy on held-out data and check for data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemart.models import anomalies, outlook, shapes
from casemart.models import queries as models
from casemart.models.recoveries import RecoveryModel
from casemart.reports import series
from casemart.reports.sql import DAILY_REGION_TOTALS
from casemart.schemas import BRONZE, DATE_DIM, FACTS
from casemart.session import create_local_df
from casemart.sources.warehouse import read_tables
from tests.builders import DAY, collect_sorted_values, make_df, make_report
from tests.compare import assert_same_rows, fetch

parametrize_warehouses = pytest.mark.parametrize(
    "folder", ["stored_dir", "awkward_dir"]
)


def compute_expected_totals(warehouse_dir):
    """Return each region's totals keyed by days before the latest date, along with that date."""
    rows = fetch(
        warehouse_dir,
        f"WITH {DAILY_REGION_TOTALS} SELECT region_key, full_date, confirmed FROM days",
    )
    latest_date = max(day for _, day, _ in rows)
    totals = {}
    for key, day, total in rows:
        totals.setdefault(key, {})[(latest_date - day).days] = total
    return totals, latest_date


def compute_expected_curves(warehouse_dir):
    lags = range(0, 85, 7)
    complete_series = {
        k: by_lag
        for k, by_lag in compute_expected_totals(warehouse_dir)[0].items()
        if by_lag.keys() >= {*lags}
    }
    weekly_totals = {
        key: np.array([by_lag[lag] for lag in lags])
        for key, by_lag in complete_series.items()
    }
    return {key: totals / totals.max() for key, totals in weekly_totals.items()}


@parametrize_warehouses
def test_forecast_outperforms_naive_baseline(spark, request, folder):
    is_typical_data = folder == "stored_dir"
    folder = request.getfixturevalue(folder)
    totals, latest_date = compute_expected_totals(folder)
    rows = models.case_forecast(spark, folder).collect()
    expected = [
        (key, latest_date - timedelta(lag), by_lag[7], by_lag.get(lag))
        for key, by_lag in totals.items()
        for lag in range(7)
        if 7 in by_lag
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.forecast < np.inf for row in rows)
    if is_typical_data:
        baseline, actual, forecast = np.array(
            [row[2:] for row in rows if row.actual is not None]
        ).T
        assert np.median(abs(forecast - actual)) < 0.25 * np.median(
            abs(baseline - actual)
        )


@parametrize_warehouses
def test_surge_prediction_exceeds_auc_threshold(spark, request, folder):
    is_typical_data, folder = folder == "stored_dir", request.getfixturevalue(folder)
    totals = {
        key: t
        for key, t in compute_expected_totals(folder)[0].items()
        if t.keys() >= {0, 7, 14}
    }
    rows = models.surge_prediction(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(k, t[0] - t[7] > t[7] - t[14]) for k, t in totals.items()],
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    if is_typical_data:
        positive_scores, negative_scores = (
            [r.probability for r in rows if r.surged == label]
            for label in (True, False)
        )
        assert (
            np.mean(np.array(positive_scores)[:, None] > np.array(negative_scores))
            > 0.8
        )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [(outlook.forecast_cases, "actual"), (outlook.predict_surges, "surged")],
)
def test_totals_after_cutoff_do_not_leak_into_predictions(
    spark, stored_dir, model, outcome
):
    facts_df, dates_df = read_tables(spark, stored_dir, FACTS, DATE_DIM)
    daily_df = series.compute_daily_region_totals(facts_df, dates_df)
    cutoff = series.get_last_day(facts_df, dates_df).first()[0] - 7
    factor = F.when(F.col("day") > cutoff, 3).otherwise(1)
    perturbed_df = daily_df.withColumn(
        "confirmed", F.col("confirmed") * factor
    ).repartition(5)
    original_predictions, perturbed_predictions = (
        sorted(model(df, cutoff).drop(outcome).collect())
        for df in (daily_df, perturbed_df)
    )
    assert original_predictions == perturbed_predictions


def test_similar_regions_are_nearest_neighbors(spark, stored_dir):
    curves = compute_expected_curves(stored_dir)
    expected = []
    for key, curve in curves.items():
        neighbors = sorted(
            (float(np.linalg.norm(curve - c)), k) for k, c in curves.items() if k != key
        )
        expected += [
            (key, rank, peer, distance)
            for rank, (distance, peer) in enumerate(neighbors[:5], start=1)
        ]
    assert_same_rows(models.similar_regions(spark, stored_dir), expected)


def test_clusters_are_compact_and_converged(spark, stored_dir):
    curves = compute_expected_curves(stored_dir)
    rows = models.curve_clusters(spark, stored_dir).collect()
    assert sorted(row.region_key for row in rows) == sorted(curves)
    points = np.array([curves[row.region_key] for row in rows])
    clusters = np.array([row.cluster for row in rows])
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    assert (assigned_distances**2).sum() < 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("different", [1, 2, 4])
def test_distinct_curves_get_separate_clusters_up_to_k(spark, different):
    levels = [1.0] * 200 + [1.0 - step * 1e-9 for step in range(1, different)]
    rows = [(str(key), [level] * 13) for key, level in enumerate(levels)]
    clustered_df = shapes.cluster_curves(
        create_local_df(spark, rows, "region_key string, curve array<double>")
    )
    assert len(set(collect_sorted_values(clustered_df, "cluster"))) == different


@parametrize_warehouses
def test_imputed_recoveries_are_within_tolerance(spark, request, folder):
    is_typical_data = folder == "stored_dir"
    folder = request.getfixturevalue(folder)
    rows = models.impute_recovered(spark, folder).collect()
    latest_batch_sql = """
        SELECT combined_key, confirmed, recovered FROM bronze_reports
        WHERE confirmed > 0 AND ingested_at = (SELECT max(ingested_at) FROM bronze_reports)"""
    assert_same_rows([row[:3] for row in rows], fetch(folder, latest_batch_sql))
    assert all(0 <= row.estimate <= row.confirmed for row in rows)
    if is_typical_data:
        errors = [
            abs(r.estimate / r.recovered - 1) for r in rows if (r.recovered or 0) > 0
        ]
        assert np.median(errors) < 0.015


def test_unseen_locations_fall_back_to_coarser_geography(spark):
    locations = [
        ("A", "Arland", "North", 80),
        ("B", "Arland", "South", 60),
        ("C", "Belm", None, 10),
    ]
    training_rows = [
        make_report(
            combined_key=k,
            country_region=c,
            province_state=p,
            recovered=n,
            ingested_at=date(1999, 1, 1),
        )
        for k, c, p, n in [*locations, ("A", "Arland", "North", 2**31 - 1)]
    ]
    holdout_rows = [
        make_report(combined_key="B", recovered=1),
        make_report(combined_key="new", province_state=" NORTH"),
        make_report(combined_key=None, province_state="East"),
        make_report(combined_key="far", country_region="Cendra"),
    ]
    model = RecoveryModel.fit(
        make_df(spark, BRONZE, training_rows + holdout_rows), before=DAY
    )
    estimates_df = model.estimate(make_df(spark, BRONZE, holdout_rows)).select(
        "combined_key", "estimate"
    )
    assert_same_rows(
        estimates_df, [("B", 60.0), ("new", 80.0), (None, 70.0), ("far", 50.0)]
    )


def test_detects_injected_anomaly_with_few_false_positives(spark, stored_dir):
    facts_df, dates_df = read_tables(spark, stored_dir, FACTS, DATE_DIM)
    target_key = (
        facts_df.filter("date_key = 20250310")
        .dropna()
        .orderBy(F.desc("deaths"))
        .first()
        .region_key
    )
    # Inject a synthetic anomaly by multiplying deaths by 10.
    is_target = (F.col("region_key") == target_key) & (F.col("date_key") == 20250310)
    perturbed_df = facts_df.withColumn(
        "deaths", F.col("deaths") * F.when(is_target, 10).otherwise(1)
    )
    scores = {
        row[:2]: row for row in anomalies.score_days(perturbed_df, dates_df).collect()
    }
    anomaly = scores[target_key, date(2025, 3, 10)]
    assert anomaly.is_anomaly and anomaly.main_measure == "deaths"
    assert np.mean([row.is_anomaly for row in scores.values()]) < 0.1


@parametrize_warehouses
def test_anomaly_score_is_finite_for_every_region_and_day(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = models.learned_anomalies(spark, folder).collect()
    region_days_sql = f"""WITH {DAILY_REGION_TOTALS}
               SELECT region_key, full_date FROM days JOIN region_dim USING (region_key)"""
    assert_same_rows(
        [(row.region_key, row.full_date) for row in rows],
        fetch(folder, region_days_sql),
    )
    assert all(0 <= row.score < np.inf for row in rows)
