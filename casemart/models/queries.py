"""Entry points that train and apply each model on the warehouse at ``warehouse_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.models import anomalies, features, outlook, shapes
from casemart.models.recoveries import RecoveryModel
from casemart.operators.neighbours import nearest_neighbours
from casemart.reports import series, star
from casemart.schemas import BRONZE, DATE_DIM, FACTS, REGION_DIM, REGION_NAME_COLUMNS
from casemart.sources.warehouse import Warehouse, read_tables


def case_forecast(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Forecast each region's cumulative cases for the latest week, alongside the actuals."""
    daily_totals, last_day = _load_daily_totals(spark, warehouse_dir)
    return outlook.forecast_cases(daily_totals, cutoff=last_day - series.DAYS_PER_WEEK)


def surge_prediction(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Predict which regions' new cases rise in the latest week, alongside the actuals."""
    daily_totals, last_day = _load_daily_totals(spark, warehouse_dir)
    return outlook.predict_surges(daily_totals, cutoff=last_day - series.DAYS_PER_WEEK)


def similar_regions(
    spark: SparkSession, warehouse_dir: str, peers: int = 5
) -> DataFrame:
    """Find each region's nearest neighbours by recent case curve."""
    curves = features.weekly_curves(*_load_daily_totals(spark, warehouse_dir))
    return nearest_neighbours(
        curves, "region_key", "curve", features.CURVE_POINTS, peers
    )


def curve_clusters(
    spark: SparkSession, warehouse_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster regions by the shape of their recent case curves."""
    return shapes.cluster_curves(
        features.weekly_curves(*_load_daily_totals(spark, warehouse_dir)), clusters
    )


def impute_recovered(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Estimate recoveries for the latest bronze batch, training only on earlier batches."""
    bronze = Warehouse(spark, warehouse_dir).table(BRONZE)
    latest_partition = bronze.newest_partition()
    model = RecoveryModel.fit(bronze.read(), before=latest_partition)
    batch = bronze.read([latest_partition] if latest_partition else []).filter(
        F.col("confirmed") > 0
    )
    return model.estimate(batch).select(
        "combined_key", "confirmed", "recovered", "estimate"
    )


def learned_anomalies(
    spark: SparkSession, warehouse_dir: str, threshold: float = anomalies.THRESHOLD
) -> DataFrame:
    """Compute an anomaly score across the six measures for each region and day."""
    facts, regions, dates = read_tables(
        spark, warehouse_dir, FACTS, REGION_DIM, DATE_DIM
    )
    region_scores = star.with_regions(
        anomalies.score_days(facts, dates, threshold), regions
    )
    return region_scores.select(
        "region_key",
        *REGION_NAME_COLUMNS,
        "full_date",
        "score",
        "main_measure",
        "is_anomaly",
    )


def _load_daily_totals(
    spark: SparkSession, warehouse_dir: str
) -> tuple[DataFrame, int]:
    """Return daily totals per region and the latest day number with data."""
    facts, dates = read_tables(spark, warehouse_dir, FACTS, DATE_DIM)
    return (
        series.compute_daily_region_totals(facts, dates),
        series.get_last_day(facts, dates).first()[0] or 0,
    )
