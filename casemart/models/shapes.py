"""K-means clustering of regions by case curve shape."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.models.features import CURVE_POINTS
from casemart.operators.joins import with_group_aggregates
from casemart.session import materialize_and_count, run_concurrently


def cluster_curves(
    curves: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each region's k-means ``cluster`` and its ``distance`` from the centroid.

    Fits ``num_runs`` models with different seeds and uses the one with the lowest training cost.
    """
    curves, region_count = materialize_and_count(curves)
    if region_count:
        features_df = curves.withColumn("features", array_to_vector("curve"))
        fit_tasks = [
            partial(
                KMeans(k=num_clusters, seed=seed, maxIter=40, tol=1e-3).fit, features_df
            )
            for seed in range(num_runs)
        ]
        models = run_concurrently(curves.sparkSession, fit_tasks)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = (
            best_model.setPredictionCol("cluster")
            .transform(features_df)
            .drop("features")
        )
        assignments = _fill_empty_clusters(assignments, num_clusters)
    else:
        assignments = curves.withColumn("cluster", F.lit(0))
    return _with_centroid_distance(assignments).select(
        "region_key", "cluster", "distance"
    )


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    coordinates = [F.col("curve")[index] for index in range(CURVE_POINTS)]
    centroid = F.array(*map(F.avg, coordinates)).alias("mean")
    squared_diffs = (
        (value - F.col("mean")[index]) ** 2 for index, value in enumerate(coordinates)
    )
    with_centroid = with_group_aggregates(assignments, ["cluster"], centroid)
    return with_centroid.withColumn("distance", F.sqrt(sum(squared_diffs)))


def _fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each empty cluster by reassigning the curve farthest from its centroid.

    Curves are taken only from clusters that contain more than one distinct curve.
    """
    used_clusters = {
        row.cluster for row in assignments.select("cluster").distinct().collect()
    }
    has_distinct_curves = (F.min("curve") != F.max("curve")).alias("is_mixed")
    for empty_cluster in sorted(set(range(num_clusters)) - used_clusters):
        candidates = with_group_aggregates(
            _with_centroid_distance(assignments), ["cluster"], has_distinct_curves
        )
        farthest = (
            candidates.filter("is_mixed")
            .orderBy(F.desc("distance"), "region_key")
            .first()
        )
        if farthest is None:
            break
        new_cluster = F.when(
            F.col("curve") == F.lit(farthest.curve), empty_cluster
        ).otherwise(F.col("cluster"))
        assignments = assignments.withColumn("cluster", new_cluster)
    return assignments
