"""Cluster monitors by their daily speed profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    max_by,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from roadflow.functions.clock import hour_of_day
from roadflow.functions.speed import mean_speed
from roadflow.operators.cells import cell_aggregates, drop_empty_cells
from roadflow.session import materialize, run_concurrently

HOURS = range(24)


def build_daily_profiles(cells: DataFrame) -> DataFrame:
    """Return each monitor's mean speed by hour of day, normalised by its overall mean speed.

    Missing hours default to 1. Monitors without a positive overall speed are excluded.
    """
    speed_by_hour = map_from_entries(collect_list(struct("hour", mean_speed())))
    profile = transform(
        lit(list(HOURS)),
        lambda hour: coalesce(col("by_hour")[hour] / col("overall"), lit(1.0)),
    )
    return (
        drop_empty_cells(cells)
        .groupBy("monitor_id", hour_of_day("bucket_ts").alias("hour"))
        .agg(*cell_aggregates())
        .groupBy("monitor_id")
        .agg(
            speed_by_hour.alias("by_hour"),
            mean_speed(F.sum("speed_sum"), F.sum("car_count")).alias("overall"),
        )
        .filter("overall > 0")
        .select("monitor_id", profile.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_starts: int = 3
) -> DataFrame:
    """Return each monitor's cluster ID (the cluster's smallest monitor ID) and centroid distance.

    Keeps the best of ``n_starts`` k-means runs. K-means can leave clusters empty; each empty cluster
    is assigned the profile farthest from its centroid, provided a distinct profile is available.
    """
    profiles = materialize(profiles)
    assignments = profiles.withColumn("cluster", lit(0))
    effective_k = profiles.select("profile").distinct().limit(n_clusters).count()
    if effective_k > 1:
        points = profiles.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(k=effective_k, predictionCol="cluster", maxIter=100, tol=1e-6)
        fit_fns = [
            partial(kmeans.fit, points, {kmeans.seed: seed}) for seed in range(n_starts)
        ]
        models = run_concurrently(profiles.sparkSession, *fit_fns)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = best_model.transform(points).drop("features")
        for offset in range(
            effective_k - sum(size > 0 for size in best_model.summary.clusterSizes)
        ):
            assignments = materialize(
                _reassign_farthest_member(assignments, new_cluster=effective_k + offset)
            )
    return _with_centroid_distance(assignments).select(
        "monitor_id", "cluster_id", "distance"
    )


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    clusters = assignments.groupBy("cluster").agg(
        F.min("monitor_id").alias("cluster_id"),
        (F.min("profile") != F.max("profile")).alias("is_mixed"),
        array(*[avg(col("profile")[hour]) for hour in HOURS]).alias("mean"),
    )
    squared_diffs = zip_with(
        "profile", "mean", lambda value, mean: (value - mean) * (value - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(broadcast(clusters), "cluster").withColumn(
        "distance", distance
    )


def _reassign_farthest_member(assignments: DataFrame, new_cluster: int) -> DataFrame:
    farthest = (
        _with_centroid_distance(assignments)
        .filter("is_mixed")
        .agg(max_by("profile", "distance"))
    )
    is_farthest = col("profile") == lit(farthest.first()[0])
    return assignments.withColumn(
        "cluster", when(is_farthest, new_cluster).otherwise(col("cluster"))
    )
