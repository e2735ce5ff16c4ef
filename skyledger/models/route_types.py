"""Cluster routes by their delay and cancellation patterns."""

import math
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schema import ROUTE_GROUP_KEY
from skyledger.sources.scratch import materialize

FEATURES = (
    "avg_arr_delay_min",
    "cancellation_rate_pct",
    "avg_carrier_delay",
    "avg_weather_delay",
    "avg_nas_delay",
    "avg_late_aircraft_delay",
)

_POINTS_PER_TASK = 100_000


def route_delay_clusters(
    route_stats: DataFrame, k: int = 6, seed: int = 0
) -> DataFrame:
    """Run k-means on standardised `FEATURES` and return each gold-layer route's `cluster_id` and centroid distance.

    There are `k` clusters, or one per distinct feature vector if there are fewer. They are numbered from 0
    in ascending order of arrival delay.
    """
    routes = _standardise_features(route_stats)
    points = materialize(routes.groupBy("point").count())
    assignments = materialize(routes.join(_assign_clusters(points, k, seed), "point"))

    decimal_point = F.col("point").cast("array<decimal(24, 15)>")
    centroid = F.array(
        *[F.avg(decimal_point[axis]) for axis in range(len(FEATURES))]
    ).cast("array<double>")
    centroids = (
        assignments.groupBy("cluster")
        .agg(centroid.alias("centre"))
        .withColumn("cluster_id", F.row_number().over(Window.orderBy("centre")) - 1)
    )
    distance = F.sqrt(
        sum(
            (F.col("point")[axis] - F.col("centre")[axis]) ** 2
            for axis in range(len(FEATURES))
        )
    )
    return assignments.join(centroids, "cluster").select(
        *ROUTE_GROUP_KEY, "cluster_id", distance.alias("centre_distance")
    )


def _standardise_features(route_stats: DataFrame) -> DataFrame:
    """Return routes with `point`: their features, with nulls filled with 0, scaled to zero mean and unit variance.

    The features have two decimal places, so their moments are summed exactly and are deterministic.
    """
    routes = materialize(
        route_stats.select(*ROUTE_GROUP_KEY, *FEATURES).fillna(0, FEATURES)
    )
    decimal_features = [F.col(name).cast("decimal(14, 2)") for name in FEATURES]
    sums = [F.struct(F.sum(value), F.sum(value * value)) for value in decimal_features]
    count, *moments = routes.agg(F.count("*"), *sums).first()

    scaled = []
    for name, (total, sum_of_squares) in zip(FEATURES, moments):
        mean = Fraction(total) / count if count else 0
        variance = Fraction(sum_of_squares) / count - mean**2 if count else 0
        scaled.append(
            (F.col(name) - float(mean)) / math.sqrt(variance)
            if variance
            else F.lit(0.0)
        )
    return routes.select(*ROUTE_GROUP_KEY, F.array(*scaled).alias("point"))


def _assign_clusters(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Return each distinct `point` with a `cluster` key that identifies its cluster."""
    num_points = points.count()
    if num_points <= k:
        return points.select("point", F.col("point").alias("cluster"))

    # Centroid initialisation depends on partitioning and row order, so derive both from the points alone.
    partitioned = points.repartition(
        math.ceil(num_points / _POINTS_PER_TASK), "point"
    ).sortWithinPartitions("point")
    train_df = partitioned.withColumn("features", array_to_vector("point"))
    model = KMeans(k=k, seed=seed, weightCol="count", maxIter=300, tol=1e-3).fit(
        train_df
    )
    assignments = model.transform(train_df).select("point", "prediction")

    # K-means can return fewer than k clusters. Add singleton clusters to reach k, without emptying an existing one.
    reserved_points = assignments.groupBy("prediction").agg(
        F.min("point").alias("point")
    )
    num_missing = k - sum(size > 0 for size in model.summary.clusterSizes)
    singletons = (
        assignments.join(reserved_points, "point", "anti")
        .orderBy(F.desc("point"))
        .limit(num_missing)
    )
    return assignments.join(
        singletons.select("point", F.col("point").alias("alone")), "point", "left"
    ).select("point", F.struct("prediction", "alone").alias("cluster"))
