"""Regional hub placement for cohort sessions, using k-means on the coordinates of active sites."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rosterlens.functions.geo import has_usable_coordinates
from rosterlens.reports.measures import aggregate_measures
from rosterlens.schema import COORDINATES
from rosterlens.sinks.partitions import overwrite_table
from rosterlens.sources.tables import create_literal_df
from rosterlens.storage import checkpoint

Position = tuple[float, float]

# Convergence tolerance: the maximum distance, in degrees, between a hub and the mean of its sites.
_TOLERANCE = 0.05
_MAX_ITERATIONS = 200


def plan_hubs(active_df: DataFrame, folder: str, count: int = 12) -> DataFrame:
    """Compute hub locations, write site assignments to ``<folder>/site_hubs``, and return one row per hub.

    A site's ``cost`` is its squared distance in degrees to its nearest hub. Clustering runs on the
    distinct coordinates, weighted by site count.
    """
    geocoded_df = active_df.filter(has_usable_coordinates())
    centroids = _fit_centroids(
        checkpoint(aggregate_measures(geocoded_df, COORDINATES, ["site_count"])), count
    )
    site_hubs_df = overwrite_table(
        _assign_nearest_hub(geocoded_df, centroids).select("row_id", "hub_no", "cost"),
        f"{folder}/site_hubs",
    )
    hub_stats_df = site_hubs_df.groupBy("hub_no").agg(
        F.count("*").alias("site_count"), F.sum("cost").alias("cost")
    )
    hub_rows = [
        (hub_no, *centroid) for hub_no, centroid in enumerate(centroids, start=1)
    ]
    hubs_df = create_literal_df(
        active_df.sparkSession,
        hub_rows,
        "hub_no int, latitude double, longitude double",
    )
    return hubs_df.join(hub_stats_df, "hub_no")


def refine_centroids(
    points_df: DataFrame, centroids: Sequence[Position], count: int
) -> list[Position]:
    """Run Lloyd's algorithm until the centroids converge and no cluster is empty or missing.

    MLlib may stop early or return fewer or empty clusters. Missing centroids are reseeded at the points with the
    highest weighted cost, at most one per cluster. Usually the first iteration just confirms convergence.
    """
    for _ in range(_MAX_ITERATIONS):
        centroids = sorted(set(centroids))
        clusters = _compute_cluster_stats(points_df, centroids)
        means = [(cluster.latitude, cluster.longitude) for cluster in clusters]
        highest_cost_points = sorted(
            (cluster.worst for cluster in clusters if cluster.spots > 1), reverse=True
        )
        new_centroids = [
            (point.latitude, point.longitude)
            for point in highest_cost_points[: count - len(means)]
        ]
        if (
            not new_centroids
            and len(means) == len(centroids)
            and max(map(math.dist, centroids, means)) <= _TOLERANCE
        ):
            return centroids
        centroids = means + new_centroids
    raise RuntimeError(f"hubs did not settle in {_MAX_ITERATIONS} passes")


def _fit_centroids(points_df: DataFrame, count: int) -> list[Position]:
    if points_df.count() <= count:
        return sorted(map(tuple, points_df.select(*COORDINATES).collect()))
    features_df = points_df.withColumn(
        "features", array_to_vector(F.array(*COORDINATES))
    )
    model = KMeans(
        k=count, weightCol="site_count", tol=_TOLERANCE, maxIter=50, seed=1
    ).fit(features_df)
    return refine_centroids(
        points_df,
        [tuple(centroid.tolist()) for centroid in model.clusterCenters()],
        count,
    )


def _compute_cluster_stats(
    points_df: DataFrame, centroids: Sequence[Position]
) -> list[Row]:
    """Return each non-empty cluster's weighted mean, point count and highest-cost point, ordered by ``hub_no``."""
    weight = F.col("site_count")
    stats_df = (
        _assign_nearest_hub(points_df, centroids)
        .groupBy("hub_no")
        .agg(
            *[
                (F.sum(weight * F.col(name)) / F.sum(weight)).alias(name)
                for name in COORDINATES
            ],
            F.count("*").alias("spots"),
            F.max(F.struct((weight * F.col("cost")).alias("cost"), *COORDINATES)).alias(
                "worst"
            ),
        )
    )
    return sorted(stats_df.collect())


def _assign_nearest_hub(df: DataFrame, centroids: Sequence[Position]) -> DataFrame:
    """Add the ``cost`` and ``hub_no`` of each row's nearest hub, breaking ties by lowest ``hub_no``."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    offsets = [
        (latitude - hub_lat, longitude - hub_lon) for hub_lat, hub_lon in centroids
    ]
    costs = F.array(*[d_lat * d_lat + d_lon * d_lon for d_lat, d_lon in offsets]).cast(
        "array<double>"
    )
    return (
        df.withColumn("costs", costs)
        .withColumn("cost", F.array_min("costs"))
        .withColumn("hub_no", F.array_position("costs", F.col("cost")).cast("int"))
        .drop("costs")
    )
