"""Cluster pickup zones by hourly demand profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.scratch import materialize

_MAX_ITERATIONS = 1000
_MAX_INIT_ATTEMPTS = 20


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return each pickup zone's `total_trips` and `profile`, the fraction of its trips in each of the 24 hours."""
    by_hour = trips.groupBy(
        F.col("pickup_location_id").alias("pickup_zone"),
        F.hour("pickup_datetime").alias("hour"),
    )
    hourly_shares = (
        F.expr(f"sum(IF(hour = {hour}, count, 0)) / sum(count)") for hour in range(24)
    )
    by_zone = by_hour.count().groupBy("pickup_zone")
    return by_zone.agg(
        F.sum("count").alias("total_trips"), F.array(*hourly_shares).alias("profile")
    )


def cluster_zones(trips: DataFrame, types: int = 4, seed: int = 1) -> DataFrame:
    """Assign each pickup zone a `cluster_id` using k-means on its hourly profile, weighting all zones equally.

    Produces `types` non-empty clusters unless there are fewer distinct profiles. A run that leaves a
    cluster empty is retried with a new seed.
    """
    profiles = materialize(hourly_profiles(trips), "profiles")
    zone_features = profiles.select(
        "pickup_zone", "total_trips", array_to_vector("profile").alias("features")
    )
    n_clusters = profiles.select("profile").distinct().limit(types).count()
    if n_clusters < 2:
        return zone_features.select(
            "pickup_zone", "total_trips", F.lit(0).cast("bigint").alias("cluster_id")
        )

    for attempt in range(_MAX_INIT_ATTEMPTS):
        model = KMeans(
            k=n_clusters, seed=seed + attempt, tol=1e-9, maxIter=_MAX_ITERATIONS
        ).fit(zone_features)
        cluster_sizes = model.summary.clusterSizes
        if (
            len(cluster_sizes) == n_clusters
            and all(cluster_sizes)
            and model.summary.numIter < _MAX_ITERATIONS
        ):
            cluster_id = F.col("prediction").cast("bigint").alias("cluster_id")
            return model.transform(zone_features).select(
                "pickup_zone", "total_trips", cluster_id
            )
    raise RuntimeError(
        f"k-means found no {n_clusters} settled clusters in {_MAX_INIT_ATTEMPTS} starts"
    )
