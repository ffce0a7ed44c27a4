"""K-means clustering of stations by climate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stationcast.execution import materialize
from stationcast.functions.values import all_valid_measurements
from stationcast.schema import MEASUREMENTS, SEED

CLIMATE_MEANS = {
    f"mean_{name}": name for name in ("temperature", "pressure", "humidity")
}

# Relative tolerance below which differences between means are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12
_MAX_SEED_ATTEMPTS = 10


def climate_clusters(
    observations: DataFrame, num_clusters: int = 5, seed: int = SEED
) -> DataFrame:
    """Return each station's `CLIMATE_MEANS` and its k-means cluster on the standardised means.

    Clusters are non-empty and numbered from 0 in order of their minimum station id. If there are
    too few distinct points, each one forms its own cluster.
    """
    station_means = materialize(
        observations.filter(all_valid_measurements(MEASUREMENTS))
        .groupBy("station_id")
        .agg(*(F.avg(name).alias(mean_col) for mean_col, name in CLIMATE_MEANS.items()))
    )
    points = station_means.withColumn("point", _standardise_features(station_means))
    assignments = points.withColumn("label", F.col("point"))
    clusters = _min_station_per_cluster(assignments).take(num_clusters + 1)
    if len(clusters) > num_clusters:
        assignments, clusters = _fit_k_means(points, num_clusters, seed)

    cluster_no = F.lit(None).cast("int")
    for index, cluster in enumerate(
        sorted(clusters, key=lambda row: row.first_station)
    ):
        cluster_no = F.when(F.col("label") == F.lit(cluster.label), index).otherwise(
            cluster_no
        )
    return assignments.select(*station_means.columns, cluster_no.alias("cluster_no"))


def _standardise_features(station_means: DataFrame) -> Column:
    stats = station_means.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in CLIMATE_MEANS)
    )
    z_scores = []
    for name, (mean, stddev) in zip(CLIMATE_MEANS, stats.first()):
        is_constant = mean is None or stddev <= _ROUNDING_TOLERANCE * abs(mean)
        z_scores.append(F.lit(0.0) if is_constant else (F.col(name) - mean) / stddev)
    return F.array(*z_scores)


def _fit_k_means(
    points: DataFrame, num_clusters: int, seed: int
) -> tuple[DataFrame, list[Row]]:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    k_means = KMeans(predictionCol="label", k=num_clusters, initSteps=5, maxIter=200)
    for attempt in range(_MAX_SEED_ATTEMPTS):
        assignments = k_means.setSeed(seed + attempt).fit(vectors).transform(vectors)
        clusters = _min_station_per_cluster(assignments).collect()
        if len(clusters) == num_clusters:
            return assignments, clusters
    raise RuntimeError(
        f"k-means left a cluster empty from {_MAX_SEED_ATTEMPTS} different starts"
    )


def _min_station_per_cluster(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("label").agg(F.min("station_id").alias("first_station"))
