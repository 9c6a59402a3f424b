"""Outlier trimming and clustering of delivery locations, and per-customer location features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlane.functions.numeric import flag
from dishlane.operators.frames import create_literal_table
from dishlane.operators.kmeans import (
    Centers,
    KMeansSettings,
    cluster_statistics,
    fit_kmeans,
    sweep_kmeans,
)
from dishlane.operators.quantiles import estimated_quantiles, exact_quantiles

COORDINATES = ["latitude", "longitude"]

# Quantile bounds for each coordinate, cluster count settings, and the location types that get a pct_* feature.
TRIM_QUANTILES = (0.01, 0.99)
LOCATIONS_PER_CLUSTER = 1000
MIN_CLUSTERS, MAX_CLUSTERS = 5, 15
UNKNOWN_TYPE = "Unknown"
LOCATION_TYPES = ("Home", "Work", "Other", UNKNOWN_TYPE)

NO_CLUSTER = -1

# A center has converged once it is within about 500 m of the mean of its assigned locations.
KMEANS_SETTINGS = KMeansSettings(tolerance=0.005)


@dataclass(frozen=True)
class CoordinateBounds:
    """Inclusive lower and upper bounds for each coordinate."""

    latitude: list[float | None]
    longitude: list[float | None]

    @classmethod
    def fit(cls, locations: DataFrame, exact: bool = True) -> CoordinateBounds:
        """Compute quantile bounds for each coordinate independently. Approximate quantiles need only one scan."""
        quantile_fn = exact_quantiles if exact else estimated_quantiles
        return cls(**quantile_fn(locations, dict.fromkeys(COORDINATES, TRIM_QUANTILES)))

    def contains(self) -> Column:
        """Return a predicate for both coordinates being within bounds (inclusive). Never true if either is null."""
        return F.col("latitude").between(*self.latitude) & F.col("longitude").between(
            *self.longitude
        )


def trim_locations(locations: DataFrame, bounds: CoordinateBounds) -> DataFrame:
    """Drop the rows outside the bounds and add ``location_type_clean``."""
    clean_type = F.coalesce("location_type", F.lit(UNKNOWN_TYPE))
    return locations.filter(bounds.contains()).withColumn(
        "location_type_clean", clean_type
    )


def choose_cluster_count(n_locations: int) -> int:
    """Choose the number of clusters from the location count, clamped to the allowed range."""
    return max(MIN_CLUSTERS, min(n_locations // LOCATIONS_PER_CLUSTER, MAX_CLUSTERS))


@dataclass(frozen=True)
class LocationModel:
    """Coordinate bounds and the k-means clusters fitted on the in-bounds locations, in unscaled degrees."""

    bounds: CoordinateBounds
    clusters: Centers
    k: int

    @classmethod
    def fit(cls, locations: DataFrame, clustered: bool = True) -> LocationModel:
        """Fit the coordinate bounds and, if ``clustered`` is true, the k-means clusters."""
        bounds = CoordinateBounds.fit(locations)
        if not clustered:
            return cls(bounds, Centers(COORDINATES, []), 0)
        points = locations.filter(bounds.contains())
        (clusters,) = fit_kmeans(
            points,
            COORDINATES,
            lambda n_points: [choose_cluster_count(n_points)],
            KMEANS_SETTINGS,
        )
        return cls(bounds, clusters, clusters.k)

    def assign(self, locations: DataFrame) -> DataFrame:
        """Add ``in_bounds``, ``location_cluster`` and the cluster center. Out-of-bounds rows get ``NO_CLUSTER``."""
        in_bounds = F.coalesce(self.bounds.contains(), F.lit(False))
        cluster = F.col("location_cluster")
        return (
            self.clusters.assign(
                locations.withColumn("in_bounds", in_bounds), "location_cluster"
            )
            .withColumn(
                "location_cluster",
                F.when(F.col("in_bounds"), cluster).otherwise(NO_CLUSTER),
            )
            .withColumns(
                {
                    f"center_{axis}": self.clusters.coordinate(cluster, axis)
                    for axis in COORDINATES
                }
            )
        )

    def transform(self, locations: DataFrame) -> DataFrame:
        """Drop out-of-bounds locations and assign the rest to clusters."""
        return self.assign(trim_locations(locations, self.bounds))


def build_location_features(locations: DataFrame, model: LocationModel) -> DataFrame:
    """Aggregate in-bounds locations by ``dataset`` and customer.

    The features cover location count, most frequent cluster, mean coordinates and the share of each location type.
    """
    # One count per cluster lets us find the most frequent cluster in the same aggregation.
    cluster_counts = F.array(
        *[
            F.count_if(F.col("location_cluster") == cluster)
            for cluster in range(max(model.k, 1))
        ]
    )
    type_shares = [
        F.avg(flag(F.col("location_type_clean") == loc_type)).alias(
            f"pct_{loc_type.lower()}"
        )
        for loc_type in LOCATION_TYPES
    ]
    return (
        model.transform(locations.filter(F.col("customer_id").isNotNull()))
        .groupBy("dataset", "customer_id")
        .agg(
            F.count("location_number").alias("num_locations"),
            F.max("location_number").alias("max_location_num"),
            (F.array_position(cluster_counts, F.array_max(cluster_counts)) - 1)
            .cast("int")
            .alias("primary_cluster"),
            F.avg("latitude").alias("avg_latitude"),
            F.avg("longitude").alias("avg_longitude"),
            *type_shares,
        )
    )


def sweep_cluster_counts(locations: DataFrame) -> DataFrame:
    """Return the size and cost of every cluster for each allowed k, up to the number of distinct in-bounds points."""
    points = locations.filter(CoordinateBounds.fit(locations).contains())
    models = sweep_kmeans(
        points, COORDINATES, range(MIN_CLUSTERS, MAX_CLUSTERS + 1), KMEANS_SETTINGS
    )
    cluster_stats = cluster_statistics(points, models).collect() if models else []
    n_points = sum(row.n for row in cluster_stats if row.model == 0)
    rows = [
        (
            models[row.model].k,
            row.cluster,
            *models[row.model].centers[row.cluster],
            row.n,
            row.cost,
            n_points,
        )
        for row in cluster_stats
    ]
    return create_literal_table(
        locations.sparkSession,
        sorted(rows),
        "k int, location_cluster int, center_latitude double, center_longitude double, "
        "n_locations bigint, cost double, n_points bigint",
    )
