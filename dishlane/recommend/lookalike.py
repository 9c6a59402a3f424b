"""Find train customers similar to a cold-start customer, using features that need no order history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.features.assembly import FEATURES, ORDER_FEATURES
from dishlane.features.cohorts import TEST, TRAIN, filter_cohort
from dishlane.operators.frames import filter_not_null
from dishlane.operators.ranking import top_per_group
from dishlane.operators.scaling import Standardizer
from dishlane.operators.vector_search import SearchSettings, nearest_vectors
from dishlane.runtime import materialize

# The cluster ID is categorical, so it is excluded from distance calculations.
SIMILARITY_FEATURES = [
    name
    for name in FEATURES
    if name not in ORDER_FEATURES and name != "primary_cluster"
]


def build_customer_vectors(features: DataFrame) -> DataFrame:
    """Return ``dataset``, ``id`` and a standardized ``vector`` from the unscaled features of both cohorts.

    Missing values are imputed with the train mean, and rows with the same ID in a cohort are averaged.
    """
    features = materialize(
        features.select("dataset", "customer_id", *SIMILARITY_FEATURES)
    )
    scaler = Standardizer.fit(filter_cohort(features, TRAIN), SIMILARITY_FEATURES)
    vector = F.array(
        *[
            F.avg(F.coalesce(scaler.scaled(name), F.lit(0.0)))
            for name in SIMILARITY_FEATURES
        ]
    )
    grouped = filter_not_null(features, "customer_id").groupBy(
        "dataset", F.col("customer_id").alias("id")
    )
    return materialize(grouped.agg(vector.alias("vector")))


def find_lookalikes(
    vectors: DataFrame,
    orders: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find each test customer's ``k`` approximate nearest neighbors among other train customers with orders."""
    ids_with_orders = orders.select(F.col("customer_id").alias("id")).distinct()
    candidates = filter_cohort(vectors, TRAIN).join(ids_with_orders, "id", "left_semi")
    # Fetch k + 1 neighbors to allow for a self-match when a test customer is also in train.
    matches = nearest_vectors(filter_cohort(vectors, TEST), candidates, k + 1, settings)
    neighbors = matches.filter(F.col("id") != F.col("match")).toDF(
        "customer_id", "train_customer_id", "distance"
    )
    ranked = top_per_group(
        neighbors,
        ["customer_id"],
        ["distance", "train_customer_id"],
        k,
        "neighbor_rank",
    )
    return ranked.select(
        "customer_id", "neighbor_rank", "train_customer_id", "distance"
    )
