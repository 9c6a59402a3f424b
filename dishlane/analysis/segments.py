"""Customer segmentation by demographics and by ordering behavior."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.features.orders import is_flag_set
from dishlane.functions.numeric import flag, mean_or_zero, sum_or_zero
from dishlane.operators.frames import filter_not_null
from dishlane.operators.kmeans import (
    Centers,
    KMeansSettings,
    cluster_statistics,
    fit_kmeans,
)
from dishlane.operators.scaling import Standardizer
from dishlane.runtime import materialize

BEHAVIOR_FEATURES = ["orders", "value", "vendors", "favorite"]
KMEANS_SETTINGS = KMeansSettings(tolerance=0.003)


def summarize_demographics(clean_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate customers, orders and spend by gender and age group. Duplicate customer rows count once."""
    segment_cols = ["gender_clean", "age_group"]
    members_df = (
        filter_not_null(clean_customers, "customer_id")
        .select("customer_id", *segment_cols)
        .distinct()
    )
    spend_df = orders.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"), F.sum("grand_total").alias("spent")
    )
    return (
        members_df.join(spend_df, "customer_id", "left")
        .groupBy(segment_cols)
        .agg(
            F.count("*").alias("n_customers"),
            F.count("orders").alias("n_ordering"),
            sum_or_zero("orders").alias("total_orders"),
            sum_or_zero("spent").alias("total_spent"),
        )
        .withColumn("spend_per_customer", F.col("total_spent") / F.col("n_customers"))
    )


def build_behavior_features(orders: DataFrame) -> DataFrame:
    """Compute ``BEHAVIOR_FEATURES`` for each customer with orders, and materialize the result for reuse."""
    return materialize(
        filter_not_null(orders, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("orders"),
            mean_or_zero("grand_total").alias("value"),
            F.count_distinct("vendor_id").alias("vendors"),
            F.avg(flag(is_flag_set("is_favorite"))).alias("favorite"),
        )
    )


@dataclass(frozen=True)
class BehaviorSegments:
    """K-means model over the standardized output of :func:`build_behavior_features`.

    Segments are numbered by ascending mean order count.
    """

    scaler: Standardizer
    segments: Centers

    @classmethod
    def fit(cls, features_df: DataFrame, k: int = 5) -> BehaviorSegments:
        scaler = Standardizer.fit(features_df, BEHAVIOR_FEATURES)
        scaled_df = scaler.transform(features_df)
        (model,) = fit_kmeans(
            scaled_df, BEHAVIOR_FEATURES, lambda _: [k], KMEANS_SETTINGS
        )
        stats = cluster_statistics(scaled_df, [model]).collect() if model.k else []
        sorted_centers = [
            model.centers[row.cluster]
            for row in sorted(stats, key=lambda row: (row.orders, row.cluster))
        ]
        return cls(scaler, Centers(BEHAVIOR_FEATURES, sorted_centers))

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Return each customer's z-scores and assigned ``segment``."""
        z_scores = [F.col(name).alias(f"z_{name}") for name in BEHAVIOR_FEATURES]
        assigned_df = self.segments.assign(
            self.scaler.transform(features_df), "segment"
        )
        return assigned_df.select("customer_id", *z_scores, "segment")
