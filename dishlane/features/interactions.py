"""The sparse customer-vendor interaction matrix and its vendor- and customer-level aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.features.orders import is_flag_set
from dishlane.functions.numeric import quantized_sort_key, mean_or_zero, sum_or_zero
from dishlane.operators.frames import filter_not_null
from dishlane.operators.ranking import with_percentile_ranks
from dishlane.runtime import materialize
from dishlane.sources import feature_store, versions
from dishlane.sources.csv_files import read_table_csv, write_table_csv

PAIR_KEYS = ["customer_id", "vendor_id"]

# Signal weights for the interaction score, and the maximum of the rating scale.
SCORE_WEIGHTS = {"orders": 0.4, "spend": 0.3, "favorites": 0.2, "rating": 0.1}
MAX_RATING = 5


def aggregate_pair_totals(orders: DataFrame) -> DataFrame:
    """Aggregate order count, spend, favorites and mean rating per customer-vendor pair. Supports streaming input."""
    return (
        filter_not_null(orders, *PAIR_KEYS)
        .groupBy(PAIR_KEYS)
        .agg(
            F.count("order_id").alias("order_count"),
            sum_or_zero("grand_total").alias("total_spent"),
            F.count_if(is_flag_set("is_favorite")).alias("favorite_count"),
            mean_or_zero("vendor_rating").alias("avg_rating"),
        )
    )


def pair_totals_from_aggregates(order_aggregates: DataFrame) -> DataFrame:
    """Derive the result of :func:`aggregate_pair_totals` from pre-aggregated orders, without a shuffle."""
    return filter_not_null(order_aggregates, *PAIR_KEYS).select(
        *PAIR_KEYS,
        F.col("n_orders").alias("order_count"),
        F.coalesce("grand_total", F.lit(0)).alias("total_spent"),
        F.col("n_favorites").alias("favorite_count"),
        F.coalesce(F.try_divide("vendor_rating", "n_vendor_rating"), F.lit(0.0)).alias(
            "avg_rating"
        ),
    )


def with_interaction_score(pair_totals: DataFrame) -> DataFrame:
    """Add ``interaction_score`` to the materialized output of :func:`aggregate_pair_totals`.

    Spend is normalized by its maximum; if the maximum is 0, all scores are null.
    """
    (max_spend,) = pair_totals.agg(F.max("total_spent")).first()
    signals = {
        "orders": F.col("order_count"),
        "spend": F.try_divide("total_spent", F.lit(max_spend)),
        "favorites": F.col("favorite_count"),
        "rating": F.col("avg_rating") / MAX_RATING,
    }
    return pair_totals.withColumn(
        "interaction_score",
        sum(SCORE_WEIGHTS[name] * signals[name] for name in signals),
    )


def build_interactions(orders: DataFrame) -> DataFrame:
    """Build the scored matrix, one row per observed pair. The totals are materialized, so reuse is cheap."""
    return with_interaction_score(materialize(aggregate_pair_totals(orders)))


def publish_interactions(interactions: DataFrame, output_dir: str) -> DataFrame:
    """Publish the matrix as CSV in ``output_dir``, replacing any previous version, and read it back."""
    with versions.publish(interactions.sparkSession, output_dir) as path:
        write_table_csv(interactions, f"{path}/{feature_store.INTERACTIONS}")
    return read_table_csv(
        interactions.sparkSession, f"{path}/{feature_store.INTERACTIONS}"
    )


def rank_vendors(interactions: DataFrame) -> DataFrame:
    """Aggregate interactions by vendor and add percentile ranks by order count and by mean score."""
    vendor_totals = interactions.groupBy("vendor_id").agg(
        F.sum("order_count").alias("order_count"),
        F.avg("interaction_score").alias("interaction_score"),
        F.sum("total_spent").alias("total_spent"),
    )
    rank_keys = {
        "popularity_rank": F.col("order_count"),
        "quality_score": quantized_sort_key("interaction_score"),
    }
    return with_percentile_ranks(materialize(vendor_totals), rank_keys)


def build_customer_profiles(interactions: DataFrame) -> DataFrame:
    """Compute each customer's total order count, and their mean spend and interaction score across vendors."""
    return interactions.groupBy("customer_id").agg(
        F.sum("order_count").alias("order_count"),
        F.avg("total_spent").alias("avg_pair_spent"),
        F.avg("interaction_score").alias("avg_interaction_score"),
    )
