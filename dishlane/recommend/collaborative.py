"""Item-based collaborative filtering: recommend unseen vendors based on shared customers.

Preferences are local because a customer can only order within a town. A sparse vendor-to-vendor model
preserves that structure for any number of towns and avoids scoring every vendor for each customer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.features.interactions import PAIR_KEYS
from dishlane.functions.numeric import quantized_sort_key
from dishlane.operators.cooccurrence import (
    SimilarityMeasure,
    conditional_share,
    cosine,
    top_neighbors,
)
from dishlane.operators.frames import repartition_for_fanout, union_all, value_counts
from dishlane.operators.joins import broadcast_if_small, lookup
from dishlane.operators.ranking import SortOrder, top_per_group, with_row_number
from dishlane.runtime import run_concurrently, materialize

MAX_VENDORS_IN_ONE_TASK = 1_000

_RESULT = ["customer_id", "vendor_rank", "vendor_id", "score"]


def similar_vendors(
    orders: DataFrame, k: int = 10, measure: SimilarityMeasure = cosine
) -> DataFrame:
    """Return each vendor's ``k`` most similar vendors by customer co-occurrence, using all customers."""
    memberships = orders.select(
        F.col("customer_id").alias("group"), F.col("vendor_id").alias("item")
    )
    neighbors = top_neighbors(memberships, k, measure)
    return neighbors.toDF(
        "vendor_id", "similar_rank", "similar_vendor_id", "n_shared", "similarity"
    )


def recommend_similar(
    orders: DataFrame, k: int = 5, n_neighbors: int = 10
) -> DataFrame:
    """Return each customer's top ``k`` unseen vendors by total similarity to the vendors they have ordered from."""
    counts = order_counts(orders)
    order_by = [quantized_sort_key("score").desc(), "vendor_id"]
    return _top_unseen_vendors(
        counts, similar_vendors(counts, n_neighbors), F.col("similarity"), order_by, k
    )


def order_counts(orders: DataFrame) -> DataFrame:
    """Return the order row count ``n`` for each customer-vendor pair, materialized for reuse."""
    return materialize(value_counts(orders, *PAIR_KEYS))


@dataclass(frozen=True)
class VendorAffinityModel:
    """Item-based recommender using conditional order probabilities between vendors, with a popularity fallback."""

    neighbors: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame, n_neighbors: int = 30) -> VendorAffinityModel:
        """Fit the model on the output of :func:`order_counts`."""
        totals = counts.groupBy("vendor_id").agg(F.sum("n").alias("n_orders"))
        model_tables = run_concurrently(
            counts.sparkSession,
            lambda: similar_vendors(counts, n_neighbors, conditional_share),
            lambda: with_row_number(
                totals, [F.desc("n_orders"), "vendor_id"], "position"
            ),
        )
        return cls(*model_tables)

    def save(self, folder: str) -> None:
        self.neighbors.write.parquet(f"{folder}/neighbors")
        self.popularity.write.parquet(f"{folder}/popularity")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VendorAffinityModel:
        return cls(
            spark.read.parquet(f"{folder}/neighbors"),
            spark.read.parquet(f"{folder}/popularity"),
        )

    def recommend(self, counts: DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` unseen vendors for each customer in the output of :func:`order_counts`.

        A candidate's score is the sum of its similarities from the customer's vendors, each weighted by
        ``log1p`` of the customer's order count at that vendor. Fallback candidates, which are not neighbors
        of any of those vendors, are scored by their negated popularity rank.
        """
        order_by = [F.desc("score"), "vendor_id"]
        weighted_similarity = F.log1p("n") * F.col("similarity")
        recs = materialize(
            _top_unseen_vendors(
                counts, self.neighbors, weighted_similarity, order_by, k
            )
        )

        kth_recs = recs.filter(F.col("vendor_rank") == k).select(
            "customer_id", "vendor_rank"
        )
        seen_counts = value_counts(counts, "customer_id", count="n_tried").join(
            kth_recs, "customer_id", "left"
        )
        fallback_customers = materialize(
            seen_counts.filter(F.col("vendor_rank").isNull()).drop("vendor_rank")
        )
        fallback_ids = broadcast_if_small(fallback_customers.select("customer_id"))
        excluded = union_all([counts.select(PAIR_KEYS), recs.select(PAIR_KEYS)]).join(
            fallback_ids, "customer_id", "left_semi"
        )
        candidates = union_all(
            [
                recs.join(fallback_ids, "customer_id", "left_semi"),
                self._most_popular(fallback_customers, excluded, k),
            ]
        )
        reranked = top_per_group(
            candidates, ["customer_id"], order_by, k, "vendor_rank"
        )
        return recs.join(fallback_ids, "customer_id", "left_anti").unionByName(reranked)

    def _most_popular(
        self, customers: DataFrame, excluded_pairs: DataFrame, k: int
    ) -> DataFrame:
        """Return enough popular vendors to bring each customer to ``k`` results, omitting ``excluded_pairs``."""
        positions = F.sequence(F.lit(1).cast("bigint"), F.col("n_tried") + k)
        return (
            customers.select("customer_id", F.explode(positions).alias("position"))
            .join(self.popularity, "position")
            .join(excluded_pairs, PAIR_KEYS, "left_anti")
            .select(*PAIR_KEYS, (-F.col("position")).cast("double").alias("score"))
        )


def _top_unseen_vendors(
    counts: DataFrame, neighbors: DataFrame, weight: Column, order_by: SortOrder, k: int
) -> DataFrame:
    """Score the neighbors of each customer's vendors by summing ``weight``, and return the top ``k`` unseen ones.

    Rows are repartitioned by customer before the neighbor arrays are exploded, so aggregation and ranking
    need no further shuffle. Skewed customers, with very many vendors, stay distributed across tasks.
    """
    neighbor_arrays = neighbors.groupBy("vendor_id").agg(
        F.collect_list(F.struct("similar_vendor_id", "similarity")).alias("neighbors")
    )
    joined, skewed_keys = run_concurrently(
        counts.sparkSession,
        lambda: lookup(counts, neighbor_arrays, "vendor_id"),
        lambda: materialize(
            value_counts(counts, "customer_id").filter(
                F.col("n") > MAX_VENDORS_IN_ONE_TASK
            )
        ),
    )

    def rank_candidates(df: DataFrame) -> DataFrame:
        # A self-edge with null similarity marks the vendor as seen, which avoids an anti join.
        self_edge = F.array(
            F.struct(
                F.col("vendor_id").alias("similar_vendor_id"),
                F.lit(None).alias("similarity"),
            )
        )
        scores = (
            df.select(
                "customer_id",
                "n",
                F.inline(F.concat(self_edge, F.coalesce("neighbors", F.array()))),
            )
            .groupBy("customer_id", F.col("similar_vendor_id").alias("vendor_id"))
            .agg(
                F.sum(weight).alias("score"),
                F.bool_or(F.col("similarity").isNull()).alias("used"),
            )
        )
        return top_per_group(
            scores.filter("NOT used"), ["customer_id"], order_by, k, "vendor_rank"
        ).select(_RESULT)

    if skewed_keys.isEmpty():
        return rank_candidates(repartition_for_fanout(joined, "customer_id"))
    skewed_keys = broadcast_if_small(skewed_keys)
    non_skewed = repartition_for_fanout(
        joined.join(skewed_keys, "customer_id", "left_anti"), "customer_id"
    )
    return rank_candidates(non_skewed).unionByName(
        rank_candidates(joined.join(skewed_keys, "customer_id", "left_semi"))
    )
