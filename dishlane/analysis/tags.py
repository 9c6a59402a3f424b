"""Sales performance by vendor tag, and customer tag affinity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.features.interactions import PAIR_KEYS
from dishlane.features.tags import fit_vocabulary, tag_numbers, tag_tokens
from dishlane.functions.numeric import sum_or_zero
from dishlane.operators.frames import filter_not_null
from dishlane.operators.joins import broadcast_if_small, lookup
from dishlane.runtime import run_concurrently, materialize, get_shuffle_partitions

# Target number of (order, vendor tag) pairs per task.
TAGGED_ORDERS_PER_TASK = 1_000_000


def compute_tag_performance(vendors: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute vendor, order and customer counts, revenue and mean rating for each tag.

    An order counts toward each of its vendor's tags. Orders are pre-aggregated by vendor to limit fan-out in the tag
    join. Only the distinct customer count needs a finer grain.
    """
    tags_df = (
        tag_tokens(vendors)
        .filter(F.col("tag") != "")
        .distinct()
        .toDF("vendor_id", "tag")
    )
    vendor_totals_df = orders.groupBy("vendor_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("grand_total").alias("revenue"),
        F.sum("vendor_rating").alias("rating_sum"),
        F.count("vendor_rating").alias("ratings"),
        F.count("customer_id").alias("customer_orders"),
    )
    tags_df, vendor_totals_df = run_concurrently(
        orders.sparkSession,
        partial(materialize, tags_df),
        partial(materialize, vendor_totals_df),
    )
    tag_totals_df = (
        tags_df.join(vendor_totals_df, "vendor_id", "left")
        .groupBy("tag")
        .agg(
            F.count("*").alias("n_vendors"),
            F.sum("orders").alias("total_orders"),
            F.sum("revenue").alias("total_revenue"),
            F.try_divide(F.sum("rating_sum"), F.sum("ratings")).alias(
                "avg_customer_rating"
            ),
        )
    )
    reach_df = (
        _get_distinct_tag_customers(tags_df, orders, vendor_totals_df)
        .groupBy("tag")
        .agg(F.count("*").alias("unique_customers"))
    )
    return (
        tag_totals_df.join(reach_df, "tag", "left")
        .select(
            "tag",
            "n_vendors",
            "total_orders",
            "unique_customers",
            "total_revenue",
            "avg_customer_rating",
        )
        .fillna(0)
    )


def compute_tag_affinity(vendors: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each customer's order count and order share for each frequent tag."""
    vocabulary = fit_vocabulary(vendors)
    vendor_tags_df = vendors.select(
        F.col("id").alias("vendor_id"), tag_numbers(vocabulary).alias("tags")
    )
    order_counts_df = (
        filter_not_null(orders, "customer_id")
        .groupBy(PAIR_KEYS)
        .agg(F.count("*").alias("n"))
    )
    # One conditional sum per tag lets a single aggregation compute both the per-tag counts and the total.
    tag_counts = [
        sum_or_zero(F.when(F.array_contains("tags", index), F.col("n")))
        for index in range(len(vocabulary))
    ]
    return (
        lookup(order_counts_df, vendor_tags_df, "vendor_id")
        .groupBy("customer_id")
        .agg(
            F.sum("n").alias("total"),
            F.array(*tag_counts).cast("array<bigint>").alias("per_tag"),
        )
        .select(
            "customer_id", "total", F.posexplode("per_tag").alias("number", "n_orders")
        )
        .filter(F.col("n_orders") > 0)
        .select(
            "customer_id",
            F.get(F.lit(vocabulary), "number").cast("string").alias("tag"),
            "n_orders",
            (F.col("n_orders") / F.col("total")).alias("order_share"),
        )
    )


def _get_distinct_tag_customers(
    tags_df: DataFrame, orders: DataFrame, vendor_totals_df: DataFrame
) -> DataFrame:
    """Return distinct (``tag``, ``customer_id``) pairs, sizing partitions by the estimated join output.

    Spark sizes and splits tasks by input size only, so a single task would process every customer-tag pair of a large
    vendor. To avoid this skew, such a vendor's customers are salted and its tags are replicated for each salt value.
    """
    fanout_df = tags_df.groupBy("vendor_id").count().join(vendor_totals_df, "vendor_id")
    fanout_df = materialize(
        fanout_df.select(
            "vendor_id", (F.col("count") * F.col("customer_orders")).alias("load")
        )
    )
    estimated_rows = fanout_df.agg(sum_or_zero("load")).first()[0]
    n_partitions = max(
        int(estimated_rows) // TAGGED_ORDERS_PER_TASK + 1,
        get_shuffle_partitions(orders.sparkSession),
    )
    hot_vendors_df = fanout_df.select(
        "vendor_id", F.ceil(F.col("load") / TAGGED_ORDERS_PER_TASK).alias("slices")
    ).filter("slices > 1")
    hot_vendors_df = broadcast_if_small(hot_vendors_df)
    n_salts = F.coalesce("slices", F.lit(1))
    join_keys = ["vendor_id", "slice"]

    pairs_df = (
        filter_not_null(orders, *PAIR_KEYS)
        .select(PAIR_KEYS)
        .distinct()
        .join(hot_vendors_df, "vendor_id", "left")
    )
    salted_pairs_df = pairs_df.select(
        *PAIR_KEYS, F.pmod(F.xxhash64("customer_id"), n_salts).alias("slice")
    )
    replicated_tags_df = tags_df.join(hot_vendors_df, "vendor_id", "left").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    joined_df = salted_pairs_df.repartition(n_partitions, *join_keys).join(
        replicated_tags_df.repartition(n_partitions, *join_keys).hint("shuffle_hash"),
        join_keys,
    )
    return (
        joined_df.select("tag", "customer_id")
        .repartition(n_partitions, "tag", "customer_id")
        .distinct()
    )
