"""Point-in-time features for each order, as of the time it was placed.

The other feature tables aggregate all orders, so using them to train an order prediction model leaks the target
order and later ones. Here an order's history includes only the records received before it was placed. Earlier orders
that had not yet arrived are excluded, just as they would have been in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.features.interactions import PAIR_KEYS
from dishlane.features.orders import is_flag_set
from dishlane.features.vendors import POPULARITY_WEIGHTS
from dishlane.functions.numeric import flag
from dishlane.operators.as_of import Timelines
from dishlane.operators.frames import filter_not_null, union_all
from dishlane.runtime import run_concurrently, materialize

ORDER_COLUMNS = ["order_id", *PAIR_KEYS, "location_number", "ordered_at"]
REQUIRED_COLUMNS = [
    *ORDER_COLUMNS,
    "received_at",
    "grand_total",
    "is_favorite",
    "vendor_rating",
]

# One entry per feature group: the column prefix, the keys that join an order to its history, and the name of
# the distinct vendor or customer count, if any.
_AGGREGATION_LEVELS = [
    ("customer", ["customer_id"], "vendors"),
    ("vendor", ["vendor_id"], "customers"),
    ("pair", PAIR_KEYS, None),
]
_POPULARITY_COUNTS = {
    "total_orders": "vendor_orders",
    "unique_customers": "vendor_customers",
    "total_favorites": "vendor_favorites",
}


def build_point_in_time_features(orders: DataFrame) -> DataFrame:
    """Build one feature row per order record with a non-null customer, vendor and ``ordered_at``.

    An order's history is every record received (and placed, if that time is known) strictly before its ``ordered_at``.
    It is aggregated by customer, vendor and customer-vendor pair into ``orders`` (the count of non-null order ids),
    ``spent``, ``favorites`` and ``avg_rating``. Each row also has the customer's distinct vendor count and the vendor's
    distinct customer count and ``popularity_score``. Duplicate records are counted, nulls are ignored, and features
    default to 0 when there is no history.
    """
    features = filter_not_null(orders, *PAIR_KEYS, "ordered_at").select(ORDER_COLUMNS)
    increments = _build_history_increments(orders)
    event_times = union_all(
        df.select(*PAIR_KEYS, "ordered_at") for df in (features, increments)
    )
    first_interactions, plans = run_concurrently(
        orders.sparkSession,
        lambda: materialize(
            filter_not_null(increments, *PAIR_KEYS)
            .groupBy(PAIR_KEYS)
            .agg(F.min("ordered_at").alias("ordered_at"))
        ),
        lambda: Timelines.plan(
            event_times, "ordered_at", *[keys for _, keys, _ in _AGGREGATION_LEVELS]
        ),
    )
    for (prefix, keys, distinct_count_col), timelines in zip(
        _AGGREGATION_LEVELS, plans
    ):
        events = (
            union_all(
                [
                    increments,
                    first_interactions.withColumn(distinct_count_col, F.lit(1)),
                ]
            )
            if distinct_count_col
            else increments
        )
        measures = [
            F.col(name).alias(f"{prefix}_{name}")
            for name in events.columns
            if name not in event_times.columns
        ]
        features = timelines.with_earlier_totals(
            features, events.select(*keys, "ordered_at", *measures)
        )
        features = _with_mean_rating(features, prefix)
        if prefix == "vendor":
            popularity = sum(
                weight * F.col(_POPULARITY_COUNTS[name])
                for name, weight in POPULARITY_WEIGHTS.items()
            )
            features = features.withColumn("popularity_score", popularity)
    return features


def _build_history_increments(orders: DataFrame) -> DataFrame:
    """Return each record's contribution to the running totals.

    The output ``ordered_at`` is the record's effective time: it counts only toward orders placed after that.
    """
    return filter_not_null(orders, "received_at").select(
        *PAIR_KEYS,
        F.greatest("received_at", "ordered_at").alias("ordered_at"),
        flag(F.isnotnull("order_id")).alias("orders"),
        F.col("grand_total").alias("spent"),
        flag(is_flag_set("is_favorite")).alias("favorites"),
        F.col("vendor_rating").alias("rating_total"),
        flag(F.isnotnull("vendor_rating")).alias("ratings"),
    )


def _with_mean_rating(df: DataFrame, prefix: str) -> DataFrame:
    total_col = f"{prefix}_rating_total"
    count_col = f"{prefix}_ratings"
    averaged = df.withColumn(
        total_col, F.zeroifnull(F.try_divide(total_col, count_col))
    ).drop(count_col)
    return averaged.withColumnRenamed(total_col, f"{prefix}_avg_rating")
