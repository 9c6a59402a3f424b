"""Per-customer order history features: 18 statistics and 7 behavioral features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlane.functions.numeric import (
    MONEY_DECIMALS,
    stddev_or_zero,
    flag,
    mean_or_zero,
    sum_or_zero,
)
from dishlane.operators.frames import estimate_hot_keys, melt, filter_not_null
from dishlane.operators.quantiles import estimated_quantiles, exact_quantiles
from dishlane.runtime import materialize

HIGH_VALUE_QUANTILE = 0.8
NO_VENDOR = -1

# Target orders per task when repartitioning, and the approximate order count above which a customer is a hot key.
ORDERS_PER_TASK = 500_000
MAX_GATHERED_PER_CUSTOMER = 250_000

_TALLIED = ("grand_total", "vendor_rating", "deliverydistance")

STATISTICS = {
    "total_orders": "bigint",
    "avg_order_value": "double",
    "std_order_value": "double",
    "total_spent": "double",
    "min_order_value": "double",
    "max_order_value": "double",
    "avg_items_per_order": "double",
    "total_items": "double",
    "unique_vendors": "bigint",
    "favorite_vendor": "bigint",
    "avg_delivery_distance": "double",
    "std_delivery_distance": "double",
    "avg_prep_time": "double",
    "std_prep_time": "double",
    "avg_vendor_rating": "double",
    "num_ratings_given": "bigint",
    "avg_driver_rating": "double",
    "primary_location": "int",
}

HABITS = {
    "order_frequency": "double",
    "avg_order_value_normalized": "double",
    "is_high_value_customer": "int",
    "vendor_loyalty": "double",
    "rating_activity": "int",
    "favorite_rate": "double",
    "rating_rate": "double",
}


def is_flag_set(flag_column: str) -> Column:
    """Return a predicate for an order flag being set. Only the exact string ``Yes`` matches."""
    return F.col(flag_column) == "Yes"


def preaggregate_orders(orders: DataFrame) -> DataFrame:
    """Compute counts and sums per customer and vendor, including null keys. These roll up to coarser totals."""
    return orders.groupBy("customer_id", "vendor_id").agg(
        F.count("order_id").alias("n_orders"),
        F.count_if(is_flag_set("is_favorite")).alias("n_favorites"),
        *[F.count(name).alias(f"n_{name}") for name in _TALLIED],
        *[F.sum(name).alias(name) for name in _TALLIED],
    )


def mean_from_aggregates(measure: str) -> Column:
    """Aggregate :func:`preaggregate_orders` output into the per-order mean of a measure, or 0 if it is all null."""
    return F.coalesce(F.try_divide(F.sum(measure), F.sum(f"n_{measure}")), F.lit(0.0))


def compute_order_statistics(orders: DataFrame) -> DataFrame:
    """Compute ``STATISTICS`` for each customer with orders. Undefined statistics default to 0."""
    return _aggregate_by_customer(orders).select("customer_id", *STATISTICS)


def compute_order_history(orders: DataFrame) -> DataFrame:
    """Compute ``STATISTICS`` and ``HABITS`` for each customer with orders."""
    return _with_habits(_aggregate_by_customer(orders)).select(
        "customer_id", *STATISTICS, *HABITS
    )


def compute_order_habits(orders: DataFrame) -> DataFrame:
    """Compute ``HABITS`` for each customer with orders, materializing only the required statistics."""
    required_stats = [
        "total_orders",
        "avg_order_value",
        "total_spent",
        "unique_vendors",
        "num_ratings_given",
    ]
    customers = _aggregate_by_customer(orders).select(
        "customer_id", *required_stats, "favorite_rate", "rating_rate"
    )
    return _with_habits(customers).select("customer_id", *HABITS)


def estimate_high_value_customers(orders: DataFrame) -> DataFrame:
    """Flag customers whose spend exceeds the approximate 80th percentile, returned as ``threshold``."""
    total_spent = F.round(sum_or_zero("grand_total"), MONEY_DECIMALS).alias(
        "total_spent"
    )
    customer_spend = materialize(
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(total_spent)
    )
    (threshold,) = estimated_quantiles(
        customer_spend, {"total_spent": [HIGH_VALUE_QUANTILE]}
    )["total_spent"]
    return customer_spend.withColumn(
        "threshold", F.lit(threshold).cast("double")
    ).withColumn(
        "is_high_value_customer", flag(F.col("total_spent") > F.col("threshold"))
    )


def _aggregate_by_customer(orders: DataFrame) -> DataFrame:
    """Compute ``STATISTICS``, ``favorite_rate`` and ``rating_rate`` per customer.

    In a large table each task sees few orders per customer, so the partial aggregates are larger than the input rows.
    Such tables are repartitioned by customer instead. Hot keys, which have too many orders for one task, still use
    partial aggregation.
    """
    n_orders = orders.count()
    orders = filter_not_null(orders, "customer_id")
    if n_orders <= ORDERS_PER_TASK:
        return _merged(orders)
    is_hot_key = F.col("customer_id").isin(
        estimate_hot_keys(orders, "customer_id", MAX_GATHERED_PER_CUSTOMER)
    )
    n_tasks = max(
        n_orders // ORDERS_PER_TASK + 1,
        orders.sparkSession.sparkContext.defaultParallelism,
    )
    hot_key_stats = _merged(orders.filter(is_hot_key))
    other_stats = _gathered(orders.filter(~is_hot_key), n_tasks)
    return other_stats.select(
        *[F.col(name).cast(dtype) for name, dtype in hot_key_stats.dtypes]
    ).union(hot_key_stats)


def _gathered(orders: DataFrame, n_tasks: int) -> DataFrame:
    """Compute the same aggregates as :func:`_merged` in a single shuffle by repartitioning on ``customer_id``."""
    output_types = {"customer_id": dict(orders.dtypes)["customer_id"], **STATISTICS}
    output_types |= dict.fromkeys(["favorite_rate", "rating_rate"], "double")
    measures = [
        "grand_total",
        "item_count",
        "deliverydistance",
        "preparationtime",
        "vendor_rating",
        "driver_rating",
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(filter(len, batches))):
            return
        table = pa.Table.from_batches(batches)
        encoded_ids = table["customer_id"].combine_chunks().dictionary_encode()
        customer_idx = encoded_ids.indices.to_numpy().astype(np.int64)
        n_groups = len(encoded_ids.dictionary)

        def get_non_null(name: str) -> tuple[np.ndarray, np.ndarray]:
            return (
                customer_idx[table[name].is_valid().to_numpy()],
                table[name].drop_null().to_numpy(),
            )

        def compute_stats(name: str) -> dict[str, np.ndarray]:
            group_idx, values = get_non_null(name)
            count = np.bincount(group_idx, minlength=n_groups)
            total = np.bincount(group_idx, values, n_groups).astype(float)
            mean = total / count.clip(1)
            minimum = np.zeros(n_groups)
            maximum = np.zeros(n_groups)
            minimum[group_idx] = maximum[group_idx] = values
            np.fmin.at(minimum, group_idx, values)
            np.maximum.at(maximum, group_idx, values)
            variance = np.bincount(
                group_idx, (values - mean[group_idx]) ** 2, n_groups
            ) / (count - 1).clip(1)
            stddev = np.where(
                (count < 2) | (maximum - minimum == 0), 0.0, np.sqrt(variance)
            )
            return {
                "count": count,
                "sum": total,
                "avg": mean,
                "std": stddev,
                "min": minimum,
                "max": maximum,
            }

        def compute_distinct_count_and_mode(
            name: str, default: int
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return the distinct count and mode of a column per customer. Ties resolve to the smallest value."""
            group_idx, values = get_non_null(name)
            encoded = pa.array(values).dictionary_encode()
            pairs, counts = np.unique(
                encoded.indices.to_numpy().astype(np.int64) * n_groups + group_idx,
                return_counts=True,
            )
            group_idx = pairs % n_groups
            values = encoded.dictionary.to_numpy()[pairs // n_groups]
            max_count = np.zeros(n_groups, np.int64)
            np.maximum.at(max_count, group_idx, counts)
            mode = np.where(max_count > 0, np.iinfo(np.int64).max, default)
            is_mode = counts == max_count[group_idx]
            np.minimum.at(mode, group_idx[is_mode], values[is_mode])
            return np.bincount(group_idx, minlength=n_groups), mode

        def count_if(name: str) -> np.ndarray:
            return np.bincount(customer_idx[table[name].to_numpy()], minlength=n_groups)

        with np.errstate(invalid="ignore", over="ignore"):
            order_value, items, distance, prep_time, vendor_rating, driver_rating = map(
                compute_stats, measures
            )
        (n_vendors, top_vendor), (_, top_location) = compute_distinct_count_and_mode(
            "vendor_id", NO_VENDOR
        ), compute_distinct_count_and_mode("location_number", 0)
        columns = {
            "customer_id": encoded_ids.dictionary,
            "total_orders": count_if("has_id"),
            **{
                f"{stat}_order_value": order_value[stat]
                for stat in ("avg", "std", "min", "max")
            },
            "total_spent": order_value["sum"],
            "avg_items_per_order": items["avg"],
            "total_items": items["sum"],
            "unique_vendors": n_vendors,
            "favorite_vendor": top_vendor,
            **{f"{stat}_delivery_distance": distance[stat] for stat in ("avg", "std")},
            **{f"{stat}_prep_time": prep_time[stat] for stat in ("avg", "std")},
            "avg_vendor_rating": vendor_rating["avg"],
            "num_ratings_given": vendor_rating["count"],
            "avg_driver_rating": driver_rating["avg"],
            "primary_location": pa.array(top_location, pa.int32()),
            "favorite_rate": count_if("is_favorite") / np.bincount(customer_idx),
            "rating_rate": count_if("is_rated") / np.bincount(customer_idx),
        }
        yield pa.record_batch(
            [columns[name] for name in output_types], list(output_types)
        )

    projected = orders.select(
        "customer_id",
        F.col("order_id").isNotNull().alias("has_id"),
        *[
            is_flag_set(name).eqNullSafe(True).alias(name)
            for name in ("is_favorite", "is_rated")
        ],
        *[F.col(name).cast("bigint") for name in ("vendor_id", "location_number")],
        *[F.col(name).cast("double") for name in measures],
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in output_types.items())
    return projected.repartition(n_tasks, "customer_id").mapInArrow(
        aggregate_partition, schema
    )


def _merged(orders: DataFrame) -> DataFrame:
    """Implement :func:`_aggregate_by_customer` by merging partial aggregates, for any number of orders per customer."""
    defaults = {
        "unique_vendors": 0,
        "favorite_vendor": NO_VENDOR,
        "primary_location": 0,
    }
    return (
        _aggregate_measures(orders)
        .join(_aggregate_preferences(orders), "customer_id", "left")
        .fillna(defaults)
    )


def _aggregate_measures(orders: DataFrame) -> DataFrame:
    """Compute the per-customer statistics that need only a fixed-size aggregation buffer."""
    return orders.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        mean_or_zero("grand_total").alias("avg_order_value"),
        stddev_or_zero("grand_total").alias("std_order_value"),
        sum_or_zero("grand_total").alias("total_spent"),
        F.coalesce(F.min("grand_total"), F.lit(0.0)).alias("min_order_value"),
        F.coalesce(F.max("grand_total"), F.lit(0.0)).alias("max_order_value"),
        mean_or_zero("item_count").alias("avg_items_per_order"),
        sum_or_zero("item_count").alias("total_items"),
        mean_or_zero("deliverydistance").alias("avg_delivery_distance"),
        stddev_or_zero("deliverydistance").alias("std_delivery_distance"),
        mean_or_zero("preparationtime").alias("avg_prep_time"),
        stddev_or_zero("preparationtime").alias("std_prep_time"),
        mean_or_zero("vendor_rating").alias("avg_vendor_rating"),
        F.count("vendor_rating").alias("num_ratings_given"),
        mean_or_zero("driver_rating").alias("avg_driver_rating"),
        F.avg(flag(is_flag_set("is_favorite"))).alias("favorite_rate"),
        F.avg(flag(is_flag_set("is_rated"))).alias("rating_rate"),
    )


def _aggregate_preferences(orders: DataFrame) -> DataFrame:
    """Compute each customer's distinct vendor count and most frequent vendor and location.

    Ties resolve to the smallest value. Pre-aggregating by customer and value means that no task has to hold all of a
    customer's values in memory.
    """
    value_columns = {
        "vendor": F.col("vendor_id"),
        "address": F.col("location_number").cast("bigint"),
    }
    unpivoted = filter_not_null(
        melt(orders, value_columns, "kind", "choice", ["customer_id"]), "choice"
    )
    counts = unpivoted.groupBy("customer_id", "kind", "choice").agg(
        F.count("*").alias("n")
    )

    def compute_mode(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct(-F.col("n"), "choice")))[
            "choice"
        ]

    return counts.groupBy("customer_id").agg(
        F.count_if(F.col("kind") == "vendor").alias("unique_vendors"),
        compute_mode("vendor").alias("favorite_vendor"),
        compute_mode("address").cast("int").alias("primary_location"),
    )


def _with_habits(customers: DataFrame) -> DataFrame:
    """Add behavioral features, including those relative to all customers. Division by zero yields null."""
    customers = materialize(customers).withColumn(
        "spend", F.round("total_spent", MONEY_DECIMALS)
    )
    probabilities = {
        "total_orders": [1.0],
        "avg_order_value": [0.5],
        "spend": [HIGH_VALUE_QUANTILE],
    }
    max_orders, median_value, spend_threshold = (
        F.lit(q) for (q,) in exact_quantiles(customers, probabilities).values()
    )
    return customers.withColumns(
        {
            "order_frequency": F.try_divide("total_orders", max_orders),
            "avg_order_value_normalized": F.try_divide("avg_order_value", median_value),
            "is_high_value_customer": flag(F.col("spend") > spend_threshold),
            "vendor_loyalty": F.col("total_orders") / (F.col("unique_vendors") + 1),
            "rating_activity": flag(F.col("num_ratings_given") > 0),
        }
    )
