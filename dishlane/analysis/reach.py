"""Approximate distinct customers per vendor, from monthly HyperLogLog (HLL) sketches mergeable over any month range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.functions.times import utc_month
from dishlane.operators.frames import filter_not_null

# 2^13 registers give a standard error of about 1.2%. Low-cardinality sketches remain compact and exact.
SKETCH_BITS = 13
UNKNOWN_MONTH = "unknown"
ALL_MONTHS = "all"


def build_monthly_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and an HLL sketch of ``customers`` for each vendor and UTC month."""
    month = F.coalesce(utc_month(F.col("ordered_at")), F.lit(UNKNOWN_MONTH))
    return (
        filter_not_null(orders, "vendor_id")
        .groupBy("vendor_id", month.alias("order_month"))
        .agg(
            F.count("order_id").alias("total_orders"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )


def estimate_reach_by_month(sketches_df: DataFrame) -> DataFrame:
    """Return each vendor's order count and estimated distinct customers per month, plus an ``ALL_MONTHS`` rollup."""
    monthly_df = sketches_df.withColumn(
        "customers_estimate", F.hll_sketch_estimate("customers")
    ).drop("customers")
    return monthly_df.unionByName(
        _merge_sketches(sketches_df).withColumn("order_month", F.lit(ALL_MONTHS))
    )


def estimate_reach_between(
    sketches_df: DataFrame, start_month: str, end_month: str
) -> DataFrame:
    """Return each vendor's order count and estimated distinct customers over an inclusive ``yyyy-MM`` range."""
    return _merge_sketches(
        sketches_df.filter(F.col("order_month").between(start_month, end_month))
    )


def _merge_sketches(sketches_df: DataFrame) -> DataFrame:
    return sketches_df.groupBy("vendor_id").agg(
        F.sum("total_orders").alias("total_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_estimate"),
    )
