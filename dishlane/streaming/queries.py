"""Queries that run each streaming job over a full input table, writing to a new path in the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishlane.runtime import new_output_path
from dishlane.sources.inputs import read_table, table_path
from dishlane.streaming import orders, scoring
from dishlane.streaming.base import StreamJob


def stream_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated orders that have no missing keys."""
    return _run_order_stream(orders.OrderIntake, spark, data_dir)


def stream_interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scored customer-vendor matrix incrementally from the order stream."""
    return _run_order_stream(orders.InteractionMatrixStream, spark, data_dir)


def stream_vendor_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's popularity score and rank from the order stream."""
    return _run_order_stream(orders.VendorPopularityStream, spark, data_dir)


def stream_customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's main order features incrementally from the order stream."""
    return _run_order_stream(orders.CustomerOrderStatsStream, spark, data_dir)


def stream_daily_vendor_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order counts and revenue per vendor, including late-arriving orders."""
    return _run_order_stream(orders.DailyVendorOrders, spark, data_dir)


def stream_customer_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stream of test customers using medians from the training set."""
    return _run_scoring_stream(
        scoring.CustomerCleaningStream,
        spark,
        data_dir,
        "train_customers",
        "test_customers",
    )


def stream_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign streamed test locations to the clusters fitted on the training set."""
    return _run_scoring_stream(
        scoring.LocationClusterStream,
        spark,
        data_dir,
        "train_locations",
        "test_locations",
    )


def stream_request_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a vendor for each streamed test location: the customer's favorite, or the most ordered overall."""
    return _run_scoring_stream(
        scoring.RequestStream, spark, data_dir, "train_orders", "test_locations"
    )


def _run_order_stream(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return (
        job(spark, new_output_path(spark, "stream"))
        .follow(table_path(data_dir, "train_orders"))
        .result()
    )


def _run_scoring_stream(
    job: type[scoring.ScoringJob],
    spark: SparkSession,
    data_dir: str,
    train: str,
    arriving: str,
) -> DataFrame:
    scoring_job = job(
        spark, new_output_path(spark, "stream"), read_table(spark, data_dir, train)
    )
    return scoring_job.follow(table_path(data_dir, arriving)).result()
