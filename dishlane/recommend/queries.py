"""Recommendation queries over a data folder. Models and reports go to ``output``, by default a new scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.features.assembly import CustomerModel
from dishlane.features.cohorts import TRAIN, filter_cohort, read_cohorts
from dishlane.features.interactions import build_interactions
from dishlane.features.locations import LocationModel
from dishlane.recommend import collaborative, lookalike, nearby
from dishlane.runtime import run_concurrently, materialize, new_output_path
from dishlane.sources.csv_files import write_table_csv
from dishlane.sources.inputs import read_inputs, read_table


def nearest_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest open vendors within 20 km of each test location."""
    return nearby.nearest_open_vendors(
        read_table(spark, data_dir, "test_locations"),
        read_table(spark, data_dir, "vendor_catalog"),
    )


def local_popularity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the most ordered open vendor serving each test location, falling back to the top vendor overall."""
    locations = read_table(spark, data_dir, "test_locations")
    vendors = read_table(spark, data_dir, "vendor_catalog")
    return nearby.recommend_by_local_popularity(
        locations, vendors, _orders(spark, data_dir)
    )


def vendor_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's ten most similar vendors by cosine similarity of their customer sets."""
    return collaborative.similar_vendors(_orders(spark, data_dir))


def similar_vendor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five vendors each customer has not ordered from, based on similarity to those they have."""
    return collaborative.recommend_similar(_orders(spark, data_dir))


def approx_lookalike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test customer's five approximate nearest neighbors among train customers with orders."""
    customers = read_cohorts(spark, data_dir, "customers")
    locations = read_cohorts(spark, data_dir, "locations")
    features = CustomerModel.fit(customers, locations, clustered=False).transform(
        customers, locations
    )
    return lookalike.find_lookalikes(
        lookalike.build_customer_vectors(features), _orders(spark, data_dir)
    )


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_orders")
