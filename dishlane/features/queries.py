"""Feature queries over a data directory. Files are written to ``output``, by default a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.features import customers, interactions, locations, orders
from dishlane.features.assembly import (
    CustomerFeatures,
    CustomerModel,
    build_customer_features,
)
from dishlane.features.cohorts import (
    TEST,
    TRAIN,
    filter_cohort,
    read_cohorts,
    count_rows_per_cohort,
    union_cohorts,
)
from dishlane.functions.columns import named
from dishlane.operators.frames import melt, create_literal_table
from dishlane.runtime import new_output_path
from dishlane.sources import storage
from dishlane.sources.inputs import read_table


def customers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the demographic and account fields of both cohorts, imputing with shared medians."""
    cohorts = customers.clean_cohorts(
        read_table(spark, data_dir, "train_customers"),
        read_table(spark, data_dir, "test_customers"),
    )
    return union_cohorts(*cohorts).select(
        "dataset", "customer_id", *customers.CLEAN_COLUMNS
    )


def customer_category_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label-encode gender and age group for both cohorts. The codes are fitted on the train cohort and saved."""
    cleaned = customers.clean_customers(read_cohorts(spark, data_dir, "customers"))
    codes = customers.fit_category_codes(filter_cohort(cleaned, TRAIN))
    storage.save_fitted_state(
        spark, f"{output or new_output_path(spark, 'category-codes')}/codes.json", codes
    )
    return customers.with_category_codes(
        cleaned.select("dataset", "customer_id", "gender_clean", "age_group"), codes
    )


def locations_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of both cohorts within the 1st to 99th percentile of each coordinate."""
    all_locations = read_cohorts(spark, data_dir, "locations")
    trimmed = locations.trim_locations(
        all_locations, locations.CoordinateBounds.fit(all_locations)
    )
    return trimmed.select(
        "dataset",
        "customer_id",
        "location_number",
        "location_type_clean",
        *locations.COORDINATES,
    )


def approx_coordinate_trim(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the locations within approximate bounds. Return the bounds and each cohort's total and retained counts."""
    all_locations = read_cohorts(spark, data_dir, "locations")
    bounds = locations.CoordinateBounds.fit(all_locations, exact=False)
    locations.trim_locations(all_locations, bounds).write.parquet(
        output or new_output_path(spark, "trimmed-locations")
    )
    counts = count_rows_per_cohort(
        all_locations, n_rows=F.lit(True), n_kept=bounds.contains()
    )
    bound_names = ["latitude_lo", "latitude_hi", "longitude_lo", "longitude_hi"]
    bound_values = [
        F.lit(bound).cast("double") for bound in (*bounds.latitude, *bounds.longitude)
    ]
    return counts.withColumns(dict(zip(bound_names, bound_values)))


def location_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the location model, and return each in-bounds location with its k-means cluster and center."""
    all_locations = read_cohorts(spark, data_dir, "locations")
    model = locations.LocationModel.fit(all_locations)
    storage.save_fitted_state(
        spark,
        f"{output or new_output_path(spark, 'location-clusters')}/model.json",
        model,
    )
    return model.transform(all_locations).drop(
        "location_type", "location_type_clean", "in_bounds"
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters and their costs for each k from 5 to 15, to help choose the number of delivery areas."""
    return locations.sweep_cluster_counts(read_cohorts(spark, data_dir, "locations"))


def customer_location_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, primary cluster, mean coordinates and type shares of each customer's in-bounds locations."""
    all_locations = read_cohorts(spark, data_dir, "locations")
    return locations.build_location_features(
        all_locations, locations.LocationModel.fit(all_locations)
    )


def customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 18 order statistics for each customer with orders."""
    return orders.compute_order_statistics(read_table(spark, data_dir, "train_orders"))


def customer_order_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's order behavior relative to all customers, plus loyalty, favorite and rating rates."""
    return orders.compute_order_habits(read_table(spark, data_dir, "train_orders"))


def approx_high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's total spend and flag those above the approximate 80th percentile."""
    return orders.estimate_high_value_customers(
        read_table(spark, data_dir, "train_orders")
    )


def train_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 40 unscaled features for each customer row in the train cohort."""
    features, _ = build_customer_features(
        *_customer_tables(spark, data_dir), read_table(spark, data_dir, "train_orders")
    )
    return filter_cohort(features, TRAIN)


def cold_start_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 40 unscaled features for each customer row in the test cohort, with all order features set to 0."""
    all_customers, all_locations = _customer_tables(spark, data_dir)
    model = CustomerModel.fit(all_customers, all_locations)
    return filter_cohort(
        model.transform(all_customers, all_locations.filter(F.col("dataset") == TEST)),
        TEST,
    )


def customer_features_scaled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardize the features of both cohorts with train statistics and write them as two CSV tables."""
    features = CustomerFeatures.build(
        *_customer_tables(spark, data_dir), read_table(spark, data_dir, "train_orders")
    )
    features.write(output or new_output_path(spark, "customer-features"))
    return features.scaled


def interaction_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the scored customer-vendor pairs as CSV and read them back."""
    matrix = interactions.build_interactions(
        read_table(spark, data_dir, "train_orders")
    )
    return interactions.publish_interactions(
        matrix, output or new_output_path(spark, "interaction-matrix")
    )


def vendor_model_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate interactions by vendor and rank vendors by popularity and by mean interaction score."""
    return interactions.rank_vendors(
        interactions.build_interactions(read_table(spark, data_dir, "train_orders"))
    )


def customer_interaction_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's total order count, and their mean spend and interaction score across vendors."""
    matrix = interactions.build_interactions(
        read_table(spark, data_dir, "train_orders")
    )
    return interactions.build_customer_profiles(matrix)


def _customer_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_cohorts(spark, data_dir, "customers"), read_cohorts(
        spark, data_dir, "locations"
    )
