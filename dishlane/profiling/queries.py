"""Profiling queries over the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishlane.features.cohorts import read_cohorts
from dishlane.operators.frames import value_counts
from dishlane.operators.quantiles import exact_quantiles
from dishlane.profiling import quality, reports, structure
from dishlane.runtime import run_concurrently
from dishlane.sources.inputs import read_inputs, read_table


def table_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input table's shape and the position, name and type family of its columns."""
    return structure.table_structure(read_inputs(spark, data_dir).by_name())


def numeric_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact quartiles of every numeric input column."""
    return structure.numeric_summary(
        structure.profile_tables(read_inputs(spark, data_dir).by_name())
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of every numeric input column in a single scan."""
    return structure.estimated_quartiles(read_inputs(spark, data_dir).by_name())


def text_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and most frequent value of every text input column."""
    return structure.text_summary(read_inputs(spark, data_dir).by_name())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of every text and integer input column in a single scan."""
    return structure.estimated_distinct_counts(read_inputs(spark, data_dir).by_name())


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input columns that contain nulls, ranked within each table by descending null count."""
    return structure.missing_values(
        structure.profile_tables(read_inputs(spark, data_dir).by_name(), numbers=False)
    )


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and percentages of the train customers' raw gender values."""
    return reports.gender_distribution(read_table(spark, data_dir, "train_customers"))


def customer_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and range of the train customers' raw ages."""
    return reports.age_statistics(read_table(spark, data_dir, "train_customers"))


def account_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count train customers for each value of the status and verified flags."""
    return reports.account_flag_counts(read_table(spark, data_dir, "train_customers"))


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent languages among train customers."""
    return reports.top_languages(read_table(spark, data_dir, "train_customers"))


def cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each cohort and the customer IDs present in both."""
    return reports.cohort_overlap(read_cohorts(spark, data_dir, "customers"))


def locations_per_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and maximum number of locations per customer in each cohort."""
    return reports.locations_per_customer_statistics(
        read_cohorts(spark, data_dir, "locations")
    )


def locations_per_customer_distribution(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count train customers by their number of locations."""
    return reports.locations_per_customer_distribution(
        read_table(spark, data_dir, "train_locations")
    )


def location_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locations by cohort and raw location type."""
    return reports.location_type_counts(read_cohorts(spark, data_dir, "locations"))


def order_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order totals, orders per customer and order values in one row."""
    orders = read_table(spark, data_dir, "train_orders")
    counts, profiles = run_concurrently(
        spark,
        lambda: reports.OrderCounts.of(orders, "customer_id", "vendor_id"),
        lambda: structure.profile_tables(
            {"orders": orders.select("grand_total")}, probabilities=[0.5]
        ),
    )
    return reports.order_overview(counts, profiles["orders"])


def order_flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of orders with each value of the favorite and rated flags."""
    orders = read_table(spark, data_dir, "train_orders")
    return reports.order_flag_shares(
        reports.OrderCounts.of(orders, *reports.ORDER_FLAGS)
    )


def top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vendors with the most order rows."""
    return reports.top_vendors(
        value_counts(read_table(spark, data_dir, "train_orders"), "vendor_id")
    )


def orders_per_customer_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-bin histogram of orders per customer."""
    orders = read_table(spark, data_dir, "train_orders")
    return reports.orders_per_customer_histogram(
        reports.OrderCounts.of(orders, "customer_id")
    )


def order_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of order values up to their 99th percentile."""
    orders = read_table(spark, data_dir, "train_orders")
    (upper_bound,) = exact_quantiles(
        orders, {"grand_total": [reports.HISTOGRAM_QUANTILE]}
    )["grand_total"]
    return reports.order_value_histogram(
        reports.OrderCounts.of(orders, "grand_total"), upper_bound
    )


def vendor_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor count and the bounding box of vendor coordinates."""
    return reports.vendor_bounding_box(read_table(spark, data_dir, "vendor_catalog"))


def top_tag_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent tag strings, without splitting them into individual tags."""
    return reports.top_tag_strings(read_table(spark, data_dir, "vendor_catalog"))


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicates and foreign key violations in the inputs."""
    return quality.audit_keys(read_inputs(spark, data_dir))


def cohort_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the test cohort's categorical drift from train, on which encoding and scaling are fitted."""
    return quality.category_drift(
        read_cohorts(spark, data_dir, "customers"),
        read_cohorts(spark, data_dir, "locations"),
    )
