"""Reports on raw customers, locations, orders and vendors. Inputs are not cleaned or deduplicated."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlane.features.cohorts import COHORTS, TEST, TRAIN, add_cohort_placeholders
from dishlane.features.customers import CleaningRules
from dishlane.functions.numeric import percent, sum_or_zero
from dishlane.operators.frames import (
    melt,
    filter_not_null,
    combine_single_rows,
    value_counts,
)
from dishlane.operators.histogram import histogram
from dishlane.operators.quantiles import exact_median, exact_quantiles
from dishlane.operators.ranking import top_rows, top_values
from dishlane.profiling.structure import TableProfile
from dishlane.runtime import materialize

ACCOUNT_FLAGS = ("status", "verified")
ORDER_FLAGS = ("is_favorite", "is_rated")

# Truncate the order value histogram at this quantile so that outliers do not dominate its range.
HISTOGRAM_QUANTILE = 0.99


def gender_distribution(customers: DataFrame) -> DataFrame:
    """Count rows per gender, with percentages of all rows (rounded) and of rows with a non-null gender."""
    n_rows, n_non_null = customers.agg(F.count("*"), F.count("gender")).first()
    return value_counts(customers, "gender").withColumns(
        {
            "pct_all": F.bround(percent(F.col("n"), F.lit(n_rows)), 2),
            "pct_non_null": percent(F.col("n"), F.lit(n_non_null)),
        }
    )


def age_statistics(
    customers: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Compute the mean, median and range of raw ages, including invalid values."""
    ages = customers.select(rules.age().alias("age"))
    return ages.agg(
        F.count("age").alias("n_ages"),
        F.avg("age").alias("mean_age"),
        _median(ages, "age").alias("median_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


def account_flag_counts(customers: DataFrame) -> DataFrame:
    """Count rows for each value of the status and verified flags."""
    return _flag_counts(customers, ACCOUNT_FLAGS)


def top_languages(customers: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent languages."""
    return top_values(customers, "language", k, "language_rank")


def cohort_overlap(customers: DataFrame) -> DataFrame:
    """Count rows per cohort and IDs present in both, also reporting the overlap as a percentage of test rows."""
    id_counts = customers.groupBy("customer_id").agg(
        *[F.count_if(F.col("dataset") == c).alias(c) for c in COHORTS]
    )
    in_both_cohorts = (
        F.col("customer_id").isNotNull() & (F.col(TRAIN) > 0) & (F.col(TEST) > 0)
    )
    return id_counts.agg(
        sum_or_zero(TRAIN).alias("n_train"),
        sum_or_zero(TEST).alias("n_test"),
        F.count_if(in_both_cohorts).alias("n_overlap"),
    ).withColumn("pct_of_test", percent(F.col("n_overlap"), F.col("n_test")))


def locations_per_customer_statistics(locations: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum number of locations per customer in each cohort."""
    counts = materialize(
        _locations_per_customer(locations, "dataset").drop("customer_id")
    )
    by_cohort = counts.select(
        *[F.when(F.col("dataset") == c, F.col("n_locations")).alias(c) for c in COHORTS]
    )
    medians = exact_quantiles(by_cohort, dict.fromkeys(COHORTS, [0.5]))
    median = F.when(F.col("dataset") == TRAIN, *medians[TRAIN]).otherwise(
        *medians[TEST]
    )
    return (
        add_cohort_placeholders(counts)
        .groupBy("dataset")
        .agg(
            F.count("n_locations").alias("n_customers"),
            F.avg("n_locations").alias("mean_locations"),
            median.cast("double").alias("median_locations"),
            F.max("n_locations").alias("max_locations"),
        )
    )


def locations_per_customer_distribution(locations: DataFrame) -> DataFrame:
    """Count customers by their number of locations."""
    return value_counts(
        _locations_per_customer(locations), "n_locations", count="n_customers"
    )


def location_type_counts(locations: DataFrame) -> DataFrame:
    """Count rows by cohort and location type."""
    return value_counts(locations, "dataset", "location_type")


@dataclass(frozen=True)
class OrderCounts:
    """Value counts for selected order columns, computed in one scan and shared by the order reports."""

    counts: DataFrame

    @classmethod
    def of(cls, orders: DataFrame, *columns: str) -> OrderCounts:
        """Compute value counts for each column, skipping columns missing from ``orders``."""
        present_columns = [name for name in columns if name in orders.columns]
        grouped = orders.groupingSets(
            [[name] for name in present_columns], *present_columns
        )
        return cls(materialize(grouped.agg(F.count("*").alias("n"))))

    def by(self, column: str) -> DataFrame:
        """Return each non-null value of ``column`` with its row count ``n``."""
        return filter_not_null(self.counts, column).select(column, "n")


def order_overview(counts: OrderCounts, profile: TableProfile) -> DataFrame:
    """Summarize order totals, orders per customer and, if profiled, order values in one row."""
    per_customer = counts.by("customer_id")
    overview = combine_single_rows(
        counts.counts.agg(
            F.lit(profile.n_rows).cast("bigint").alias("n_orders"),
            F.count("customer_id").alias("n_customers"),
            F.count("vendor_id").alias("n_vendors"),
        ),
        per_customer.agg(
            F.avg("n").alias("mean_orders"),
            _median(per_customer, "n").alias("median_orders"),
            F.max("n").alias("max_orders"),
        ),
    )
    if "grand_total" not in profile.quantiles:
        return overview
    stats = profile.columns["grand_total"]
    median = profile.quantiles["grand_total"][0.5]
    metrics = {"mean_value": stats.mean, "median_value": median, "max_value": stats.max}
    return overview.withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.items()}
    )


def order_flag_shares(counts: OrderCounts) -> DataFrame:
    """Count each value of the favorite and rated flags, with its rounded percentage of the flag's non-null rows."""
    flags = {name: F.col(name) for name in ORDER_FLAGS if name in counts.counts.columns}
    totals = counts.counts.agg(
        *[F.sum(F.when(value.isNotNull(), F.col("n"))) for value in flags.values()]
    ).first()
    total = F.coalesce(
        *[F.when(F.col("column_name") == name, n) for name, n in zip(flags, totals)]
    )
    values = filter_not_null(
        melt(counts.counts, flags, "column_name", "flag_value", ["n"]), "flag_value"
    )
    return values.select(
        "column_name",
        "flag_value",
        "n",
        F.bround(percent(F.col("n"), total), 2).alias("pct"),
    )


def top_vendors(vendor_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` vendors by order row count ``n``."""
    return top_rows(vendor_counts, [F.desc("n"), "vendor_id"], k, "vendor_rank")


def orders_per_customer_histogram(counts: OrderCounts, bins: int = 30) -> DataFrame:
    """Build a histogram of order rows per customer, for customers with at least one order."""
    return histogram(counts.by("customer_id"), "n", bins, "n_customers")


def order_value_histogram(
    counts: OrderCounts, upper_bound: float | None, bins: int = 50
) -> DataFrame:
    """Build a histogram of order values up to and including ``upper_bound``."""
    values = counts.by("grand_total").filter(F.col("grand_total") <= upper_bound)
    return histogram(values, "grand_total", bins, "n_orders", weight="n")


def vendor_bounding_box(vendors: DataFrame) -> DataFrame:
    """Return the vendor count and the bounds of each coordinate column present in the catalog."""
    axes = [axis for axis in ("latitude", "longitude") if axis in vendors.columns]
    bounds = [
        expr
        for axis in axes
        for expr in (F.min(axis).alias(f"min_{axis}"), F.max(axis).alias(f"max_{axis}"))
    ]
    return vendors.agg(F.count("*").alias("n_vendors"), *bounds)


def top_tag_strings(vendors: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` most frequent tag strings, without splitting them into individual tags."""
    return top_values(vendors, "vendor_tag_name", k, "tag_rank")


def _median(df: DataFrame, column: str) -> Column:
    return F.lit(exact_median(df, column)).cast("double")


def _flag_counts(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    flag_columns = {name: F.col(name) for name in flags if name in df.columns}
    return value_counts(
        melt(df, flag_columns, "column_name", "flag_value"), "column_name", "flag_value"
    )


def _locations_per_customer(locations: DataFrame, *group_columns: str) -> DataFrame:
    location_count = F.count("location_number").alias("n_locations")
    return (
        filter_not_null(locations, "customer_id")
        .groupBy(*group_columns, "customer_id")
        .agg(location_count)
    )
