"""Exploration job that generates profiling reports from the six raw input tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.features.cohorts import TRAIN, filter_cohort, union_cohorts
from dishlane.features.customers import CleaningRules
from dishlane.operators.frames import combine_single_rows
from dishlane.profiling import reports, structure
from dishlane.runtime import run_concurrently
from dishlane.sources import versions
from dishlane.sources.csv_files import read_table_csv, write_table_csv
from dishlane.sources.inputs import Inputs, load_inputs
from dishlane.sources.schemas import ADDRESS

KEY_INSIGHTS = "key_insights"

# Columns not listed here are optional.
REQUIRED_COLUMNS = {
    "train_customers": ["customer_id"],
    "test_customers": ["customer_id"],
    "train_locations": ADDRESS,
    "test_locations": ADDRESS,
    "train_orders": ["customer_id", "vendor_id"],
    "vendor_catalog": ["id"],
}

# Maps the source report of each summary chart to a function that selects the data to plot.
_CHARTS = {
    "gender_distribution": lambda report: report.select("gender", "n", "pct_non_null"),
    "location_type_counts": lambda report: filter_cohort(report, TRAIN),
    "orders_per_customer_histogram": lambda report: report,
    "top_vendors": lambda report: report,
    "order_value_histogram": lambda report: report,
    "top_tag_strings": lambda report: report.filter(F.col("tag_rank") <= 10),
}

ReportBuilders = dict[str, Callable[[], DataFrame]]


def run_explore(
    spark: SparkSession,
    paths: Mapping[str, str],
    output: str,
    rules: CleaningRules = CleaningRules(),
    reuse: bool = False,
) -> str:
    """Publish all reports, the summary chart data and the key insights, and return the published folder.

    Nothing is written unless all six inputs load.
    """

    def write_outputs(folder: str) -> None:
        builders = report_builders(load_inputs(spark, paths, REQUIRED_COLUMNS), rules)
        _write_reports(spark, builders, folder)
        _write_reports(
            spark,
            _summary_builders(partial(read_report, spark, folder), builders),
            folder,
        )

    return versions.publish_version(
        spark, output, write_outputs, {"inputs": dict(paths), "year": rules.year}, reuse
    )


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a report from a folder returned by :func:`run_explore`."""
    return read_table_csv(spark, f"{folder}/{name}")


def report_builders(
    inputs: Inputs, rules: CleaningRules = CleaningRules()
) -> ReportBuilders:
    """Return a builder for each report, skipping reports whose optional columns are missing."""
    tables = inputs.by_name()
    customers = inputs.train_customers
    orders = inputs.train_orders
    vendors = inputs.vendor_catalog
    locations = union_cohorts(inputs.train_locations, inputs.test_locations)
    profiles, counts = run_concurrently(
        orders.sparkSession,
        lambda: structure.profile_tables(
            tables,
            probabilities=[*structure.QUARTILES.values(), reports.HISTOGRAM_QUANTILE],
        ),
        lambda: reports.OrderCounts.of(
            orders, "customer_id", "vendor_id", "grand_total", *reports.ORDER_FLAGS
        ),
    )
    order_profile = profiles["train_orders"]

    builders = {
        "text_column_summary": lambda: structure.text_summary(tables),
        "table_structure": lambda: structure.table_structure(
            tables, {name: profiles[name].n_rows for name in tables}
        ),
        "numeric_column_summary": lambda: structure.numeric_summary(profiles),
        "missing_values": lambda: structure.missing_values(profiles),
        "order_overview": lambda: reports.order_overview(counts, order_profile),
        "orders_per_customer_histogram": lambda: reports.orders_per_customer_histogram(
            counts
        ),
        "top_vendors": lambda: reports.top_vendors(counts.by("vendor_id")),
        "cohort_overlap": lambda: reports.cohort_overlap(
            union_cohorts(customers, inputs.test_customers)
        ),
        "locations_per_customer_stats": lambda: reports.locations_per_customer_statistics(
            locations
        ),
        "locations_per_customer_distribution": lambda: reports.locations_per_customer_distribution(
            inputs.train_locations
        ),
        "vendor_bounding_box": lambda: reports.vendor_bounding_box(vendors),
    }
    # Each optional report requires at least one of the listed columns in its table.
    optional_reports = {
        "location_type_counts": (
            reports.location_type_counts,
            locations,
            ["location_type"],
        ),
        "gender_distribution": (reports.gender_distribution, customers, ["gender"]),
        "customer_age_stats": (
            partial(reports.age_statistics, rules=rules),
            customers,
            ["dob"],
        ),
        "account_flag_counts": (
            reports.account_flag_counts,
            customers,
            reports.ACCOUNT_FLAGS,
        ),
        "top_languages": (reports.top_languages, customers, ["language"]),
        "top_tag_strings": (reports.top_tag_strings, vendors, ["vendor_tag_name"]),
    }
    for name, (build_report, df, columns) in optional_reports.items():
        if set(columns) & set(df.columns):
            builders[name] = partial(build_report, df)
    if set(reports.ORDER_FLAGS) & set(orders.columns):
        builders["order_flag_shares"] = lambda: reports.order_flag_shares(counts)
    if quantiles := order_profile.quantiles.get("grand_total"):
        upper_bound = quantiles[reports.HISTOGRAM_QUANTILE]
        builders["order_value_histogram"] = lambda: reports.order_value_histogram(
            counts, upper_bound
        )
    return builders


def _summary_builders(
    load_report: Callable[[str], DataFrame], report_names: Collection[str]
) -> ReportBuilders:
    """Return builders for the key insights and chart data, which read the saved reports instead of the inputs."""

    def build_key_insights() -> DataFrame:
        def get_row_count(table_name: str) -> Column:
            return F.max(
                F.when(F.col("table_name") == table_name, F.col("n_rows"))
            ).alias(f"n_{table_name}")

        return combine_single_rows(
            load_report("table_structure").agg(
                get_row_count("train_customers"), get_row_count("test_customers")
            ),
            load_report("order_overview").select(
                F.col("mean_orders").alias("avg_orders_per_customer"),
                F.col("n_vendors").alias("vendors_with_orders"),
            ),
            filter_cohort(load_report("locations_per_customer_stats"), TRAIN).select(
                F.col("mean_locations").alias("avg_locations_per_customer")
            ),
            load_report("vendor_bounding_box").select("n_vendors"),
        )

    def build_chart_data(name: str) -> DataFrame:
        return _CHARTS[name](load_report(name))

    chart_builders = {
        f"charts/{name}": partial(build_chart_data, name)
        for name in _CHARTS
        if name in report_names
    }
    return {KEY_INSIGHTS: build_key_insights, **chart_builders}


def _write_reports(spark: SparkSession, builders: ReportBuilders, folder: str) -> None:
    def write_report(name: str) -> None:
        write_table_csv(builders[name](), f"{folder}/{name}")

    run_concurrently(spark, *[partial(write_report, name) for name in builders])
