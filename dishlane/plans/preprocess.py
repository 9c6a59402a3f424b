"""Preprocessing job that builds the four feature tables from the six raw input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.features.assembly import FEATURES, CustomerFeatures
from dishlane.features.cohorts import COHORTS, union_cohorts
from dishlane.features.customers import CleaningRules
from dishlane.features.interactions import (
    pair_totals_from_aggregates,
    with_interaction_score,
)
from dishlane.features.orders import preaggregate_orders
from dishlane.features.vendors import VendorFeatures
from dishlane.operators.frames import combine_single_rows
from dishlane.runtime import run_concurrently, materialize
from dishlane.sources import feature_store, schemas, versions
from dishlane.sources.csv_files import read_table_csv, write_table_csv
from dishlane.sources.inputs import Inputs, load_inputs

SUMMARY = "summary"

OPTIONAL_COLUMNS = ("language", "vendor_tag_name", "serving_distance")
REQUIRED_COLUMNS = {
    table: [name for name in schema.names if name not in OPTIONAL_COLUMNS]
    for table, schema in schemas.INPUT_FILES.items()
}


def run_preprocess(
    spark: SparkSession,
    paths: Mapping[str, str],
    output: str,
    rules: CleaningRules = CleaningRules(),
    reuse: bool = False,
) -> str:
    """Publish the four feature tables as CSV, with the fitted state and a summary, and return their folder.

    All tables from the previous run are replaced together. Nothing is written unless all six inputs load.
    """

    def write_outputs(folder: str) -> None:
        inputs = load_inputs(spark, paths, REQUIRED_COLUMNS)
        summaries = run_concurrently(
            spark,
            lambda: _write_customers(inputs, rules, folder),
            lambda: _write_from_aggregates(inputs, folder),
        )
        columns = [
            "train_rows",
            "test_rows",
            "n_customer_features",
            "vendor_rows",
            "n_vendor_features",
            "pair_rows",
        ]
        write_table_csv(
            combine_single_rows(*summaries).select(*columns, "n_clusters"),
            f"{folder}/{SUMMARY}",
        )

    return versions.publish_version(
        spark,
        output,
        write_outputs,
        {"inputs": dict(paths), "rules": asdict(rules)},
        reuse,
    )


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the single-row summary of table shapes from a folder returned by :func:`run_preprocess`."""
    return read_table_csv(spark, f"{folder}/{SUMMARY}")


def _write_customers(inputs: Inputs, rules: CleaningRules, folder: str) -> DataFrame:
    def union_inputs(entity: str) -> DataFrame:
        table_names = [f"{cohort}_{entity}" for cohort in COHORTS]
        return union_cohorts(
            *[
                inputs.by_name()[name].select(REQUIRED_COLUMNS[name])
                for name in table_names
            ]
        )

    features = CustomerFeatures.build(
        union_inputs("customers"), union_inputs("locations"), inputs.train_orders, rules
    )
    features.write(folder)
    return features.unscaled.agg(
        *[
            F.count_if(F.col("dataset") == cohort).alias(f"{cohort}_rows")
            for cohort in COHORTS
        ],
        F.lit(len(FEATURES)).alias("n_customer_features"),
        F.lit(features.model.locations.k).alias("n_clusters"),
    )


def _write_from_aggregates(inputs: Inputs, folder: str) -> DataFrame:
    order_aggs = materialize(preaggregate_orders(inputs.train_orders))
    tasks = [
        lambda: _write_vendors(inputs, order_aggs, folder),
        lambda: _write_interactions(order_aggs, folder),
    ]
    return combine_single_rows(*run_concurrently(order_aggs.sparkSession, *tasks))


def _write_vendors(inputs: Inputs, order_aggs: DataFrame, folder: str) -> DataFrame:
    features = VendorFeatures.build(inputs.vendor_catalog, order_aggs)
    features.write(folder)
    n_features = F.lit(len(features.unscaled.columns) - 1)
    return features.unscaled.agg(
        F.count("*").alias("vendor_rows"), n_features.alias("n_vendor_features")
    )


def _write_interactions(order_aggs: DataFrame, folder: str) -> DataFrame:
    interactions = with_interaction_score(pair_totals_from_aggregates(order_aggs))
    write_table_csv(interactions, f"{folder}/{feature_store.INTERACTIONS}")
    return interactions.agg(F.count("*").alias("pair_rows"))
