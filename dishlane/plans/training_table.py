"""Job that writes a point-in-time training table, avoiding leakage of future data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishlane.features.point_in_time import (
    REQUIRED_COLUMNS,
    build_point_in_time_features,
)
from dishlane.sources import schemas, versions
from dishlane.sources.inputs import load_input

TRAINING_TABLE = "training_table.parquet"


def run_training_table(spark: SparkSession, orders_path: str, output: str) -> str:
    """Publish every order with its features from :func:`build_point_in_time_features`.

    Replaces any previous table and returns the published folder.
    """
    features = build_point_in_time_features(
        load_input(spark, orders_path, schemas.ORDERS, REQUIRED_COLUMNS)
    )
    with versions.publish(spark, output, source={"orders": orders_path}) as folder:
        features.write.parquet(f"{folder}/{TRAINING_TABLE}")
    return folder


def read_training_table(spark: SparkSession, output: str) -> DataFrame:
    """Read the training table from an output folder's current version, or from a specific version folder."""
    return spark.read.parquet(
        f"{versions.current_path(spark, output)}/{TRAINING_TABLE}"
    )
