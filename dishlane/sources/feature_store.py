"""The feature folder layout and readers for its four tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dishlane.sources import schemas, storage, versions
from dishlane.sources.csv_files import SCHEMA_FILE, read_raw_csv, read_table_csv
from dishlane.sources.errors import InputError

TRAIN_CUSTOMERS = "train_customer_features"
TEST_CUSTOMERS = "test_customer_features"
VENDORS = "vendor_features"
INTERACTIONS = "interaction_matrix"

CUSTOMER_MODEL = "fitted/customer_model.json"
CUSTOMER_SCALER = "fitted/customer_scaler.json"
VENDOR_SCALER = "fitted/vendor_scaler.json"

_DECLARED_COLUMNS = {
    TRAIN_CUSTOMERS: StructType([schemas.CUSTOMERS["customer_id"]]),
    TEST_CUSTOMERS: StructType([schemas.CUSTOMERS["customer_id"]]),
    VENDORS: StructType([schemas.VENDORS["id"]]),
    INTERACTIONS: schemas.INTERACTIONS,
}


def read_feature_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the current version of the four feature tables, keyed by name. Raise :class:`InputError` if one is missing.

    A table may also be a plain ``<name>.csv`` file written by another tool.
    """
    folder = versions.current_path(spark, folder)
    return {
        name: _read(spark, f"{folder}/{name}", schema)
        for name, schema in _DECLARED_COLUMNS.items()
    }


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if storage.exists(spark, f"{path}/{SCHEMA_FILE}"):
        return read_table_csv(spark, path)
    if storage.exists(spark, f"{path}.csv"):
        return read_raw_csv(spark, f"{path}.csv", schema)
    raise InputError(f"The feature table {path} is missing")
