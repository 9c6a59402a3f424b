"""Load the marketplace tables from Parquet or CSV."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dishlane.operators.frames import nan_to_null
from dishlane.runtime import run_concurrently, materialize_as_parquet
from dishlane.sources import schemas
from dishlane.sources.csv_files import read_raw_csv
from dishlane.sources.errors import InputError


@dataclass(frozen=True)
class Inputs:
    """The six raw input tables, with NaN already replaced by null."""

    train_customers: DataFrame
    test_customers: DataFrame
    train_locations: DataFrame
    test_locations: DataFrame
    train_orders: DataFrame
    vendor_catalog: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(vars(self))


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.{file_format}"


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def input_paths(data_dir: str, file_format: str = "parquet") -> dict[str, str]:
    """Return the paths of the six input tables in a data folder."""
    return {
        name: table_path(data_dir, name, file_format) for name in schemas.INPUT_FILES
    }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a data folder using its declared schema."""
    return nan_to_null(
        spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
    )


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the six Parquet input tables from a data folder, including any undeclared columns."""
    return load_inputs(spark, input_paths(data_dir))


def load_input(
    spark: SparkSession, path: str, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Read one input as Parquet if its path ends in ``.parquet``, otherwise as CSV with a header.

    CSV is validated and parsed eagerly, so a malformed file fails the job before it writes any output.
    """
    try:
        df = (
            spark.read.parquet(path)
            if is_parquet(path)
            else read_raw_csv(spark, path, schema)
        )
    except AnalysisException as error:
        raise InputError(f"Cannot read {path}: {error.getMessage()}") from error
    if missing := [name for name in required if name not in df.columns]:
        raise InputError(f"{path} lacks the columns {', '.join(missing)}")
    return nan_to_null(df) if is_parquet(path) else materialize_as_parquet(df)


def load_inputs(
    spark: SparkSession,
    paths: Mapping[str, str],
    required: Mapping[str, Sequence[str]] | None = None,
) -> Inputs:
    """Read the six input tables, raising :class:`InputError` if any lacks its ``required`` columns."""
    if missing := [name for name in schemas.INPUT_FILES if name not in paths]:
        raise InputError(f"No path was given for {', '.join(missing)}")

    def load(name: str) -> DataFrame:
        return load_input(
            spark, paths[name], schemas.TABLES[name], (required or {}).get(name, ())
        )

    return Inputs(
        *run_concurrently(spark, *[partial(load, name) for name in schemas.INPUT_FILES])
    )
