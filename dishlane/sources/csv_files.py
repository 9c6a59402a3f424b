"""Readers and writers for CSV files with a header: external raw inputs and job output tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from dishlane.functions.columns import get_columns_of_type, named
from dishlane.functions.text import EXPORTED_NULL_MARKERS, NULL_MARKERS, parse_value
from dishlane.operators.frames import melt
from dishlane.sources import storage
from dishlane.sources.records import read_records

SCHEMA_FILE = "_schema.json"

# Quotes are escaped by doubling. With enforceSchema off, Spark validates the header of every file instead of
# binding columns by position.
_CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}


def read_raw_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an external CSV file, or a folder of files with the same header, matching columns by name.

    Columns in ``schema`` use its casing and types, so IDs like 0119E80 remain strings. Extra columns are kept and
    inferred as numeric if all their values are numbers. Markers such as ``NA`` and a spreadsheet's ``#N/A`` become null.
    See :func:`~dishlane.sources.records.read_records` for the dialect and the cases that raise :class:`InputError`.
    """
    raw_df = read_records(spark, path)
    declared_types = {field.name: field.dataType for field in schema}
    raw_df = raw_df.toDF(
        *[
            name.lower() if name.lower() in declared_types else name
            for name in raw_df.columns
        ]
    )
    types = {
        **declared_types,
        **_infer_types(
            raw_df, [name for name in raw_df.columns if name not in declared_types]
        ),
    }
    return raw_df.select(
        *[
            _parse_column(named(name), types[name]).alias(name)
            for name in raw_df.columns
        ]
    )


def _parse_column(column: Column, data_type: DataType) -> Column:
    return parse_value(column, data_type, NULL_MARKERS + EXPORTED_NULL_MARKERS)


def _infer_types(raw_df: DataFrame, columns: list[str]) -> dict[str, DataType]:
    """Infer the narrowest type that can represent all values in each column."""
    if not columns:
        return {}
    candidates = [LongType(), DoubleType(), StringType()]
    melted_df = melt(raw_df, {name: named(name) for name in columns}, "column", "text")
    counts_df = melted_df.groupBy("column").agg(
        *[F.count(_parse_column(F.col("text"), dtype)) for dtype in candidates]
    )
    inferred_types = {
        name: candidates[counts.index(counts[-1])]
        for name, *counts in counts_df.collect()
    }
    return {name: inferred_types.get(name, StringType()) for name in columns}


def write_table_csv(df: DataFrame, path: str) -> None:
    """Write a table to a new folder so that :func:`read_table_csv` returns exactly the same rows."""
    text = F.concat_ws("", *map(named, get_columns_of_type(df, StringType)))
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.count_if(text.contains("\n") | text.contains("\r")).alias("multiline_rows"),
    )
    observed_df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    storage.write_json(
        df.sparkSession,
        f"{path}/{SCHEMA_FILE}",
        df.schema.jsonValue() | observation.get,
    )


def read_table_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table_csv`. Files are splittable unless a value contains a line break."""
    metadata = storage.read_json(spark, f"{path}/{SCHEMA_FILE}")
    schema = StructType.fromJson(metadata)
    is_multiline = metadata.get("multiline_rows") != 0
    # Nulls are written as empty fields and empty strings as "". Spark reads both as null by default,
    # so set nullValue to a Unicode noncharacter to keep them distinct.
    return spark.read.csv(
        path, schema=schema, multiLine=is_multiline, nullValue="\ufdd0", **_CSV_OPTIONS
    )
