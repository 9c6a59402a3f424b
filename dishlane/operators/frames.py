"""Helpers for reshaping and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructType

from dishlane.functions.columns import get_columns_of_type, named
from dishlane.runtime import materialize, get_shuffle_partitions

_MIN_ROWS_PER_TASK = 25_000
_SAMPLES_PER_FREQUENT_KEY = 50


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. It is embedded in the query plan and needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, without a join."""
    union_df = union_all(single_row_dfs)
    return union_df.agg(*[F.max(name).alias(name) for name in union_df.columns])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that aggregates skip it."""
    float_cols = get_columns_of_type(df, DoubleType, FloatType)
    return df.withColumns(
        {name: F.nanvl(named(name), F.lit(None)) for name in float_cols}
    )


def melt(
    df: DataFrame,
    values: Mapping[str | int, Column],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``values``, which must all have the same type."""
    stack_args = [
        arg for label, column in values.items() for arg in (F.lit(label), column)
    ]
    return df.select(
        *keep, F.stack(F.lit(len(values)), *stack_args).alias(name_col, value_col)
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.where(reduce(and_, (named(name).isNotNull() for name in columns)))


def value_counts(df: DataFrame, *columns: str, count: str = "n") -> DataFrame:
    """Count rows per combination of ``columns``, excluding combinations that contain a null."""
    return (
        filter_not_null(df, *columns).groupBy(*columns).agg(F.count("*").alias(count))
    )


def estimate_hot_keys(df: DataFrame, key: str, min_rows: int) -> list:
    """Return the keys, including null, with roughly ``min_rows`` rows or more. A sampled estimate for routing rows."""
    fraction = min(1.0, _SAMPLES_PER_FREQUENT_KEY / min_rows)
    sample_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    return [
        row[key]
        for row in sample_counts.where(F.col("count") >= fraction * min_rows).collect()
    ]


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Hash rows across all shuffle partitions before a fan-out, since Spark sizes tasks by their input alone."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def materialize_deterministic(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = _MIN_ROWS_PER_TASK
) -> DataFrame:
    """Materialize rows in a deterministic layout, so a seeded iterative fit is independent of input partitioning.

    Small tables get few partitions, since the fit launches one task per partition in every iteration.
    """
    materialized_df = materialize(df)
    n_partitions = min(
        materialized_df.count() // rows_per_task + 1,
        get_shuffle_partitions(df.sparkSession),
    )
    return materialize(
        materialized_df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    )
