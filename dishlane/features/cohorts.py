"""Helpers to union and split the train and test cohorts, so that both go through the same transformations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.operators.frames import create_literal_table, union_all
from dishlane.sources.inputs import read_table

TRAIN, TEST = "train", "test"
COHORTS = (TRAIN, TEST)


def tag_cohort(df: DataFrame, cohort: str) -> DataFrame:
    """Prepend a ``dataset`` column containing the cohort name."""
    return df.select(F.lit(cohort).alias("dataset"), "*")


def union_cohorts(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union both cohorts, tagging each row with its ``dataset``."""
    return union_all([tag_cohort(train_df, TRAIN), tag_cohort(test_df, TEST)])


def filter_cohort(df: DataFrame, cohort: str) -> DataFrame:
    """Return the rows of one cohort, without the ``dataset`` column."""
    return df.filter(F.col("dataset") == cohort).drop("dataset")


def split_cohorts(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into train and test DataFrames, without the ``dataset`` column."""
    return filter_cohort(df, TRAIN), filter_cohort(df, TEST)


def add_cohort_placeholders(df: DataFrame) -> DataFrame:
    """Add an all-null row per cohort, so that grouping by ``dataset`` also reports an empty cohort."""
    return union_all(
        [
            df,
            create_literal_table(
                df.sparkSession, [(c,) for c in COHORTS], "dataset string"
            ),
        ]
    )


def count_rows_per_cohort(df: DataFrame, **conditions: Column) -> DataFrame:
    """Count the rows that match each named condition, per cohort. Empty cohorts are included."""
    flags_df = df.select(
        "dataset", *[condition.alias(name) for name, condition in conditions.items()]
    )
    return (
        add_cohort_placeholders(flags_df)
        .groupBy("dataset")
        .agg(*[F.count_if(name).alias(name) for name in conditions])
    )


def read_cohorts(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read and union the train and test ``customers`` or ``locations`` tables from a data directory."""
    return union_cohorts(
        *[read_table(spark, data_dir, f"{cohort}_{entity}") for cohort in COHORTS]
    )
