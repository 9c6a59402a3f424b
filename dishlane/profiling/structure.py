"""Column-level profiling for any set of named tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from dishlane.functions.columns import get_columns_of_type, named
from dishlane.functions.numeric import sum_or_zero
from dishlane.operators.frames import (
    melt,
    create_literal_table,
    union_all,
    value_counts,
)
from dishlane.operators.quantiles import exact_quantiles_by_table, quantile_estimates
from dishlane.runtime import run_concurrently

Tables = Mapping[str, DataFrame]

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

_SUMMARY_AGGREGATES = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
_COLUMN_ID_SCHEMA = "table_name string, column_name string"
_TYPE_FAMILIES = {
    "integer": IntegralType,
    "float": FractionalType,
    "text": StringType,
    "timestamp": (TimestampType, TimestampNTZType),
}


@dataclass(frozen=True)
class TableProfile:
    """Table statistics, computed once and shared by several reports.

    Each row in ``columns`` has ``n_values``, plus ``mean``, ``std``, ``min`` and ``max`` if numeric
    statistics were computed for that column.
    """

    table: DataFrame
    n_rows: int
    columns: dict[str, Row]
    quantiles: dict[str, dict[float, float | None]]


TableProfiles = Mapping[str, TableProfile]


def profile_tables(
    tables: Tables,
    numbers: bool = True,
    probabilities: Sequence[float] = tuple(QUARTILES.values()),
) -> TableProfiles:
    """Compute row and non-null counts in one aggregation per table.

    If ``numbers`` is true, add summary statistics and exact quantiles for numeric columns. All tables
    share a single quantile search.
    """
    dfs = list(tables.values())
    numeric_columns = [
        get_columns_of_type(df, NumericType) if numbers else [] for df in dfs
    ]

    def aggregate_table(df: DataFrame, summary_columns: list[str]) -> Row:
        def describe_column(column: str) -> Column:
            value = _as_double(named(column))
            stats = [
                agg(value).alias(name)
                for name, agg in _SUMMARY_AGGREGATES.items()
                if column in summary_columns
            ]
            return F.struct(F.count(named(column)).alias("n_values"), *stats)

        return df.agg(F.count("*"), *map(describe_column, df.columns)).first()

    quantile_job = partial(
        exact_quantiles_by_table,
        dfs,
        [dict.fromkeys(cols, probabilities) for cols in numeric_columns],
    )
    aggregate_jobs = [
        partial(aggregate_table, df, cols) for df, cols in zip(dfs, numeric_columns)
    ]
    raw_quantiles, *table_stats = run_concurrently(
        dfs[0].sparkSession, quantile_job, *aggregate_jobs
    )
    quantiles = [
        {column: dict(zip(probabilities, values)) for column, values in result.items()}
        for result in raw_quantiles
    ]
    return {
        name: TableProfile(
            df, n_rows, dict(zip(df.columns, column_stats)), table_quantiles
        )
        for (name, df), (n_rows, *column_stats), table_quantiles in zip(
            tables.items(), table_stats, quantiles
        )
    }


def table_structure(
    tables: Tables, row_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Return one row per column with its position, type family and table shape."""
    spark = next(iter(tables.values())).sparkSession
    row_counts = row_counts or dict(
        zip(tables, run_concurrently(spark, *[df.count for df in tables.values()]))
    )
    rows = [
        (
            name,
            field.name,
            position,
            _type_family(field.dataType),
            row_counts[name],
            len(df.columns),
        )
        for name, df in tables.items()
        for position, field in enumerate(df.schema, 1)
    ]
    return create_literal_table(
        spark,
        rows,
        f"{_COLUMN_ID_SCHEMA}, column_position int, type_family string, n_rows bigint, n_columns int",
    )


def missing_values(profiles: TableProfiles) -> DataFrame:
    """Return the columns that contain nulls, ranked within each table by descending null count."""
    rows = []
    for name, profile in profiles.items():
        ranked_columns = sorted(
            profile.columns,
            key=lambda column: (profile.columns[column].n_values, column),
        )
        for rank, column in enumerate(ranked_columns, 1):
            if n_missing := profile.n_rows - profile.columns[column].n_values:
                rows.append(
                    (name, column, n_missing, 100 * n_missing / profile.n_rows, rank)
                )
    return _build_report(
        profiles, rows, "n_missing bigint, pct_missing double, missing_rank int"
    )


def numeric_summary(profiles: TableProfiles) -> DataFrame:
    """Return the count, mean, sample standard deviation, range and exact quartiles of every numeric column."""
    rows = []
    for name, profile in profiles.items():
        for column, quantiles in profile.quantiles.items():
            stats = profile.columns[column]
            quartiles = map(quantiles.get, QUARTILES.values())
            rows.append(
                (
                    name,
                    column,
                    stats.n_values,
                    stats.mean,
                    stats.std,
                    stats.min,
                    *quartiles,
                    stats.max,
                )
            )
    metrics = ["mean_value", "std_value", "min_value", *QUARTILES, "max_value"]
    return _build_report(
        profiles,
        rows,
        "n_values bigint, " + ", ".join(f"{metric} double" for metric in metrics),
    )


def _build_report(profiles: TableProfiles, rows: list[tuple], schema: str) -> DataFrame:
    return create_literal_table(
        next(iter(profiles.values())).table.sparkSession,
        rows,
        f"{_COLUMN_ID_SCHEMA}, {schema}",
    )


def estimated_quartiles(tables: Tables) -> DataFrame:
    """Compute the exact count and range, and approximate quartiles, of every numeric column in a single scan."""
    unpivoted = _UnpivotedColumns(tables, _as_double, NumericType)
    estimates = quantile_estimates(F.col("value"), list(QUARTILES.values()))
    return unpivoted.summarize(
        unpivoted.values,
        F.count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        *[estimates[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max("value").alias("max_value"),
    )


def text_summary(tables: Tables) -> DataFrame:
    """Compute the count, distinct count and mode of every text column. Ties go to the value that sorts first."""
    unpivoted = _UnpivotedColumns(tables, _as_text, StringType)
    counts = value_counts(unpivoted.values, "series", "value")
    most_frequent = F.min(
        F.when(
            F.col("n").isNotNull(), F.struct((-F.col("n")).alias("minus_n"), "value")
        )
    )
    return unpivoted.summarize(
        counts,
        sum_or_zero("n").alias("n_values"),
        F.count("n").alias("n_distinct"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["minus_n"]).alias("top_count"),
    )


def estimated_distinct_counts(tables: Tables) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count of every text and integer column."""
    unpivoted = _UnpivotedColumns(tables, _as_hash, StringType, IntegralType)
    return unpivoted.summarize(
        unpivoted.values,
        F.count("value").alias("n_values"),
        F.hll_sketch_estimate(F.hll_sketch_agg("value", DISTINCT_SKETCH_BITS)).alias(
            "distinct_estimate"
        ),
    )


class _UnpivotedColumns:
    """All columns of the given types unpivoted into one long-format table, with a ``series`` ID per column."""

    def __init__(
        self,
        tables: Tables,
        convert: Callable[[Column], Column],
        *types: type[DataType],
    ):
        self.names: list[tuple[str, str]] = []
        self.spark = next(iter(tables.values())).sparkSession
        dfs = [
            self.spark.range(0).select(
                F.lit(0).alias("series"), convert(F.col("id")).alias("value")
            )
        ]
        for table_name, df in tables.items():
            if columns := get_columns_of_type(df, *types):
                series_exprs = {
                    index: convert(named(column))
                    for index, column in enumerate(columns, len(self.names))
                }
                dfs.append(melt(df, series_exprs, "series", "value"))
                self.names += [(table_name, column) for column in columns]
        self.values = union_all(dfs)

    def summarize(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate ``df`` by series into one labeled row per source column, including columns with no rows."""
        all_series = create_literal_table(
            self.spark, [(index,) for index in range(len(self.names))], "series int"
        )
        labels = [
            F.get(F.lit([name[index] for name in self.names]), "series")
            .cast("string")
            .alias(label)
            for index, label in enumerate(["table_name", "column_name"])
        ]
        return (
            union_all([df, all_series])
            .groupBy("series")
            .agg(*labels, *aggregates)
            .drop("series")
        )


def _as_double(value: Column) -> Column:
    return value.cast("double")


def _as_text(value: Column) -> Column:
    return value.cast("string")


def _as_hash(value: Column) -> Column:
    return F.when(value.isNotNull(), F.xxhash64(value))


def _type_family(data_type: DataType) -> str:
    families = (
        family
        for family, types in _TYPE_FAMILIES.items()
        if isinstance(data_type, types)
    )
    return next(families, data_type.simpleString())
