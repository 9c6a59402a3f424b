"""Top-k, mode and global ranking operators that avoid sorting a table in a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishlane.functions.columns import numeric_array_literal
from dishlane.operators.frames import melt, value_counts
from dishlane.operators.quantiles import SKETCH_SIZE, estimated_quantiles
from dishlane.runtime import materialize, get_shuffle_partitions

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def top_rows(df: DataFrame, order_by: SortOrder, k: int, rank_col: str) -> DataFrame:
    """Return the top ``k`` rows in a total order, with a 1-based ``rank_col`` first. Each task keeps only ``k``."""
    # A sorted limit produces a single partition, so the generated ids are consecutive from 0.
    row_number = (F.monotonically_increasing_id() + 1).cast("int")
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")


def top_values(df: DataFrame, column: str, k: int, rank_col: str) -> DataFrame:
    """Return the ``k`` most frequent non-null values with their count ``n``; ties go to the smaller value."""
    return top_rows(value_counts(df, column), [F.desc("n"), column], k, rank_col)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank_col``.

    Spark also applies the limit before the shuffle, so even a skewed group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int = 1
) -> DataFrame:
    """Return :func:`top_per_group` without the rank column."""
    return top_per_group(df, keys, order_by, k, "_rank").drop("_rank")


def most_frequent(
    counts: DataFrame, keys: Sequence[str], column: str, count_col: str = "n"
) -> DataFrame:
    """Return each key's mode, given one count per key and value; ties go to the smallest value."""
    return first_per_group(
        counts.select(*keys, column, count_col), keys, [F.desc(count_col), column]
    ).drop(count_col)


def with_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a global 1-based row number in a total order, using a range sort and per-partition offsets."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_INDEX_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    index_in_partition = F.col(output_col).bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return sorted_df.withColumn(
        output_col,
        F.get(_partition_offsets(sizes), partition_id) + index_in_partition + 1,
    )


def with_percentile_ranks(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add ascending percentile ranks in (0, 1]: the rank, averaged over ties, divided by the number of values.

    Null values get a null rank. ``df`` is scanned three times, so it should be cheap to read.

    Values are bucketed into slots using approximate quantiles as split points: one slot per split point and one
    per interval between them. Rows are ranked within their interval, then offset by the row count of earlier slots.
    A very frequent value is always a split point; its rows share a known rank and are never shuffled to one task.
    """
    df = df.withColumns(
        {name: value.cast("double") + 0.0 for name, value in columns.items()}
    )
    n_buckets = min(get_shuffle_partitions(df.sparkSession), SKETCH_SIZE // 4)
    quantiles = estimated_quantiles(
        df, dict.fromkeys(columns, [i / n_buckets for i in range(n_buckets + 1)])
    )
    slot_cols = {name: f"_{name}_slot" for name in columns}
    for name in columns:
        df = _with_slot(df, name, quantiles[name], slot_cols[name])

    assignments = melt(
        df,
        {name: F.col(slot_col) for name, slot_col in slot_cols.items()},
        "ranked",
        "slot",
    )
    sizes = value_counts(assignments, "ranked", "slot").collect()
    for name in columns:
        df = _rank_in_slots(
            df,
            name,
            slot_cols[name],
            {row.slot: row.n for row in sizes if row.ranked == name},
        )
    return df


def _with_slot(
    df: DataFrame, value_col: str, quantiles: Sequence[float | None], slot_col: str
) -> DataFrame:
    """Add a slot index: even for values equal to a split point, odd for values between two split points."""
    splits = sorted({-math.inf, 0.0, math.inf, *quantiles} - {None})
    bucketed = Bucketizer(
        splits=splits, inputCol=value_col, outputCol=slot_col, handleInvalid="keep"
    ).transform(df)
    bucket = F.col(slot_col).cast("int")
    is_above_split = F.col(value_col) > F.get(numeric_array_literal(splits), bucket)
    return bucketed.withColumn(slot_col, 2 * bucket + is_above_split.cast("int"))


def _rank_in_slots(
    df: DataFrame, value_col: str, slot_col: str, sizes: Mapping[int, int]
) -> DataFrame:
    """Replace ``value_col`` with its percentile rank."""
    is_interval = F.col(slot_col) % 2 == 1
    salted = df.withColumn(
        "_spread", F.when(is_interval, 0).otherwise(F.spark_partition_id())
    )
    window = Window.partitionBy(slot_col, "_spread").orderBy(value_col)
    offsets = _partition_offsets(sizes)
    start_offset = F.get(offsets, F.col(slot_col))
    end_offset = F.get(offsets, F.col(slot_col) + 1)
    min_rank = start_offset + F.when(is_interval, F.rank().over(window)).otherwise(1)
    max_rank = F.when(is_interval, start_offset + F.count("*").over(window)).otherwise(
        end_offset
    )
    percentile_rank = F.try_divide(
        (min_rank + max_rank) / 2, F.lit(sum(sizes.values()))
    )
    return salted.withColumn(value_col, percentile_rank).drop(slot_col, "_spread")


def _partition_offsets(sizes: Mapping[int, int]) -> Column:
    """Return an array of each partition's starting row offset, followed by the total row count."""
    ordered_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0) + 1)
    )
    return numeric_array_literal(accumulate(ordered_sizes, initial=0), "bigint")
