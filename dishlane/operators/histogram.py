"""Equal-width histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.operators.frames import create_literal_table

# Values within this distance below a bin edge count as on it, so floating-point error cannot move them down a bin.
EDGE_TOLERANCE = 1e-9


def histogram(
    df: DataFrame, column: str, bins: int, count_col: str, weight: str | None = None
) -> DataFrame:
    """Count values in ``bins`` equal-width bins from the minimum to the maximum, including empty bins.

    Each bin covers ``lo <= value < hi``; the last also includes its upper edge. If all values are equal,
    the range is extended by 0.5 on each side. If there are no values, the result is empty.
    ``weight`` optionally names a column of row weights.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    values = df.select(
        F.col(column).cast("double").alias("value"), row_weight.alias(count_col)
    ).dropna()
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return create_literal_table(
            df.sparkSession, [], f"bin int, lo double, hi double, {count_col} bigint"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5

    position = F.floor((F.col("value") - low + EDGE_TOLERANCE) * bins / (high - low))
    binned_df = values.select(F.least(position, F.lit(bins - 1)).alias("id"), count_col)
    all_bins_df = df.sparkSession.range(bins, numPartitions=1).withColumn(
        count_col, F.lit(0)
    )
    index, width = F.col("id"), (high - low) / bins
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy("id")
        .agg(F.sum(count_col).alias(count_col))
        .select(
            index.cast("int").alias("bin"),
            (low + index * width).alias("lo"),
            F.when(index == bins - 1, high)
            .otherwise(low + (index + 1) * width)
            .alias("hi"),
            count_col,
        )
    )
