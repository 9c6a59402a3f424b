"""Distribution drift of numeric columns between two tables, measured by the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishlane.functions.columns import named
from dishlane.functions.numeric import MONEY_DECIMALS, quantized_sort_key, flag
from dishlane.operators.frames import melt, nan_to_null, union_all
from dishlane.operators.quantiles import exact_quantiles

BINS = 10

_SIDES = ("before", "after")
_MISSING_BIN = -1
# Added to every count to keep the PSI finite when a bin is empty in one of the tables.
_SMOOTHING = 0.5


def population_stability(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return both tables' row counts and means and the ``stability_index`` (PSI) for each ``feature``.

    Bin edges are the exact deciles of ``baseline``, with a separate bin for missing values. Values are binned at
    six decimals so that floating-point error in sums cannot move them across an edge. The PSI is 0 for equal bin
    proportions and null if one table is empty; if both are empty, so is the result. ``baseline`` is scanned
    several times, and only bin counts are shuffled.
    """
    double_cols = [named(name).cast("double").alias(name) for name in columns]
    tables = {
        side: nan_to_null(df.select(double_cols))
        for side, df in zip(_SIDES, (baseline, current))
    }
    rounded = {
        name: quantized_sort_key(named(name), MONEY_DECIMALS) for name in columns
    }
    deciles = dict.fromkeys(columns, [n / BINS for n in range(1, BINS)])
    edges = exact_quantiles(tables["before"].withColumns(rounded), deciles)

    binned_cols = {}
    for name, value in rounded.items():
        edges_below = sum(flag(value > F.lit(edge)) for edge in edges[name])
        bin_index = F.when(value.isNull(), _MISSING_BIN).otherwise(edges_below)
        binned_cols[name] = F.struct(bin_index.alias("bin"), named(name).alias("value"))
    melted = [
        melt(df, binned_cols, "feature", "cell").withColumn("side", F.lit(side))
        for side, df in tables.items()
    ]
    return _compare_bins(union_all(melted).select("feature", "side", "cell.*"))


def _compare_bins(binned_df: DataFrame) -> DataFrame:
    bin_aggs = []
    proportions = {}
    row_counts = []
    means = []
    for side in _SIDES:
        matches_side = F.col("side") == side
        smoothed_count = F.col(f"n_{side}") + _SMOOTHING
        value = F.when(matches_side, F.col("value"))
        bin_aggs += [
            F.count_if(matches_side).alias(f"n_{side}"),
            F.count(value).alias(f"known_{side}"),
            F.sum(value).alias(f"sum_{side}"),
        ]
        proportions[side] = smoothed_count / F.sum(smoothed_count).over(
            Window.partitionBy("feature")
        )
        row_counts.append(F.sum(f"n_{side}").alias(f"n_{side}"))
        means.append(
            F.try_divide(F.sum(f"sum_{side}"), F.sum(f"known_{side}")).alias(
                f"mean_{side}"
            )
        )

    before, after = map(F.col, _SIDES)
    psi = F.when(
        F.least(F.sum("n_before"), F.sum("n_after")) > 0,
        F.sum((after - before) * F.ln(after / before)),
    )
    bin_stats = (
        binned_df.groupBy("feature", "bin").agg(*bin_aggs).withColumns(proportions)
    )
    return bin_stats.groupBy("feature").agg(
        *row_counts, *means, psi.alias("stability_index")
    )
