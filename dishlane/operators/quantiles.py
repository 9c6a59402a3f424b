"""Exact, linearly interpolated quantiles for columns of any size, plus cheaper approximate quantiles.

Spark's built-in ``percentile`` collects every distinct value in a single task. Instead, the first scan builds a
fine-grained log-scale histogram to locate the bin containing each target rank. Later scans subdivide only
those bins until each rank resolves to a value. This takes one scan for ages, counts and ratings, two
or three for continuous values and never more than five. Only bin counts are shuffled or collected.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlane.functions.columns import named, numeric_array_literal
from dishlane.operators.frames import union_all

BINS_PER_DOUBLING = 256
BINS_PER_SPLIT = 8_192

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
SKETCH_SIZE = 8_192

QuantileRequests = Mapping[str, Sequence[float]]
Quantiles = dict[str, list[float | None]]


def exact_quantiles(df: DataFrame, wanted: QuantileRequests) -> Quantiles:
    """Compute the requested quantiles per column, ignoring nulls and NaN. An empty column's quantiles are None."""
    return exact_quantiles_by_table([df], [wanted])[0]


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the median of a column, or None if it has no values."""
    return exact_quantiles(df, {column: [0.5]})[column][0]


def quantile_estimates(value: Column, probabilities: Sequence[float]) -> Column:
    """Build an aggregate that returns an array of approximate quantiles, or null if there are no values."""
    value = F.nanvl(value.cast("double"), F.lit(None))
    sketch = F.kll_sketch_agg_double(value, SKETCH_SIZE)
    return F.when(
        F.count(value) > 0,
        F.kll_sketch_get_quantile_double(sketch, numeric_array_literal(probabilities)),
    )


def estimated_quantiles(df: DataFrame, wanted: QuantileRequests) -> Quantiles:
    """Approximate :func:`exact_quantiles` in a single scan."""
    row = df.agg(
        *[quantile_estimates(named(name), wanted[name]).alias(name) for name in wanted]
    ).first()
    return {
        name: values or [None] * len(wanted[name]) for name, values in zip(wanted, row)
    }


@dataclass(frozen=True)
class _Bin:
    """A value range of one column, covering the ranks from ``first`` (inclusive) to ``end`` (exclusive)."""

    table: int
    column: str
    low: float = -math.inf
    high: float = math.inf
    first: int = 0
    end: int | None = None

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bin's bounds determine it, otherwise None."""
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.end - 1 else None

    def part_holding(self, rank: int, sub_bins: pd.DataFrame) -> _Bin:
        low, high, n_rows, end = sub_bins.iloc[
            sub_bins["end"].searchsorted(rank, side="right")
        ].tolist()
        return replace(self, low=low, high=high, first=int(end - n_rows), end=int(end))


def exact_quantiles_by_table(
    tables: Sequence[DataFrame],
    wanted: Sequence[QuantileRequests],
    bins_per_split: int = BINS_PER_SPLIT,
) -> list[Quantiles]:
    """Compute :func:`exact_quantiles` for several tables, batched into the same Spark jobs."""
    root_bins = [
        _Bin(table_index, column)
        for table_index, columns in enumerate(wanted)
        for column in columns
    ]
    histograms = _split_bins(tables, root_bins, bins_per_split)

    def get_fractional_rank(root: _Bin, probability: float) -> Fraction:
        return Fraction(str(probability)) * (int(histograms[root]["end"].iloc[-1]) - 1)

    rank_bins = {
        (root, rank): root.part_holding(rank, histogram)
        for root, histogram in histograms.items()
        for p in wanted[root.table][root.column]
        for rank in (
            math.floor(get_fractional_rank(root, p)),
            math.ceil(get_fractional_rank(root, p)),
        )
    }
    while unresolved := {
        key: bin_ for key, bin_ in rank_bins.items() if bin_.value_at(key[1]) is None
    }:
        sub_bins = _split_bins(tables, set(unresolved.values()), bins_per_split)
        rank_bins.update(
            {
                key: bin_.part_holding(key[1], sub_bins[bin_])
                for key, bin_ in unresolved.items()
            }
        )

    def interpolate_quantile(root: _Bin, probability: float) -> float | None:
        if root not in histograms:
            return None
        position = get_fractional_rank(root, probability)
        lower, upper = (
            rank_bins[root, rank].value_at(rank)
            for rank in (math.floor(position), math.ceil(position))
        )
        return (
            lower if lower == upper else lower + (upper - lower) * float(position % 1)
        )

    return [
        {
            name: [
                interpolate_quantile(_Bin(table_index, name), p) for p in columns[name]
            ]
            for name in columns
        }
        for table_index, columns in enumerate(wanted)
    ]


def _split_bins(
    tables: Sequence[DataFrame], bins: Collection[_Bin], n_sub_bins: int
) -> dict[_Bin, pd.DataFrame]:
    """Return each bin's non-empty sub-bins in ascending order, with ``low``, ``high``, ``rows`` and ``end``."""
    if not bins:
        return {}
    bins = sorted(bins, key=lambda bin_: (bin_.table, bin_.column, bin_.low))
    index, value = F.col("index"), F.col("value")
    low = numeric_array_literal(b.low for b in bins)[index]
    high = numeric_array_literal(b.high for b in bins)[index]
    if bins[0].end is None:
        sub_bin_keys = [
            F.signum(value),
            F.rint(F.log2(F.abs(value)) * BINS_PER_DOUBLING),
        ]
    else:
        is_small = (
            numeric_array_literal(b.end - b.first for b in bins)[index] <= n_sub_bins
        )
        sub_bin_keys = [
            F.when(is_small, value).otherwise(
                F.rint((value - low) / (high - low) * n_sub_bins)
            )
        ]

    counts = (
        union_all(_scan_bin_values(tables, bins))
        .where(value.between(low, high))
        .groupBy(index, *[key.alias(f"part_{n}") for n, key in enumerate(sub_bin_keys)])
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("rows"),
        )
        .select(index, "low", "high", "rows")
    )
    return {
        bins[bin_index]: sub_bins.drop(columns="index").assign(
            end=bins[bin_index].first + sub_bins["rows"].cumsum()
        )
        for bin_index, sub_bins in counts.toArrow()
        .to_pandas()
        .sort_values("low")
        .groupby("index")
    }


def _scan_bin_values(
    tables: Sequence[DataFrame], bins: Sequence[_Bin]
) -> Iterator[DataFrame]:
    """Yield one scan per table with bins, pairing each bin's ``index`` with every ``value`` in its column."""
    offset = 0
    for table, table_bins in groupby(bins, key=lambda bin_: bin_.table):
        columns = [named(bin_.column) for bin_ in table_bins]
        values = tables[table].select(
            F.posexplode(F.array(*columns).cast("array<double>")).alias(
                "index", "value"
            )
        )
        yield values.withColumn("index", F.col("index") + offset)
        offset += len(columns)
