"""Z-score standardization with statistics that are fitted once and can be applied to any table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlane.functions.columns import named, numeric_array_literal

# A standard deviation below this fraction of the mean is treated as floating-point noise in a constant feature.
_NOISE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Standardizer:
    """A scaler that holds the mean and population standard deviation of each feature.

    Spark ML's scaler uses the sample standard deviation and does not support nulls; this one preserves them.
    A constant feature is assigned a standard deviation of 1, so it scales to 0.
    """

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Standardizer:
        """Compute the statistics of all features in one scan, ignoring nulls."""
        stats = (
            df.select(_explode_features(features))
            .groupBy("index")
            .agg(F.avg("value"), F.stddev_pop("value"), F.min("value"))
        )
        means = dict.fromkeys(features)
        stddevs = dict.fromkeys(features, 1.0)
        for index, mean, stddev, min_value in stats.collect():
            has_variance = mean is not None and stddev > _NOISE_TOLERANCE * abs(mean)
            means[features[index]] = mean if has_variance else min_value
            stddevs[features[index]] = stddev if has_variance else 1.0
        return cls(means, stddevs)

    def scaled(self, feature: str) -> Column:
        """Return the z-score expression for a feature."""
        return (named(feature).cast("double") - self.means[feature]) / self.deviations[
            feature
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace every fitted feature with its z-score. Other columns pass through."""
        return df.withColumns({feature: self.scaled(feature) for feature in self.means})

    def compare(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per ``key`` and ``feature``, with its ``raw_value`` and ``scaled_value``."""
        index, value = F.col("index"), F.col("value")
        means = numeric_array_literal(
            math.nan if mean is None else mean for mean in self.means.values()
        )
        return df.select(key, _explode_features(list(self.means))).select(
            key,
            F.lit(list(self.means))[index].alias("feature"),
            value.alias("raw_value"),
            (
                (value - means[index])
                / numeric_array_literal(self.deviations.values())[index]
            ).alias("scaled_value"),
        )


def _explode_features(features: Sequence[str]) -> Column:
    """Explode the features into ``index`` and ``value`` rows, which keeps the query plan small for wide tables."""
    return F.posexplode(
        F.array(*[named(name).cast("double") for name in features])
    ).alias("index", "value")
