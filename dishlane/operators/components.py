"""Principal component analysis (PCA) of standardized features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlane.operators.frames import create_literal_table
from dishlane.operators.scaling import Standardizer


@dataclass(frozen=True)
class PrincipalComponents:
    """The leading unit eigenvectors of the population covariance of z-scores, with their eigenvalues."""

    scaler: Standardizer
    loadings: list[list[float]]
    variances: list[float]
    total_variance: float

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], k: int) -> PrincipalComponents:
        """Fit the top ``k`` components from a covariance matrix aggregated in Spark. Features must have no nulls."""
        scaler = Standardizer.fit(df, features)
        covariance_df = (
            scaler.transform(df)
            .select(*features, F.posexplode(F.array(*features)).alias("_row", "_value"))
            .groupBy("_row")
            .agg(F.array(*[F.avg(F.col("_value") * F.col(name)) for name in features]))
        )
        covariance = np.zeros((len(features), len(features)))
        for index, row in covariance_df.collect():
            covariance[index] = row
        variances, eigenvectors = np.linalg.eigh(covariance)
        # An eigenvector's sign is arbitrary; make its largest-magnitude entry positive for reproducibility.
        loadings = [
            vector * np.sign(vector[np.abs(vector).argmax()])
            for vector in eigenvectors.T[::-1][:k]
        ]
        return cls(
            scaler,
            np.array(loadings).tolist(),
            variances[::-1][:k].tolist(),
            float(covariance.trace()),
        )

    def scores(self, df: DataFrame, key: str) -> DataFrame:
        """Project each row onto the components, returning ``key``, ``component_1``, ``component_2`` and so on."""

        def project(vector: list[float]) -> Column:
            return sum(
                loading * F.col(feature)
                for feature, loading in zip(self.scaler.means, vector)
            )

        components = [
            project(vector).alias(f"component_{n}")
            for n, vector in enumerate(self.loadings, 1)
        ]
        return self.scaler.transform(df).select(key, *components)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature, with the loading and the component's explained variance."""
        rows = [
            (
                component,
                feature,
                loading,
                variance,
                variance / self.total_variance if self.total_variance else None,
            )
            for component, (vector, variance) in enumerate(
                zip(self.loadings, self.variances), 1
            )
            for feature, loading in zip(self.scaler.means, vector)
        ]
        schema = "component int, feature string, loading double, explained_variance double, explained_share double"
        return create_literal_table(spark, rows, schema)
