"""Exact k-means on integer vectors, using the threshold algorithm (Fagin et al., 2003) for nearest-centroid search.

The centroids are sorted once along each dimension. For each vector, the sorted lists are scanned outward from the
vector's own value, and the exact distance is computed for every centroid visited. An unvisited centroid lies beyond
the frontier of every list, so the sum of squared gaps to the frontier is a lower bound on its distance. The search
stops once this bound is strictly greater than the best distance, so no unvisited centroid can be closer or tied.

All arithmetic uses integers, so the result does not depend on how the vectors are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.functions.columns import numeric_array_literal
from dishlane.llm.arrays import from_lists
from dishlane.llm.documents import Columns, map_batches
from dishlane.operators.frames import create_literal_table
from dishlane.runtime import materialize_as_parquet

_SENTINEL_VALUE = 1 << 62
# The search is vectorized over blocks of rows, sized to limit each working array to about this many values.
_VALUES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Clustering:
    """The result of k-means clustering.

    ``assignments`` has one row per vector with its ``vec_id``, ``cluster`` and squared ``distance``.
    ``clusters`` has one row per ``cluster`` with its ``centroid``, ``size``, ``cluster_inertia`` (the within-cluster
    sum of squared distances) and ``inertia`` (the total across all clusters).
    """

    assignments: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame, dimensions: int, k: int, iterations: int, seed: int = 1
) -> Clustering:
    """Run k-means on rows of ``vec_id`` and integer ``vector``; see :func:`dishlane.llm.kd_search.quantize`.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, numbered in that
    order. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster ID, and updates
    each centroid to the floored mean of its vectors. Empty clusters keep their centroid. A final assignment pass
    follows the last iteration.

    Vectors that are null, contain nulls or do not match ``dimensions`` are dropped. All other rows, including
    duplicates, are counted and returned. Rows with a null ID rank last during initialization. With fewer than ``k``
    vectors, there are as many clusters as vectors, and empty input produces an empty result. Other columns are
    ignored. Components large enough to risk overflowing a 64-bit distance raise an error.
    """
    vectors = materialize_as_parquet(_filter_valid_vectors(vectors, dimensions))

    sample_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_rows = (
        vectors.withColumn("draw", sample_hash)
        .orderBy(F.asc_nulls_last("draw"), "vector")
        .limit(k)
        .collect()
    )
    centroids = np.array([row.vector for row in initial_rows], np.int64).reshape(
        -1, dimensions
    )
    for _ in range(iterations):
        centroids, previous_centroids = _moved(vectors, centroids), centroids
        if np.array_equal(centroids, previous_centroids):
            break

    assignments = materialize_as_parquet(_assign_nearest_centroid(vectors, centroids))
    stats_rows = (
        assignments.groupBy("cluster").agg(F.count("*"), F.sum("distance")).collect()
    )
    cluster_stats = {cluster: stats for cluster, *stats in stats_rows}
    inertia = sum(distance for _, _, distance in stats_rows)
    rows = [
        (i, centroid, *cluster_stats.get(i, (0, 0)), inertia)
        for i, centroid in enumerate(centroids.tolist())
    ]
    schema = "cluster int, centroid array<bigint>, size bigint, cluster_inertia bigint, inertia bigint"
    return Clustering(
        assignments, create_literal_table(vectors.sparkSession, rows, schema)
    )


def assign_vectors(vectors: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign batch or streaming vectors to the nearest of the ``clusters`` from a :class:`Clustering`.

    Returns ``vec_id``, ``cluster`` and squared ``distance`` in a single scan, without shuffling or updating centroids.
    ``clusters`` may be loaded from storage or filtered, but must not be empty. Ties go to the lowest cluster ID.
    Invalid vectors, duplicates, null IDs, extra columns and empty input are handled as in :func:`cluster_vectors`.
    """
    cluster_rows = sorted(clusters.select("cluster", "centroid").collect())
    if not cluster_rows:
        raise ValueError("There are no clusters to assign vectors to")
    cluster_ids, centroids = zip(*cluster_rows)
    assignments = _assign_nearest_centroid(
        _filter_valid_vectors(vectors, len(centroids[0])), np.array(centroids, np.int64)
    )
    return assignments.withColumn(
        "cluster", F.get(numeric_array_literal(cluster_ids, "int"), "cluster")
    )


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    is_valid = (F.array_size("vector") == dimensions) & F.forall("vector", F.isnotnull)
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )


def _assign_nearest_centroid(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    return map_batches(
        vectors,
        SortedCentroidIndex(centroids).assign,
        "vec_id bigint, cluster int, distance bigint",
    )


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids.

    Each task emits one partial sum per centroid and dimension, regardless of cluster size.
    """
    schema = "cluster int, dimension int, total bigint, size bigint"
    partial_sums = map_batches(
        vectors.select("vector"), SortedCentroidIndex(centroids).add_up, schema
    )
    totals = (
        partial_sums.groupBy("cluster", "dimension")
        .agg(F.sum("total"), F.sum("size"))
        .toArrow()
    )
    clusters, dimensions, sums, sizes = (column.to_numpy() for column in totals.columns)
    updated_centroids = centroids.copy()
    updated_centroids[clusters, dimensions] = sums // sizes
    return updated_centroids


class SortedCentroidIndex:
    """Per-dimension index of ascending centroid ``values`` and their IDs (``numbers``), padded with sentinels."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.numbers = np.pad(np.argsort(centroids.T, axis=1), ((0, 0), (1, 1)))
        self.values = np.pad(
            np.sort(centroids.T, axis=1),
            ((0, 0), (1, 1)),
            constant_values=(-_SENTINEL_VALUE, _SENTINEL_VALUE),
        )

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's squared distance to each centroid, with a large sentinel for unvisited centroids."""
        k, n_dimensions = self.centroids.shape
        largest = math.isqrt((_SENTINEL_VALUE - 1) // n_dimensions) // 2
        if vectors.min() < -largest or vectors.max() > largest:
            raise ValueError(
                f"Components beyond ±{largest} cannot be clustered exactly; quantize more coarsely"
            )

        distances = np.full((len(vectors), k), _SENTINEL_VALUE)
        active = np.arange(len(vectors))
        upper = np.column_stack(
            list(map(np.searchsorted, self.values, vectors.T))
        ) + np.arange(n_dimensions) * (k + 2)
        lower = upper - 1
        while len(active):
            lower_gaps = vectors[active] - self.values.take(lower)
            upper_gaps = self.values.take(upper) - vectors[active]
            should_continue = _squared_norms(
                np.minimum(lower_gaps, upper_gaps)
            ) <= distances[active].min(axis=1)

            use_lower = lower_gaps <= upper_gaps
            is_candidate = np.zeros((len(active), k), bool)
            np.put_along_axis(
                is_candidate,
                self.numbers.take(np.where(use_lower, lower, upper)),
                should_continue[:, None],
                axis=1,
            )
            rows, centroid_ids = np.nonzero(
                is_candidate & (distances[active] == _SENTINEL_VALUE)
            )
            distances[active[rows], centroid_ids] = _squared_norms(
                vectors[active[rows]] - self.centroids[centroid_ids]
            )

            should_continue &= distances[active].max(axis=1) == _SENTINEL_VALUE
            active = active[should_continue]
            lower = (lower - use_lower)[should_continue]
            upper = (upper + ~use_lower)[should_continue]
        return distances

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block, vectors in self._blocks(batches):
            distances = self.distances(vectors)
            yield {
                "vec_id": block["vec_id"],
                "cluster": distances.argmin(axis=1),
                "distance": distances.min(axis=1),
            }

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield partial aggregates per cluster: the componentwise sum (``total``) and vector count (``size``)."""
        totals = np.zeros_like(self.centroids)
        sizes = np.zeros_like(self.centroids)
        for _, vectors in self._blocks(batches):
            clusters = self.distances(vectors).argmin(axis=1)
            np.add.at(totals, clusters, vectors)
            sizes += np.bincount(clusters, minlength=len(sizes))[:, None]
        clusters, dimensions = nonempty = np.nonzero(sizes)
        yield {
            "cluster": clusters,
            "dimension": dimensions,
            "total": totals[nonempty],
            "size": sizes[nonempty],
        }

    def _blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        k, n_dimensions = self.centroids.shape
        n_rows = (
            _VALUES_PER_BATCH // (k + n_dimensions * (min(k, n_dimensions) + 1)) + 1
        )
        for block in (
            batch[start : start + n_rows]
            for batch in batches
            for start in range(0, len(batch), n_rows)
        ):
            yield block, from_lists(block["vector"])[0].reshape(-1, n_dimensions)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
