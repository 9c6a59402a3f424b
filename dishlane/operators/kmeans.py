"""Multi-start k-means.

Each start is a Spark ML fit on all points. The starts run concurrently on one materialized table, in which
duplicate points are collapsed into weights, and the lowest-cost result is kept. The result depends on the seed but
not on the input partitioning.

By default, each fit caches its own copy of the points, so a large table is cached once and shared by all fits.

A very large table would need a full scan, with results collected from every task, for each iteration of each start.
Its points are therefore pre-aggregated into a fine grid, on which the starts get close to convergence. All starts are
then refined on the original points in shared scans, and the one with the lowest cost over all points is selected.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlane.functions.columns import numeric_array_literal
from dishlane.operators.frames import materialize_deterministic, value_counts
from dishlane.runtime import run_concurrently, materialize_as_parquet

# Up to this many distinct points, each fit caches its own copy, which is faster to read than a shared one.
MAX_COPIED_POINTS = 250_000

# Above roughly this many distinct points, starts are first fitted on a grid of at most about MAX_CELLS non-empty cells.
MAX_UNAGGREGATED_POINTS = 500_000
MAX_CELLS = 40_000

_MAX_GRID_DEPTH = 31
_STRIP_GRID_DEPTH = 4


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters. A fit converges once every center is within ``tolerance`` of its cluster's mean."""

    starts: int = 10
    max_iterations: int = 300
    seed: int = 42
    tolerance: float = 1e-3


@dataclass(frozen=True)
class Centers:
    """Fitted cluster centers. A cluster's ID is the index of its center."""

    features: list[str]
    centers: list[list[float]]

    @property
    def k(self) -> int:
        return len(self.centers)

    def assign(
        self, df: DataFrame, cluster_col: str, cost_col: str | None = None
    ) -> DataFrame:
        """Assign each row to the nearest center, breaking ties by lowest cluster ID. Null features are treated as 0.

        If ``cost_col`` is given, also add the squared distance to that center.
        """
        literals = [[f"{value!r}D" for value in center] for center in self.centers]
        return _with_nearest_center(
            df, self.features, literals, cluster_col, cost_col or "_cost"
        ).drop("_cost")

    def coordinate(self, cluster: Column, feature: str) -> Column:
        """Return the ``feature`` coordinate of a cluster's center, or null for an unknown cluster ID."""
        if not self.centers:
            return F.lit(None).cast("double")
        axis = self.features.index(feature)
        return F.get(
            numeric_array_literal(center[axis] for center in self.centers), cluster
        )


def fit_kmeans(
    points: DataFrame,
    features: Sequence[str],
    choose_ks: Callable[[int], Iterable[int]],
    settings: KMeansSettings = KMeansSettings(),
) -> list[Centers]:
    """Fit one model for each k that ``choose_ks`` returns given the number of points. Each k must be at least 2.

    Centers are sorted by their coordinates. No cluster is empty, so a model has fewer than k centers
    when there are fewer distinct points. ``points`` is scanned a few times and should be cheap to read.
    """
    features = list(features)
    points = points.select(*[F.col(name).cast("double") for name in features]).dropna()
    if _estimate_distinct_count(points, features) > MAX_UNAGGREGATED_POINTS:
        return _fit_on_grid(_materialize_by_locality(points), choose_ks, settings)
    distinct_points = materialize_deterministic(
        value_counts(points, *features, count="_repeats"), features
    )
    n_distinct, n_points = distinct_points.agg(F.count("*"), F.sum("_repeats")).first()
    ks = list(choose_ks(n_points or 0))
    if n_distinct <= min(ks):
        return [
            Centers(
                features, sorted(map(list, distinct_points.select(features).collect()))
            )
        ] * len(ks)

    vectors = _weighted_vectors(distinct_points, features)
    trials = [
        (k, settings.seed + start) for k in ks for start in range(settings.starts)
    ]
    fits = [partial(_fit_once, vectors, *trial, settings) for trial in trials]
    with _cached(vectors) if n_distinct > MAX_COPIED_POINTS else nullcontext():
        results = run_concurrently(points.sparkSession, *fits)
    best_centers = {
        k: min(result for (trial_k, _), result in zip(trials, results) if trial_k == k)[
            1
        ]
        for k in ks
    }
    refined = _refine_centers(
        points, {k: np.array(centers) for k, centers in best_centers.items()}, settings
    )
    return [Centers(features, sorted(refined[k].tolist())) for k in ks]


def sweep_kmeans(
    points: DataFrame,
    features: Sequence[str],
    ks: Sequence[int],
    settings: KMeansSettings = KMeansSettings(),
) -> list[Centers]:
    """Fit a model for each k in ``ks`` that has enough distinct points, with little more work than a single fit.

    One model is fitted with twice the largest k. Merging its clusters by smallest cost increase (Ward linkage)
    gives initial centers for every k, which are then refined on all points in shared scans.
    """
    (base_model,) = fit_kmeans(points, features, lambda _: [2 * max(ks)], settings)
    if base_model.k < min(ks):
        return []
    points = points.select(*[F.col(name).cast("double") for name in features]).dropna()
    if _estimate_distinct_count(points, features) > MAX_UNAGGREGATED_POINTS:
        points = _materialize_by_locality(points)
    sizes = sorted(
        cluster_statistics(points, [base_model]).select("cluster", "n").collect()
    )
    clusters = [(n, np.array(base_model.centers[cluster])) for cluster, n in sizes]

    def compute_merge_cost(pair: tuple[int, int]) -> float:
        (n, center), (other_n, other_center) = clusters[pair[0]], clusters[pair[1]]
        return n * other_n / (n + other_n) * ((center - other_center) ** 2).sum()

    initial_centers = {}
    while len(clusters) >= min(ks):
        if len(clusters) in ks:
            initial_centers[len(clusters)] = np.array(
                [center for _, center in clusters]
            )
        first, second = min(
            combinations(range(len(clusters)), 2), key=compute_merge_cost
        )
        sizes, centers = zip(clusters.pop(second), clusters.pop(first))
        clusters.append((sum(sizes), np.average(centers, axis=0, weights=sizes)))
    refined = _refine_centers(points, initial_centers, settings)
    return [
        Centers(base_model.features, sorted(refined[k].tolist()))
        for k in sorted(refined)
    ]


def cluster_statistics(points: DataFrame, models: Sequence[Centers]) -> DataFrame:
    """Return the count ``n``, the ``cost`` and the feature means per ``model`` index and ``cluster``."""
    features = models[0].features
    all_centers = [np.array(model.centers) for model in models]
    axes = range(len(features))
    sum_cols = [
        "cost",
        *[f"total_{axis}" for axis in axes],
        *[f"known_{axis}" for axis in axes],
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Compute partial sums, skipping centers that cannot be nearest anywhere in a batch's bounding box."""
        totals = [
            np.zeros((1 + len(sum_cols), len(centers))) for centers in all_centers
        ]
        for batch in filter(len, batches):
            values = [column.fill_null(0.0).to_numpy() for column in batch.columns]
            not_null = [
                column.is_valid().cast(pa.float64()).to_numpy()
                for column in batch.columns
            ]
            low = np.min(values, axis=1)
            high = np.max(values, axis=1)
            for centers, total in zip(all_centers, totals):
                lower_bounds = sum((centers.clip(low, high) - centers).T ** 2)
                upper_bounds = sum(np.maximum(centers - low, high - centers).T ** 2)
                nearest, cost = np.zeros(len(batch), int), np.full(len(batch), np.inf)
                for cluster in np.flatnonzero(~(lower_bounds > upper_bounds.min())):
                    distance = sum(
                        (x - c) ** 2 for x, c in zip(values, centers[cluster])
                    )
                    np.putmask(nearest, distance < cost, cluster)
                    np.minimum(cost, distance, out=cost)
                total += [
                    np.bincount(nearest, weights, len(centers))
                    for weights in (None, cost, *values, *not_null)
                ]
        for model, (n, *sums) in enumerate(totals):
            columns = [
                np.full(len(n), model, np.int32),
                np.arange(len(n), dtype=np.int32),
                n.astype(np.int64),
                *sums,
            ]
            yield pa.record_batch(
                [column[n > 0] for column in columns],
                ["model", "cluster", "n", *sum_cols],
            )

    means = [
        F.try_divide(F.sum(f"total_{axis}"), F.sum(f"known_{axis}")).alias(
            features[axis]
        )
        for axis in axes
    ]
    return (
        points.select(*[F.col(name).cast("double") for name in features])
        .mapInArrow(
            aggregate_partition,
            ", ".join(
                [
                    "model int, cluster int, n bigint",
                    *[f"{name} double" for name in sum_cols],
                ]
            ),
        )
        .groupBy("model", "cluster")
        .agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"), *means)
    )


def _with_nearest_center(
    df: DataFrame,
    features: Sequence[str],
    centers: Sequence[Sequence[str]],
    cluster_col: str,
    cost_col: str,
) -> DataFrame:
    """Add the nearest center's index and squared distance. Center coordinates are given as SQL expressions.

    Non-null inputs and one shared array keep the generated method small enough for the JIT compiler.
    """
    axes = {
        f"_axis_{i}": F.coalesce(name, F.lit(0.0)) for i, name in enumerate(features)
    }
    distance_exprs = [
        " + ".join(f"({x} - {c}) * ({x} - {c})" for x, c in zip(axes, center))
        for center in centers
    ]
    min_dist = F.array_min("_distances")
    return (
        df.withColumns(axes)
        .withColumn(
            "_distances",
            F.expr(f"CAST(array({', '.join(distance_exprs)}) AS ARRAY<DOUBLE>)"),
        )
        .withColumns(
            {
                cluster_col: (F.array_position("_distances", min_dist) - 1).cast("int"),
                cost_col: min_dist,
            }
        )
        .drop("_distances", *axes)
    )


def _fit_on_grid(
    points: DataFrame,
    choose_ks: Callable[[int], Iterable[int]],
    settings: KMeansSettings,
) -> list[Centers]:
    """Run grid-based :func:`fit_kmeans` on a materialized table too large to scan in each iteration of each start."""
    features = points.columns
    ks = list(choose_ks(points.count()))
    vectors = _weighted_vectors(_aggregate_to_grid(points), features)
    trials = [
        (k, settings.seed + start) for k in ks for start in range(settings.starts)
    ]
    grid_fits = run_concurrently(
        points.sparkSession,
        *[partial(_fit_once, vectors, *trial, settings) for trial in trials],
    )
    results = _refine_all_starts(
        points,
        [(k, np.array(centers)) for (k, _), (_, centers) in zip(trials, grid_fits)],
        settings,
    )
    best_centers = {
        k: min(result for (trial_k, _), result in zip(trials, results) if trial_k == k)[
            1
        ]
        for k in ks
    }
    return [Centers(features, sorted(best_centers[k])) for k in ks]


def _materialize_by_locality(points: DataFrame) -> DataFrame:
    """Materialize the points sorted by spatial locality, so that each batch has few candidate centers."""
    return materialize_as_parquet(
        points.sortWithinPartitions(
            *_build_grid_indexer(points)(_STRIP_GRID_DEPTH)[:-1], points.columns[-1]
        )
    )


def _aggregate_to_grid(points: DataFrame) -> DataFrame:
    """Return the mean and point count (``_repeats``) of each cell in the finest grid within ``MAX_CELLS``."""
    indexer = _build_grid_indexer(points)
    axes = [f"_cell_{i}" for i in range(len(points.columns))]
    depth = bisect_right(
        range(1, _MAX_GRID_DEPTH + 1),
        MAX_CELLS,
        key=lambda d: _estimate_distinct_count(points, indexer(d)),
    )
    cells = points.withColumns(dict(zip(axes, indexer(depth)))).groupBy(axes)
    means = [F.avg(name).alias(name) for name in points.columns]
    return materialize_deterministic(
        cells.agg(F.count("*").alias("_repeats"), *means), axes
    )


def _build_grid_indexer(points: DataFrame) -> Callable[[int], list[Column]]:
    """Return a function from grid depth to cell index columns. Each level halves the bounding cube along every axis."""
    lows, highs = points.agg(
        *[F.array(*map(agg_fn, points.columns)) for agg_fn in (F.min, F.max)]
    ).first()
    span = max(high - low for low, high in zip(lows, highs))
    scaled_coords = [
        (F.col(name) - low) / span for name, low in zip(points.columns, lows)
    ]
    return lambda depth: [F.floor(coord * 2.0**depth) for coord in scaled_coords]


def _estimate_distinct_count(points: DataFrame, columns: Sequence[Column | str]) -> int:
    return points.agg(F.approx_count_distinct(F.xxhash64(*columns))).first()[0]


def _weighted_vectors(points: DataFrame, features: list[str]) -> DataFrame:
    return (
        VectorAssembler(inputCols=features, outputCol="_point")
        .transform(points)
        .select("_point", "_repeats")
    )


@contextmanager
def _cached(stored: DataFrame) -> Iterator[None]:
    """Cache a materialized table within the context. Blocks lost with an executor are reread from shared storage."""
    try:
        stored.persist().count()
        yield
    finally:
        stored.unpersist()


def _fit_once(
    vectors: DataFrame, k: int, seed: int, settings: KMeansSettings
) -> tuple[float, list[list[float]]]:
    """Run a single start and return its training cost and centers."""
    model = KMeans(
        featuresCol="_point",
        weightCol="_repeats",
        k=k,
        seed=seed,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
    ).fit(vectors)
    return model.summary.trainingCost, [
        center.tolist() for center in model.clusterCenters()
    ]


def _refine_centers(
    points: DataFrame, starts: dict[int, np.ndarray], settings: KMeansSettings
) -> dict[int, np.ndarray]:
    """Run :func:`_refine_all_starts` with one start per k and return the refined centers by k."""
    return {
        k: np.array(centers)
        for k, (_, centers) in zip(
            starts, _refine_all_starts(points, [*starts.items()], settings)
        )
    }


def _refine_all_starts(
    points: DataFrame,
    starts: Sequence[tuple[int, np.ndarray]],
    settings: KMeansSettings,
) -> list[tuple[float, list[list[float]]]]:
    """Refine centers with Lloyd's algorithm and reseed missing ones, since Spark ML may return fewer than k.

    Each ``(k, centers)`` start produces a ``(cost, centers)`` result. The models share one aggregation per iteration.
    A single iteration is enough if all of them already have k centers and have converged.
    """
    features = points.columns
    centers = [start for _, start in starts]
    costs = [math.inf] * len(starts)
    active = list(range(len(starts)))
    for _ in range(settings.max_iterations):
        models = {i: Centers(features, centers[i].tolist()) for i in active}
        cluster_stats = sorted(
            cluster_statistics(points, list(models.values())).collect()
        )
        for model_index, (i, model) in enumerate(models.items()):
            stats = [row for row in cluster_stats if row.model == model_index]
            means, costs[i] = np.array(
                [[row[name] for name in features] for row in stats]
            ), sum(row.cost for row in stats)
            if len(means) < starts[i][0] and (
                reseed_point := _find_reseed_point(points, model)
            ):
                centers[i] = np.vstack([means, reseed_point])
            elif (
                len(means) < model.k
                or np.linalg.norm(means - centers[i], axis=1).max() > settings.tolerance
            ):
                centers[i] = means
            else:
                active.remove(i)
        if not active:
            break
    return [(cost, refined.tolist()) for cost, refined in zip(costs, centers)]


def _find_reseed_point(points: DataFrame, model: Centers) -> list[float] | None:
    """Return the point farthest from its center, to seed a missing cluster.

    Only clusters with multiple distinct points are considered.
    """
    point = F.array(*model.features)
    farthest = (
        model.assign(points, "_cluster", "_gap")
        .groupBy("_cluster")
        .agg(
            F.max(F.struct("_gap", point.alias("point"))).alias("farthest"),
            (F.min(point) != F.max(point)).alias("can_split"),
        )
        .filter("can_split")
        .agg(F.max("farthest")["point"])
    )
    return farthest.first()[0]
