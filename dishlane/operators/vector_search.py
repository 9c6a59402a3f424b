"""Approximate nearest neighbor search between two large tables of vectors.

Pivots are sampled from the candidates by hash, and each candidate is assigned to its nearest pivot's cell. Dense
regions get more pivots, so cells stay small regardless of the distribution. A query probes only its
own cell and the few with the closest boundaries. When there are too many pivots to compare against, they are
indexed hierarchically under fewer pivots, so the cost per row grows only logarithmically with table size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from dishlane.operators.frames import repartition_for_fanout, union_all
from dishlane.operators.joins import broadcast_if_small
from dishlane.operators.ranking import first_per_group
from dishlane.runtime import run_concurrently, materialize

_HASH_RANGE = 1 << 52
_TILE_KEY = ["cell", "seeker_tile", "target_tile"]


@dataclass(frozen=True)
class SearchSettings:
    """Search tuning parameters. More ``probes`` and larger cells improve recall at a higher cost."""

    cell_size: int = 256
    probes: int = 8
    max_fanout: int = 1_024
    tile_rows: int = 2_048


def nearest_vectors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest candidates as ``id``, ``match`` and the exact ``distance``.

    Both tables must have a unique string ``id`` and a ``vector`` of non-null doubles.
    """

    def assign_root_cell(df: DataFrame) -> DataFrame:
        # Materialize so the root cell is an ordinary join key; with a literal, Spark would plan a cross join.
        return materialize(
            df.select(
                "id", "vector", F.lit("").alias("cell"), F.lit(0.0).alias("detour")
            )
        )

    def assign_child_cells(df: DataFrame, pivots: DataFrame, probes: int) -> DataFrame:
        pivot_matches = _compare_in_cells(
            df, pivots, probes, settings.tile_rows, carried=["id", "vector"]
        )
        nearest = first_per_group(
            pivot_matches, ["id"], ["detour", "distance", "match"], probes
        )
        return materialize(
            nearest.select("id", "vector", F.col("match").alias("cell"), "detour")
        )

    # Keep only the first k candidates with identical vectors, since the rest can never be selected.
    queries = assign_root_cell(queries)
    candidates = assign_root_cell(first_per_group(candidates, ["vector"], ["id"], k))
    vector_hash = F.pmod(F.xxhash64("vector"), F.lit(_HASH_RANGE))
    n_candidates, min_hash = candidates.agg(F.count("*"), F.min(vector_hash)).first()
    for fraction in _pivot_fractions(max(n_candidates, 1), settings):
        # Each pivot is also sampled at every finer level, so no cell is left without pivots.
        sampled = candidates.filter(
            vector_hash <= max(fraction * _HASH_RANGE, min_hash or 0)
        )
        pivots = materialize(first_per_group(sampled, ["vector"], ["id"]))
        queries, candidates = run_concurrently(
            queries.sparkSession,
            partial(assign_child_cells, queries, pivots, settings.probes),
            partial(assign_child_cells, candidates, pivots, 1),
        )
    matches = _compare_in_cells(
        queries, candidates, k, settings.tile_rows, carried=["id"]
    )
    return first_per_group(matches.drop("detour"), ["id"], ["distance", "match"], k)


def _pivot_fractions(n_candidates: int, settings: SearchSettings) -> list[float]:
    """Return the fraction of candidates to sample as pivots at each level, coarsest first."""
    n_cells = n_candidates / settings.cell_size
    n_levels = max(1, math.ceil(math.log(n_cells, settings.max_fanout)))
    return [
        n_cells ** (level / n_levels) / n_candidates for level in range(1, n_levels + 1)
    ]


def _compare_in_cells(
    queries: DataFrame, targets: DataFrame, k: int, tile_rows: int, carried: list[str]
) -> DataFrame:
    """Split each cell into tiles of about ``tile_rows`` queries and targets, and run an exact search per tile."""
    sides = {"seeker": queries, "target": targets}
    tile_counts = (
        union_all(
            df.select("cell", F.lit(side).alias("side")) for side, df in sides.items()
        )
        .groupBy("cell")
        .agg(
            *[
                F.ceil(F.count_if(F.col("side") == side) / tile_rows).alias(
                    f"{side}_tiles"
                )
                for side in sides
            ]
        )
        .filter("seeker_tiles > 0 AND target_tiles > 0")
    )
    tile_lookup = broadcast_if_small(materialize(tile_counts))

    def group_by_tile(side: str, other: str) -> GroupedData:
        tiled = (
            sides[side]
            .join(tile_lookup, "cell")
            .withColumn(
                f"{side}_tile", F.pmod(F.xxhash64("id"), F.col(f"{side}_tiles"))
            )
            .withColumn(
                f"{other}_tile",
                F.explode(
                    F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_tiles") - 1)
                ),
            )
        )
        # Re-alias the columns to disambiguate the two sides when both come from the same table.
        columns = [
            F.col(name).alias(name) for name in (*_TILE_KEY, "id", "vector", "detour")
        ]
        return repartition_for_fanout(tiled.select(columns), *_TILE_KEY).groupBy(
            _TILE_KEY
        )

    distance_cols = [F.lit(0.0).alias(name) for name in ("distance", "detour")]
    schema = queries.select(
        *carried, F.col("id").alias("match"), *distance_cols
    ).schema.toNullable()
    return (
        group_by_tile("seeker", "target")
        .cogroup(group_by_tile("target", "seeker"))
        .applyInArrow(_build_tile_search(k, carried), schema)
    )


def _build_tile_search(
    k: int, carried: list[str]
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the Arrow function that finds the ``k`` nearest targets for each query in a tile.

    Each match adds its excess distance over the nearest match to the query's ``detour``. For a pivot, half of
    that excess is a lower bound on the distance to its cell.
    """

    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )

    def search_tile(queries: pa.Table, targets: pa.Table) -> pa.Table:
        query_indices = match_indices = np.empty(0, dtype=int)
        distances = excess = np.empty(0)
        if len(queries) and len(targets):
            query_vecs = to_matrix(queries)
            target_vecs = to_matrix(targets)
            n_matches = min(k, len(target_vecs))
            # einsum runs single-threaded on the task's core, whereas a matrix product would spawn threads.
            scores = (
                np.einsum("ij,jk->ik", query_vecs, np.ascontiguousarray(target_vecs.T))
                - (target_vecs**2).sum(axis=1) / 2
            )
            match_indices = np.argpartition(scores, -n_matches, axis=1)[:, -n_matches:]
            distances = np.linalg.norm(
                query_vecs[:, None] - target_vecs[match_indices], axis=2
            )
            excess = distances - distances.min(axis=1, keepdims=True)
            query_indices = np.arange(len(query_vecs)).repeat(n_matches)
        result = {name: queries[name].take(query_indices) for name in carried}
        result["match"] = targets["id"].take(match_indices.ravel())
        result["distance"] = distances.ravel()
        result["detour"] = queries["detour"].to_numpy()[query_indices] + excess.ravel()
        return pa.table(result)

    return search_tile
