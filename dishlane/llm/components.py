"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.llm.arrays import splitmix64
from dishlane.llm.documents import Columns, map_batches
from dishlane.operators.joins import broadcast_if_small
from dishlane.runtime import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the ``(left, right)`` edge list with its ``component``, the ID of a representative node.

    In each round, every task finds the local components of its partition. Each node then takes its top-ranked
    candidate root across all tasks, and the edges between different roots form the next graph. Roots are ranked by a
    new hash in each round, so the number of rounds is logarithmic even for path graphs.
    """
    root_mappings: list[DataFrame] = []
    edges = materialize(edges.select("left", "right"))
    while True:
        n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        emit_candidates = partial(_emit_candidate_roots, seed=len(root_mappings))
        candidates = map_batches(
            edges.repartition(n_tasks),
            emit_candidates,
            "node bigint, component bigint, priority bigint",
        )
        if n_tasks == 1:
            components = materialize(candidates.drop("priority"))
            break
        root_mappings.append(
            materialize(
                candidates.groupBy("node").agg(
                    F.min_by("component", "priority").alias("component")
                )
            )
        )
        for endpoint in ("left", "right"):
            edges = map_to_components(edges, root_mappings[-1], endpoint)
        sorted_endpoints = [
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        ]
        edges = materialize(
            edges.filter(F.col("left") != F.col("right"))
            .select(sorted_endpoints)
            .distinct()
        )
    for mapping in reversed(root_mappings):
        components = materialize(
            map_to_components(mapping, components, "component").select(
                "node", "component"
            )
        )
    return components


def map_to_components(df: DataFrame, components: DataFrame, column: str) -> DataFrame:
    """Replace each node ID in ``column`` with its component ID. Unmatched nodes keep their own ID."""
    lookup = components.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    joined = df.join(broadcast_if_small(lookup), column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")


def find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's connected component. Nodes are indexed from 0."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _emit_candidate_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[Columns]:
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *[[column.to_numpy() for column in batch.columns] for batch in batches],
        ]
    )
    priorities = splitmix64(splitmix64(endpoints.ravel()) + seed).view(np.int64)
    priorities, unique_indices, local_ids = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    nodes = endpoints.ravel()[unique_indices]
    roots = find_component_roots(
        *local_ids.reshape(endpoints.shape), len(unique_indices)
    )
    yield {"node": nodes, "component": nodes[roots], "priority": priorities[roots]}
