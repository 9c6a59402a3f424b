"""Exact top-k inner product search using one KD-tree per vector shard.

Vectors are partitioned into shards and queries into blocks, both of bounded size, and every block is searched against
every shard. A single shard is searched first. Each query's k-th score from that shard is then used as a lower bound
to prune the search in the remaining shards.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlane.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)
from dishlane.operators.frames import repartition_for_fanout
from dishlane.operators.ranking import top_per_group
from dishlane.runtime import materialize, distribute_package

SHARD_ROWS = 16_384
BLOCK_ROWS = 16_384
LEAF_ROWS = 128

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_HITS = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantize(vector: Column, scale: float) -> Column:
    """Apply ``floor(scale * x)`` to each component. Return null if any component is null or non-finite."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; see :func:`quantize`. Scores are exact and clamped to
    the int64 range. Ties are broken by the smaller ``vec_id``. With ``skip_own_id``, vectors that have the same ID
    as the query are excluded from its results.

    Rows with a null ID, vector or component are dropped. Shorter vectors are zero-padded. Duplicate vector rows are
    matched separately; queries with the same ID share one result list. A query returns fewer than ``k`` rows only
    if there are fewer than ``k`` vectors. Other columns are ignored.
    """
    distribute_package(vectors.sparkSession)
    queries, vectors = materialize(_prepare_vectors(queries)), materialize(
        _prepare_vectors(vectors)
    )
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    queries = queries.withColumn("block", F.pmod("draw", F.lit(n_blocks))).drop("draw")
    vectors = vectors.withColumn("shard", F.pmod("draw", F.lit(n_shards))).drop("draw")

    def search(bounded_queries: DataFrame, shards: range) -> DataFrame:
        def explode_range(indices: range) -> Column:
            return F.explode(
                F.sequence(F.lit(indices[0]).cast("bigint"), F.lit(indices[-1]))
            )

        query_side = bounded_queries.withColumn("shard", explode_range(shards))
        vector_side = vectors.filter(F.col("shard").between(shards[0], shards[-1]))
        vector_side = vector_side.withColumn("block", explode_range(range(n_blocks)))
        query_side, vector_side = (
            repartition_for_fanout(df, "block", "shard").groupBy("block", "shard")
            for df in (query_side, vector_side)
        )

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(block, shard, k, skip_own_id)

        return query_side.cogroup(vector_side).applyInArrow(search_shard, _HITS)

    hits = search(queries.withColumn("floor", F.lit(_LOWEST)), range(1))
    if n_shards > 1:
        hits = materialize(hits)
        kth_scores = (
            hits.filter(F.col("rank") == k)
            .groupBy("query_id")
            .max("score")
            .toDF("vec_id", "floor")
        )
        bounded = queries.join(kth_scores, "vec_id", "left").withColumn(
            "floor", F.coalesce("floor", F.lit(_LOWEST))
        )
        hits = hits.unionByName(search(bounded, range(1, n_shards)))
    return top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and add a per-row hash, ``draw``, that spreads even duplicate rows across partitions."""
    row_hash = F.xxhash64(F.monotonically_increasing_id()).alias("draw")
    typed = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>"), row_hash
    )
    return typed.filter(F.isnotnull("vec_id") & ~F.exists("vector", F.isnull))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    top_k = TopKResults.above(block["floor"].to_numpy(), k)
    if len(block) and len(shard):
        queries, vectors = _to_padded_matrices(block["vector"], shard["vector"])
        root = KDNode.build(vectors, shard["vec_id"].to_numpy())
        search_tree(root, queries, top_k, query_ids if skip_own_id else None)
    query_idx, rank_idx = np.nonzero(top_k.found)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "rank": (rank_idx + 1).astype(np.int32),
            "vec_id": top_k.ids[top_k.found],
            "score": top_k.scores[top_k.found],
        }
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
    ragged = [from_lists(column.combine_chunks()) for column in columns]
    width = max(lengths.max(initial=1) for _, lengths in ragged)
    for values, lengths in ragged:
        matrix = np.zeros((len(lengths), width), np.int64)
        matrix[row_indices(lengths), concat_ranges(0, lengths)] = values
        yield matrix


@dataclass(frozen=True)
class KDNode:
    """A KD-tree node with a minimum bounding box and either two children or, for a leaf, the vectors."""

    low: np.ndarray
    high: np.ndarray
    children: tuple[KDNode, ...] = ()
    vectors: np.ndarray | None = None
    ids: np.ndarray | None = None

    @classmethod
    def build(
        cls, vectors: np.ndarray, ids: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> KDNode:
        """Build a tree by median splits on the widest dimension. Splits are balanced even for identical vectors."""
        low = vectors.min(axis=0)
        high = vectors.max(axis=0)
        if len(ids) <= leaf_rows:
            return cls(low, high, vectors=vectors, ids=ids)
        median_idx = len(ids) // 2
        split_dim = np.argmax(high.astype(float) - low)
        halves = np.split(
            np.argpartition(vectors[:, split_dim], median_idx), [median_idx]
        )
        return cls(
            low,
            high,
            tuple(cls.build(vectors[half], ids[half], leaf_rows) for half in halves),
        )


@dataclass(frozen=True)
class TopKResults:
    """Running top-k hits per query, best first. Entries not yet ``found`` hold the query's lower bound."""

    scores: np.ndarray
    ids: np.ndarray
    found: np.ndarray

    @classmethod
    def above(cls, lower_bounds: np.ndarray, k: int) -> TopKResults:
        scores = np.repeat(lower_bounds[:, None], k, axis=1)
        return cls(scores, np.full_like(scores, _HIGHEST), np.zeros(scores.shape, bool))

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate hits, given as three parallel arrays, into the top k."""
        k = self.scores.shape[1]
        rows, n_candidates = np.unique(query_idx, return_counts=True)
        merged = [
            np.concatenate([incoming, current[rows].ravel()])
            for incoming, current in (
                (scores, self.scores),
                (ids, self.ids),
                (np.ones(len(ids), bool), self.found),
            )
        ]
        order = np.lexsort(
            (merged[1], ~merged[0], np.concatenate([query_idx, rows.repeat(k)]))
        )
        top_idx = order[lengths_to_offsets(n_candidates + k)[:-1, None] + np.arange(k)]
        self.scores[rows], self.ids[rows], self.found[rows] = (
            values[top_idx] for values in merged
        )


def search_tree(
    root: KDNode,
    queries: np.ndarray,
    top_k: TopKResults,
    exclude_ids: np.ndarray | None = None,
) -> int:
    """Run a best-first search for all queries at once, updating ``top_k``, and return the number of scores computed.

    A node's upper bound for a query is the highest score of any corner of its bounding box. A subtree is pruned for
    a query as soon as that bound is below the query's k-th score.
    """
    magnitude = (
        np.abs(queries.astype(float)).sum(axis=1).max()
        * np.abs(np.array([root.low, root.high], float)).max()
    )
    # float64 is fast and exact for small integers; otherwise fall back to Python's arbitrary-precision integers.
    queries = queries.astype(float if magnitude < 2**52 else object)
    by_sign = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])

    n_scores = n_nodes = 0
    frontier = [
        (0.0, n_nodes, root, np.arange(len(queries)), np.full(len(queries), _HIGHEST))
    ]
    while frontier:
        _, _, node, active, upper_bounds = heapq.heappop(frontier)
        active = active[upper_bounds >= top_k.scores[active, -1]]
        if not len(active):
            continue
        if node.children:
            corners = np.array(
                [np.concatenate([child.low, child.high]) for child in node.children]
            )
            for child, child_bounds in zip(
                node.children, _inner_products(by_sign[active], corners).T
            ):
                n_nodes += 1
                heapq.heappush(
                    frontier,
                    (-child_bounds.mean(), n_nodes, child, active, child_bounds),
                )
            continue
        scores = _inner_products(queries[active], node.vectors)
        n_scores += scores.size
        rows, columns = np.nonzero(scores >= top_k.scores[active, -1:])
        query_idx = active[rows]
        ids = node.ids[columns]
        scores = scores[rows, columns]
        is_candidate = (scores > top_k.scores[query_idx, -1]) | (
            ids <= top_k.ids[query_idx, -1]
        )
        if exclude_ids is not None:
            is_candidate &= ids != exclude_ids[query_idx]
        top_k.offer(query_idx[is_candidate], ids[is_candidate], scores[is_candidate])
    return n_scores


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    products = queries @ vectors.T.astype(queries.dtype)
    return (
        products.clip(_LOWEST, _HIGHEST) if products.dtype == object else products
    ).astype(np.int64)
