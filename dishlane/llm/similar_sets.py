"""For each set in a group, count the other sets whose Jaccard similarity with it meets a threshold.

Sets A and B meet threshold t if and only if their symmetric difference has at most (1 - t) / (1 + t) * (|A| + |B|)
elements. This distance is unchanged if both are replaced by their symmetric differences with a third set. Each large
group therefore gets a center (the elements in a majority of its sets), and only the small differences are shuffled.

Sets within distance (1 - t) / (1 + t) * |A| of the center form the group's core. By the triangle inequality, any two
core sets are similar, so they are counted without a comparison. Non-core ("rim") sets are compared with the whole
group in tiles of bounded size, and each tile returns counts rather than pairs. The counts are exact for any center.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.llm.arrays import from_binary, lengths_to_offsets, row_indices
from dishlane.llm.documents import Columns, map_batches
from dishlane.operators.frames import repartition_for_fanout
from dishlane.operators.joins import lookup
from dishlane.runtime import materialize_packed

# Target number of sets per block (one side of a tile); fewer if their differences exceed _USUAL_DIFFERENCE elements.
BLOCK_SETS = 1024
_USUAL_DIFFERENCE = 256

# Groups with more sets than this get a center, computed from a sample of about this many sets.
_VOTERS = 16
_MATRIX_CELLS = 1 << 22
_ROUNDING = 1e-9


def count_similar(
    nodes: DataFrame, sets: DataFrame, threshold: float, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return each ``node`` with ``n_similar``, the sum of ``copies`` over the other similar nodes in its ``group``.

    ``nodes`` has one row per node and should be cheap to read. ``sets`` provides each node's ``elements``, a non-empty
    set of distinct 64-bit integers encoded as bytes.
    """
    with_centers = lookup(
        lookup(sets, nodes, "node", "inner"),
        _compute_group_centers(nodes, sets),
        "group",
    )
    schema = "node bigint, group bigint, copies bigint, size bigint, difference binary"
    distance = F.octet_length("difference") / 8
    members = materialize_packed(
        map_batches(with_centers, partial(map, _diff_from_centers), schema)
    ).withColumns(
        {
            "in_core": distance
            <= ((1 - threshold) / (1 + threshold) - _ROUNDING) * F.col("size"),
            "load": F.greatest(distance / _USUAL_DIFFERENCE, F.lit(1)) / block_sets,
        }
    )
    group_stats = members.groupBy("group").agg(
        F.expr("ceil(sum(if(in_core, 0, load))) AS n_rim"),
        F.expr("ceil(sum(if(in_core, load, 0))) AS n_core"),
        F.expr("sum(if(in_core, copies, 0)) AS core_copies"),
    )
    members = lookup(members, group_stats, "group", "inner")
    tile_counts = map_batches(
        _tiles(members),
        partial(map, partial(_count_in_tiles, threshold)),
        "node bigint, n bigint",
    )
    core_counts = members.selectExpr(
        "node", "if(in_core, core_copies - copies, 0) AS n"
    )
    return (
        core_counts.unionByName(tile_counts)
        .groupBy("node")
        .agg(F.sum("n").alias("n_similar"))
    )


def count_overlaps(
    elements: np.ndarray, sizes: np.ndarray, n_left: int, n_right: int
) -> np.ndarray:
    """Count the elements that each of the first ``n_left`` sets shares with each other set in the last ``n_right``."""
    codes = pa.array(elements).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    set_idx = row_indices(sizes)[shared_mask]
    column_idx = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    n_columns = np.count_nonzero(is_shared)
    overlaps = np.zeros((n_left, n_right))
    width = max(1, min(n_columns, _MATRIX_CELLS // len(sizes)))
    for start in range(0, n_columns, width):
        in_slice = (column_idx >= start) & (column_idx < start + width)
        matrix = np.zeros((len(sizes), width), np.float32)
        matrix[set_idx[in_slice], column_idx[in_slice] - start] = 1
        overlaps += matrix[:n_left] @ matrix[-n_right:].T
    return overlaps


def _compute_group_centers(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute the ``center`` of each large ``group`` from a sample of its sets."""
    large_groups = nodes.groupBy("group").count().filter(F.col("count") > _VOTERS)
    sampled_nodes = lookup(nodes, large_groups, "group", "inner").filter(
        F.pmod(F.xxhash64("node"), "count") < _VOTERS
    )
    sampled_sets = lookup(
        sets, sampled_nodes.select("node", "group"), "node", "inner"
    ).groupBy("group")
    sampled_sets = sampled_sets.agg(F.collect_list("elements").alias("votes"))
    return map_batches(
        sampled_sets, _compute_majority_sets, "group bigint, center binary"
    )


def _compute_majority_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        centers = []
        for sampled_sets in batch["votes"]:
            elements, counts = np.unique(
                from_binary(sampled_sets.values, np.uint64)[0], return_counts=True
            )
            centers.append(elements[2 * counts > len(sampled_sets)].tobytes())
        yield {"group": batch["group"], "center": pa.array(centers, pa.binary())}


def _diff_from_centers(batch: pa.RecordBatch) -> Columns:
    """Return each set's symmetric difference with its center, or the set itself if it has no center."""

    def symmetric_diff(elements: bytes, center: bytes | None) -> bytes:
        if not center:
            return elements
        return np.setxor1d(
            np.frombuffer(elements, np.int64),
            np.frombuffer(center, np.int64),
            assume_unique=True,
        ).tobytes()

    pairs = zip(batch["elements"], batch["center"])
    return {
        **{name: batch[name] for name in ("node", "group", "copies")},
        "size": pc.binary_length(batch["elements"]).to_numpy() // 8,
        "difference": pa.array(
            [
                symmetric_diff(elements.as_py(), center.as_py())
                for elements, center in pairs
            ],
            pa.binary(),
        ),
    }


def _tiles(members: DataFrame) -> DataFrame:
    """Pair each non-core block with every block in its group, itself included, and collect ``sets`` in block order."""
    node_hash = F.xxhash64("node")
    n_non_core = F.col("n_rim")
    in_core = F.col("in_core")
    block = F.when(in_core, n_non_core + F.pmod(node_hash, "n_core")).otherwise(
        F.pmod(node_hash, n_non_core)
    )
    n_paired_blocks = F.when(in_core, n_non_core).otherwise(
        n_non_core + F.col("n_core")
    )
    exploded = (
        members.filter(n_non_core > 0)
        .withColumns(
            {
                "block": block,
                "partner": F.explode(
                    F.sequence(F.lit(0).cast("bigint"), n_paired_blocks - 1)
                ),
            }
        )
        .selectExpr(
            "group",
            "least(block, partner) AS first",
            "greatest(block, partner) AS second",
            "struct(block, node, copies, size, difference) AS member",
        )
    )
    tile_keys = ["group", "first", "second"]
    return (
        repartition_for_fanout(exploded, *tile_keys)
        .groupBy(*tile_keys)
        .agg(F.sort_array(F.collect_list("member")).alias("sets"))
    )


def _count_in_tiles(threshold: float, tiles: pa.RecordBatch) -> Columns:
    *fields, differences = tiles["sets"].flatten().flatten()
    blocks, nodes, copies, sizes = (field.to_numpy() for field in fields)
    elements, lengths = from_binary(differences, np.uint64)
    offsets = lengths_to_offsets(lengths)
    n_similar = np.zeros(len(nodes), np.int64)
    spans = pairwise(lengths_to_offsets(pc.list_value_length(tiles["sets"])))
    for (start, end), left_block, right_block in zip(
        spans, tiles["first"].to_numpy(), tiles["second"].to_numpy()
    ):
        left, right = (
            start + np.flatnonzero(blocks[start:end] == block)
            for block in (left_block, right_block)
        )
        if not (len(left) and len(right)):
            continue
        overlaps = count_overlaps(
            elements[offsets[start] : offsets[end]],
            lengths[start:end],
            len(left),
            len(right),
        )
        distance = lengths[left, None] + lengths[right] - 2 * overlaps
        total_size = sizes[left, None] + sizes[right]
        is_similar = (
            (total_size - distance) / (total_size + distance) >= threshold
        ) & (left[:, None] != right)
        n_similar[left], n_similar[right] = (
            is_similar @ copies[right],
            copies[left] @ is_similar,
        )
    return {"node": nodes[n_similar > 0], "n": n_similar[n_similar > 0]}
