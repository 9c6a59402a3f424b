"""Link 64-bit fingerprints within a given Hamming distance using an exact, tiled similarity join.

Flipping a bit changes the popcount by one. Fingerprints are therefore partitioned into tiles by popcount, and tile
pairs whose popcounts differ by more than the radius are pruned. The remaining tile pairs are compared exhaustively
using XOR and a bit count.

A single popcount over all 64 bits prunes only about half of the pairs, so popcounts are computed per bit segment and
their differences are summed. The number of segments grows with the number of fingerprints, which keeps the number of
comparisons far below quadratic. The resulting connectivity does not depend on the number of segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlane.functions.columns import numeric_array_literal
from dishlane.llm.arrays import from_lists, lengths_to_offsets, run_starts
from dishlane.llm.components import find_component_roots
from dishlane.llm.documents import Columns, map_batches
from dishlane.operators.frames import repartition_for_fanout
from dishlane.operators.joins import lookup
from dishlane.runtime import materialize_packed

BITS = 64
TILE_ROWS = 1024

# Add segments while a typical cell still fills this fraction of a tile and stays within the neighbor limit.
_MIN_FILL_RATIO = 0.25
_MAX_NEIGHBORS = 8192
_MAX_SEGMENTS = 16
# Sized so that one batch of comparisons fits in the CPU cache.
_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class PopcountGrid:
    """Grid that maps each fingerprint to a cell ID whose digits are the popcounts of its ``n_segments`` segments."""

    n_segments: int
    radius: int

    @classmethod
    def for_table(cls, n_rows: int, radius: int, tile_rows: int) -> PopcountGrid:
        """Choose the finest grid within the fill and neighbor limits, assuming uniformly distributed fingerprints."""
        candidates = [
            cls(n_segments, radius) for n_segments in range(_MAX_SEGMENTS, 1, -1)
        ]
        within_neighbor_limit = (
            grid for grid in candidates if grid.n_neighbors <= _MAX_NEIGHBORS
        )
        eligible = (
            grid
            for grid in within_neighbor_limit
            if n_rows * grid.usual_share >= _MIN_FILL_RATIO * tile_rows
        )
        return next(eligible, cls(1, radius))

    @property
    def segments(self) -> list[range]:
        return [
            range(*bounds)
            for bounds in pairwise(
                BITS * n // self.n_segments for n in range(self.n_segments + 1)
            )
        ]

    @property
    def base(self) -> int:
        """Radix of the cell ID, large enough that adding an offset never carries into another valid cell."""
        return max(map(len, self.segments)) + self.radius + 1

    @property
    def usual_share(self) -> float:
        """Probability that two random fingerprints fall in the same cell."""
        return math.prod(
            math.comb(2 * len(bits), len(bits)) / 4 ** len(bits)
            for bits in self.segments
        )

    @property
    def n_neighbors(self) -> int:
        """Number of cells within the radius of a cell, including the cell itself."""
        return sum(
            2**n * math.comb(self.n_segments, n) * math.comb(self.radius, n)
            for n in range(self.radius + 1)
        )

    def of(self, fingerprint: Column) -> Column:
        segments = [
            F.shiftleft(F.shiftright(fingerprint, bits.start), BITS - len(bits))
            for bits in self.segments
        ]
        return sum(
            F.bit_count(segment).cast("bigint") * self.base**digit
            for digit, segment in enumerate(segments)
        )

    def steps_up(self) -> list[int]:
        """Return the ID offsets from a cell to itself and to each higher cell within L1 distance ``radius``."""
        budget_by_offset = {0: self.radius}
        for digit in range(self.n_segments):
            budget_by_offset = {
                offset + delta * self.base**digit: budget - abs(delta)
                for offset, budget in budget_by_offset.items()
                for delta in range(-budget, budget + 1)
            }
        return sorted(offset for offset in budget_by_offset if offset >= 0)


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``(left, right)`` edges with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must have a unique, non-null ``fingerprint`` column and be cheap to scan. A cluster of similar
    fingerprints yields only enough edges to keep it connected, rather than every pair.
    """
    if not 0 <= radius <= BITS:
        raise ValueError(f"The radius must lie between 0 and {BITS}, not {radius}")
    grid = PopcountGrid.for_table(fingerprints.count(), radius, tile_rows)
    tiles = _tiles(
        fingerprints.select("fingerprint", grid.of(F.col("fingerprint")).alias("cell")),
        tile_rows,
    )

    offsets = tiles.select(
        "tile",
        "cell",
        F.explode(numeric_array_literal(grid.steps_up(), "bigint")).alias("step"),
    )
    tile_pairs = (
        offsets.withColumn("cell", F.col("cell") + F.col("step"))
        .join(tiles.select("cell", F.col("tile").alias("host")), "cell")
        .filter("step > 0 OR tile >= host")
    )
    candidates = repartition_for_fanout(tile_pairs.select("tile", "host"), "tile").join(
        tiles.drop("cell"), "tile"
    )
    by_host = repartition_for_fanout(candidates, "host").sortWithinPartitions(
        "host", F.col("tile") != F.col("host")
    )
    return map_batches(
        by_host, partial(_compare_tiles, radius), "left bigint, right bigint"
    )


def _tiles(df: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per ``tile`` with its ``cell`` and ``fingerprints``, splitting oversized cells by hash."""
    tile_counts = df.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_rows).alias("n_tiles")
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.coalesce("n_tiles", F.lit(1)))
    grouped = lookup(df, tile_counts.filter("n_tiles > 1"), "cell").groupBy(
        "cell", salt.alias("part")
    )
    tiles = grouped.agg(F.collect_list("fingerprint").alias("fingerprints"))
    return materialize_packed(
        tiles.select(
            F.monotonically_increasing_id().alias("tile"), "cell", "fingerprints"
        )
    )


def _compare_tiles(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Compare each host tile with its candidate tiles.

    The host must be the first tile in its group. Only the host is retained across batches.
    """
    for batch in batches:
        fingerprints, sizes = from_lists(batch["fingerprints"])
        tile_ids = batch["tile"].to_numpy()
        host_ids = batch["host"].to_numpy()
        offsets = lengths_to_offsets(sizes)
        edges = [np.empty((2, 0), np.uint64)]
        for start, end in pairwise([*run_starts(host_ids), len(batch)]):
            candidates = fingerprints[offsets[start] : offsets[end]].view(np.uint64)
            if tile_ids[start] == host_ids[start]:
                host = candidates[: sizes[start]].copy()
            edges += _find_connecting_edges(host, candidates, radius)
        left, right = np.unique(np.hstack(edges).view(np.int64), axis=1)
        yield {"left": left, "right": right}


def _find_connecting_edges(
    host: np.ndarray, candidates: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield at most one edge per candidate, to a match in the host tile, and at most one per host fingerprint.

    Host fingerprints that match the same candidate are merged into one connected component.
    """
    roots = np.arange(len(host))
    chunk_size = max(1, _PAIRS_PER_BATCH // len(host))
    for start in range(0, len(candidates), chunk_size):
        chunk = candidates[start : start + chunk_size]
        chunk_idx, host_idx = np.divmod(
            np.flatnonzero(np.bitwise_count(chunk[:, None] ^ host) <= radius), len(host)
        )
        if len(chunk_idx):
            first_matches = run_starts(chunk_idx)
            anchors = np.repeat(
                host_idx[first_matches], np.diff(first_matches, append=len(chunk_idx))
            )
            roots = find_component_roots(roots[anchors], roots[host_idx], len(host))[
                roots
            ]
            yield _drop_self_loops(
                chunk[chunk_idx[first_matches]], host[host_idx[first_matches]]
            )
    yield _drop_self_loops(host, host[roots])


def _drop_self_loops(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack([left, right])[:, left != right]
