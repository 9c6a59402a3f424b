"""Weighted MinHash signatures by dart throwing (Christiani, "DartMinHash: Fast Sketching for Weighted Sets").

For each element, hashing generates points ("darts") from a Poisson process on a plane with weight and rank axes.
A dart hits a weighted set if it lies below its element's weight. Each dart maps to one signature coordinate, which
keeps the lowest-ranked hit. The probability that two sets match in a coordinate equals their weighted Jaccard
similarity. Computing ``k`` coordinates takes about ``k log k`` darts rather than ``k`` hashes per element.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np

from dishlane.llm.arrays import GOLDEN_GAMMA, splitmix64, row_indices, concat_ranges

NO_DART = np.iinfo(np.uint64).max

# The Poisson(1) CDF scaled to the 64-bit hash range. A unit cell has one dart for each bound below its hash.
_POISSON_CDF_BOUNDS = [
    int(p * 2**64)
    for p in accumulate(math.exp(-1) / math.factorial(n) for n in range(14))
]


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray, k: int
) -> np.ndarray:
    """Compute a signature of length ``k`` for each weighted set.

    Set ``i`` consists of ``sizes[i]`` distinct hashed ``elements`` with positive ``weights``. Increasingly large rank
    ranges are searched until every coordinate has a hit. An empty set has ``NO_DART`` in every coordinate.
    """
    n_strips = np.ceil(weights).astype(np.int64)
    element_indices = row_indices(n_strips)
    strip_offsets = concat_ranges(0, n_strips)
    strip_hashes = splitmix64(
        elements[element_indices] + strip_offsets.astype(np.uint64) * GOLDEN_GAMMA
    )
    coverage = np.minimum(weights[element_indices] - strip_offsets, 1)
    set_indices = row_indices(sizes)[element_indices]

    signatures = np.full((len(sizes), k), NO_DART)
    first_rank = 0
    while len(strip_hashes):
        ranks = np.arange(first_rank, first_rank + first_rank // 2 + 1, dtype=np.uint64)
        _throw_darts(signatures, strip_hashes, coverage, set_indices, ranks)
        is_active = (signatures == NO_DART).any(axis=1)[set_indices]
        strip_hashes = strip_hashes[is_active]
        coverage = coverage[is_active]
        set_indices = set_indices[is_active]
        first_rank += len(ranks)
    return signatures


def _throw_darts(
    signatures: np.ndarray,
    strip_hashes: np.ndarray,
    coverage: np.ndarray,
    set_indices: np.ndarray,
    ranks: np.ndarray,
) -> None:
    """Generate darts for the given integer ranks and update ``signatures`` in place with the lowest-ranked hits.

    Strips have unit width, and ``coverage`` is the fraction of each strip that its set covers. Of a dart's 64 bits,
    16 select the signature coordinate, 16 its position within the strip and 32 the fractional part of its rank.
    """
    k = signatures.shape[1]
    cell_hashes = splitmix64(strip_hashes + ranks[:, None] * GOLDEN_GAMMA)
    rank_indices, strip_indices = np.nonzero(cell_hashes > _POISSON_CDF_BOUNDS[0])
    cell_hashes = cell_hashes[rank_indices, strip_indices]
    for dart_index, bound in enumerate(_POISSON_CDF_BOUNDS[1:]):
        darts = splitmix64(cell_hashes + dart_index)
        bit_fields = darts.astype("<u8", copy=False).view("<u2").reshape(-1, 4)
        dart_ranks = ranks[rank_indices] << 32 | darts & 0xFFFFFFFF
        dart_ranks[bit_fields[:, 2] >= coverage[strip_indices] * 2**16] = NO_DART
        np.minimum.at(
            signatures.reshape(-1),
            set_indices[strip_indices] * k
            + (bit_fields[:, 3].astype(np.int64) * k >> 16),
            dart_ranks,
        )
        remaining = np.flatnonzero(cell_hashes > bound)
        if not len(remaining):
            break
        cell_hashes = cell_hashes[remaining]
        rank_indices = rank_indices[remaining]
        strip_indices = strip_indices[remaining]
