"""A smoothed character 5-gram model. N-grams do not cross word boundaries.

Each character sequence is keyed by a 64-bit hash of its code points, built incrementally by :func:`extended`.
Its n-gram count is stored under that key, and its context count under the key's bitwise complement.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa

from dishlane.llm.arrays import (
    GOLDEN_GAMMA,
    factorize,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    sum_by_key,
)
from dishlane.llm.documents import Columns
from dishlane.llm.words import code_points

ORDER = 5
WORD_END = ord(" ")

# To bound memory use, a task flushes its counts once it has buffered this many distinct n-grams.
_GRAMS_PER_BATCH = 1 << 18
# Pseudocount given to the lower-order estimate when smoothing a higher-order one.
_SMOOTHING = 4.0
_ALPHABET_SIZE = 100
# Costs are rounded to multiples of this step so that sums are exact and order-independent.
_COST_STEP = 2.0**-24
_CACHE_BITS = 20


def extended(keys: np.ndarray, points: np.ndarray | int) -> np.ndarray:
    """Return the hash key of each sequence after appending one code point."""
    return splitmix64(keys + points)


# A character's contexts are its 0 to 4 preceding characters. Words are left-padded with four zero code points.
WORD_START = np.concatenate(
    list(accumulate([0] * (ORDER - 1), extended, initial=np.zeros(1, np.uint64)))
)


def following(contexts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Advance each row of contexts by one character, resetting at the end of a word."""
    next_contexts = np.column_stack(
        [contexts[:, 0], extended(contexts[:, :-1], points[:, None])]
    )
    return np.where(points[:, None] == WORD_END, WORD_START, next_contexts)


def compute_gram_keys(contexts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return each character's n-gram keys, shortest first, followed by the corresponding context keys."""
    return np.hstack([extended(contexts, points[:, None]), ~contexts])


@dataclass(frozen=True)
class GramCounts:
    """A linear-probing hash table of counts. Keys are in ascending order, and empty slots hold the maximum uint64."""

    keys: np.ndarray
    counts: np.ndarray
    home_bits: int

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> GramCounts:
        keys, bits, ranks = (
            keys.view(np.uint64),
            len(keys).bit_length() + 1,
            np.arange(len(keys)),
        )
        order = np.argsort(keys)
        slots = np.maximum.accumulate(_home_slots(keys[order], bits) - ranks) + ranks
        size = slots.max(initial=1 << bits) + 2
        table = cls(
            np.full(size, np.iinfo(np.uint64).max), np.zeros(size, np.float32), bits
        )
        table.keys[slots], table.counts[slots] = keys[order], counts[order]
        return table

    def costs(self, contexts: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each character, given its row of contexts."""
        gram_keys, (cached_keys, cached_costs) = (
            extended(contexts[:, -1], points),
            self._memo,
        )
        slots = _home_slots(gram_keys, _CACHE_BITS)
        costs = cached_costs.take(slots)
        misses = np.flatnonzero(cached_keys.take(slots) != gram_keys)
        if len(misses):
            costs[misses] = self._smoothed_costs(
                contexts.take(misses, axis=0), points[misses]
            )
            cached_keys[slots[misses]], cached_costs[slots[misses]] = (
                gram_keys[misses],
                costs[misses],
            )
        return costs

    @cached_property
    def _memo(self) -> tuple[np.ndarray, np.ndarray]:
        """A fixed-size, direct-mapped cache holding the last requested n-gram key and its cost in each slot."""
        return np.zeros(1 << _CACHE_BITS, np.uint64), np.zeros(1 << _CACHE_BITS)

    def _smoothed_costs(self, contexts: np.ndarray, points: np.ndarray) -> np.ndarray:
        counts = self._counts_of(compute_gram_keys(contexts, points).ravel()).reshape(
            -1, 2, ORDER
        )
        probabilities = np.full(len(points), 1 / _ALPHABET_SIZE)
        for gram_counts, context_counts in counts.T:
            probabilities = (gram_counts + _SMOOTHING * probabilities) / (
                context_counts + _SMOOTHING
            )
        return np.rint(-np.log(probabilities) / _COST_STEP) * _COST_STEP

    def _counts_of(self, keys: np.ndarray) -> np.ndarray:
        slots = _home_slots(keys, self.home_bits)
        pending = np.flatnonzero(self.keys.take(slots) < keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self.keys.take(slots[pending]) < keys[pending]]
        return self.counts.take(slots) * (self.keys.take(slots) == keys)


def count_grams(
    word_batches: Iterator[tuple[pa.Array, np.ndarray]],
) -> Iterator[Columns]:
    """Yield partial n-gram and context counts (``key``, ``count``) from batches of words and their frequencies."""
    buffered_grams = np.zeros((ORDER, 0), np.uint32)
    counts = np.zeros(0)
    for words, frequencies in word_batches:
        points, lengths = code_points(words)
        points, lengths = (
            np.insert(points, lengths_to_offsets(lengths)[1:], WORD_END),
            lengths + 1,
        )
        positions = concat_ranges(0, lengths)
        grams = np.hstack(
            [
                buffered_grams,
                [
                    np.roll(points, lag) * (positions >= lag)
                    for lag in reversed(range(ORDER))
                ],
            ]
        )
        codes, unique_indices = factorize(
            reduce(lambda acc, row: (acc + row) * GOLDEN_GAMMA, grams, np.uint64(0))
        )
        buffered_grams = grams[:, unique_indices]
        counts = np.bincount(
            codes, np.concatenate([counts, np.repeat(frequencies, lengths)])
        )
        if len(counts) >= _GRAMS_PER_BATCH:
            yield _roll_up_gram_counts(buffered_grams, counts)
            buffered_grams = buffered_grams[:, :0]
            counts = counts[:0]
    yield _roll_up_gram_counts(buffered_grams, counts)


def _roll_up_gram_counts(longest_grams: np.ndarray, counts: np.ndarray) -> Columns:
    """Derive all n-gram and context counts from the highest-order n-grams, given one per column."""
    *context_points, last_points = longest_grams
    *_, contexts = accumulate(
        context_points, following, initial=np.tile(WORD_START, (len(last_points), 1))
    )
    keys, totals = zip(
        *(
            sum_by_key(column, counts)
            for column in compute_gram_keys(contexts, last_points).T.copy()
        )
    )
    return {"key": np.concatenate(keys).view(np.int64), "count": np.concatenate(totals)}


def _home_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> 64 - bits).view(np.int64)
