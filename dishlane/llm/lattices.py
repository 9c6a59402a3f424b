"""Restore obfuscated words, such as ``h3ll0``, ``h e l l o`` and ``helloooo``, with a noisy-channel model.

Each input character has a few candidate readings: itself, a letter that it resembles, a deletion, or a word boundary.
The cost of a reading is its negative log-likelihood under the channel model. A character language model
adds the cost of the resulting letters, and the Viterbi algorithm finds the lowest-cost path through this lattice.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dishlane.llm.arrays import (
    as_lists,
    bounded_slices,
    factorize,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    run_starts,
)
from dishlane.llm.character_grams import WORD_END, WORD_START, following
from dishlane.llm.words import (
    EncodedWords,
    code_points,
    folded_characters,
    matches_pattern,
)

# The letters that a character may stand for: leetspeak, censoring marks, and Cyrillic and Greek look-alikes.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "£": "l",
    "*": "aeiou",
    "#": "h",
    "а": "a",
    "е": "e",
    "і": "i",
    "к": "k",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "α": "a",
    "ι": "i",
    "ν": "v",
    "ο": "o",
}

_SUBSTITUTION_COST = 3.0
_FILLER_COST = 1.5
_DOUBLING_COST = 5.0
_ELONGATION_COST = 0.5
_STRAY_DIGIT_COST = 4.0
_MISSING_SPACE_COST = 2.0

# A reading is a code point, a word boundary, or a deletion. A line feed terminates every token.
_NOTHING, _CLOSE = 0, "\n"
_MIN_SPACED_RUN = 3
_WORD_SEPARATORS = " -'’(,;:/"
_SENTENCE_PUNCTUATION = ".,;:?\"')"

# These only control batching and never affect the results.
_PART_CHARS = 128
_SPECULATIVE_PASSES = 3
_SEGMENT_BITS = 14
_PATHS_PER_BATCH = 1 << 23

# Returns the language model cost of each character, given its row of contexts.
LanguageCosts = Callable[[np.ndarray, np.ndarray], np.ndarray]


def restore_texts(texts: pa.Array, language_costs: LanguageCosts) -> pa.Array:
    """Decode each text into its most likely words, lowercased and separated by single spaces."""
    tokens = _join_spaced_words(EncodedWords.of(texts))
    normalized = normalize_vocabulary(tokens.vocabulary).dictionary_encode()
    decoded = _decode(normalized.dictionary, language_costs).take(normalized.indices)
    is_word = pc.binary_length(decoded).to_numpy() > 0
    words = decoded.take(tokens.codes[is_word[tokens.codes]])
    return pc.binary_join(as_lists(words, tokens.totals(is_word)), " ")


def normalize_vocabulary(vocabulary: pa.Array) -> pa.Array:
    return pc.utf8_trim(
        pc.utf8_lower(pc.utf8_normalize(vocabulary, "NFKC")), _SENTENCE_PUNCTUATION
    )


def _decode(tokens: pa.Array, language_costs: LanguageCosts) -> pa.Array:
    """Decode each token. Tokens without letters become empty, and unambiguous tokens are unchanged."""
    tokens = pc.if_else(matches_pattern(tokens, r"\p{L}"), tokens, "").cast(pa.string())
    points, lengths = code_points(pc.binary_join_element_wise(tokens, "", _CLOSE))
    lattice = _Lattice.of(points, language_costs)
    starts = lengths_to_offsets(lengths)[:-1]
    is_ambiguous = row_sums(lattice.n_readings > 1, lengths) > 0
    is_short = lengths <= _PART_CHARS
    for mask, decode in (
        (is_ambiguous & is_short, lattice.decode_whole),
        (is_ambiguous & ~is_short, lattice.decode_in_parts),
    ):
        if mask.any():
            decoded = pc.utf8_trim_whitespace(decode(starts[mask], lengths[mask]))
            tokens = pc.replace_with_mask(tokens, mask, decoded)
    return tokens


class _Paths(NamedTuple):
    """The lowest-cost path to each state, per lattice segment. A state is the ``contexts`` of the next character.

    ``stretch`` is the segment index, ``origin`` is the index within that segment of the entry path being extended,
    and ``text`` is the output decoded since then.
    """

    stretch: np.ndarray
    contexts: np.ndarray
    cost: np.ndarray
    origin: np.ndarray
    text: np.ndarray

    @classmethod
    def at_word_starts(cls, n_segments: int) -> _Paths:
        zeros = np.zeros(n_segments)
        return cls(
            np.arange(n_segments),
            np.tile(WORD_START, (n_segments, 1)),
            zeros,
            zeros,
            zeros,
        )

    @classmethod
    def joined(cls, groups: list[_Paths]) -> _Paths:
        """Concatenate groups of paths, renumbering their segments consecutively."""
        offsets = lengths_to_offsets(
            [paths.stretch[-1] - paths.stretch[0] + 1 for paths in groups]
        )
        renumbered = [
            paths._replace(stretch=paths.stretch - paths.stretch[0] + offset)
            for paths, offset in zip(groups, offsets)
        ]
        return cls(*map(np.concatenate, zip(*renumbered)))

    def of_stretches(self, start: int, end: int) -> _Paths:
        rows = slice(*np.searchsorted(self.stretch, [start, end]))
        return _Paths(
            self.stretch[rows] - start, *(column[rows] for column in self[1:])
        )

    def leads_on_like(self, other: _Paths) -> bool:
        """Return whether both reach the same states at the same costs, up to an additive constant."""
        return (
            np.array_equal(self.contexts, other.contexts)
            and np.ptp(self.cost - other.cost) == 0
        )


@dataclass(frozen=True)
class _Lattice:
    """The candidate readings of each input character, stored as ``n_readings`` arcs starting at ``first_arcs``."""

    first_arcs: np.ndarray
    n_readings: np.ndarray
    readings: np.ndarray
    costs: np.ndarray
    language_costs: LanguageCosts

    @classmethod
    def of(cls, points: np.ndarray, language_costs: LanguageCosts) -> _Lattice:
        run_lengths = np.diff(run_starts(points), append=len(points))
        repeat = np.minimum(np.repeat(run_lengths, run_lengths), 3) * (
            concat_ranges(0, run_lengths) > 0
        )
        next_is_alnum = np.roll(folded_characters()[points] > 0, -1)
        features = pa.array(
            points.astype(np.int64) << 3 | repeat << 1 | next_is_alnum
        ).dictionary_encode()
        arcs = [
            _get_channel_costs(chr(code >> 3), code >> 1 & 3, bool(code & 1))
            for code in features.dictionary.to_pylist()
        ]
        feature_ids = features.indices.to_numpy()
        sizes = np.array([len(choices) for choices in arcs], np.int64)
        readings = np.array(
            [reading for choices in arcs for reading in choices], np.uint32
        )
        costs = np.array([cost for choices in arcs for cost in choices.values()])
        return cls(
            lengths_to_offsets(sizes)[feature_ids],
            sizes[feature_ids],
            readings,
            costs,
            language_costs,
        )

    def decode_whole(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode whole tokens, batching them by length so that few batches need many steps."""
        order = np.argsort(lengths)
        texts = np.empty(len(starts), object)
        texts[order] = self._walk(
            starts[order], lengths[order], _Paths.at_word_starts(len(starts))
        ).text
        return pa.array(texts, pa.string())

    def decode_in_parts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode long tokens in parts, matching :meth:`decode_whole` in far fewer steps (after Maleki et al., 2014).

        All parts are first decoded speculatively in parallel, as if each began a word. A part is decoded again until
        its entry states and costs match the exit of the previous part. Paths converge quickly from any initial state,
        so two passes usually suffice. After a few passes, any unconverged parts are decoded sequentially.
        """
        n_parts = -(-lengths // _PART_CHARS)
        offsets = concat_ranges(0, n_parts) * _PART_CHARS
        starts = starts.repeat(n_parts) + offsets
        remaining = lengths.repeat(n_parts) - offsets
        lengths = np.minimum(remaining, _PART_CHARS)
        is_last = remaining <= _PART_CHARS
        entry_paths, exit_paths, stale = (
            [_Paths.at_word_starts(1)] * len(starts),
            {},
            set(range(len(starts))),
        )
        for n_passes in count():
            pending = sorted(
                part
                for part in stale
                if n_passes < _SPECULATIVE_PASSES or part - 1 not in stale
            )
            if not pending:
                break
            for part in pending if n_passes else ():
                entry_paths[part] = exit_paths[part - 1]
            decoded = self._walk(
                starts[pending],
                lengths[pending],
                _Paths.joined([entry_paths[part] for part in pending]),
            )
            exit_paths |= {
                part: decoded.of_stretches(i, i + 1) for i, part in enumerate(pending)
            }
            stale -= set(pending)
            stale |= {
                part + 1
                for part in pending
                if not (
                    is_last[part]
                    or exit_paths[part].leads_on_like(entry_paths[part + 1])
                )
            }

        texts, path = [], 0
        for part in reversed(range(len(starts))):
            texts.append(exit_paths[part].text[path])
            path = exit_paths[part].origin[path]
        return pc.binary_join(as_lists(pa.array(texts[::-1], pa.string()), n_parts), "")

    def _walk(
        self, starts: np.ndarray, lengths: np.ndarray, entry_paths: _Paths
    ) -> _Paths:
        """Run :meth:`_viterbi` on batches of segments that fit in memory. A state holds up to four readings."""
        loads = row_sums(
            self.n_readings[concat_ranges(starts, lengths)] ** 4, lengths
        ) + (_PATHS_PER_BATCH >> _SEGMENT_BITS)
        batches = bounded_slices(loads, _PATHS_PER_BATCH)
        results = [
            self._viterbi(
                starts[batch],
                lengths[batch],
                entry_paths.of_stretches(batch.start, batch.stop),
            )
            for batch in batches
        ]
        return _Paths.joined(results)

    def _viterbi(
        self, starts: np.ndarray, lengths: np.ndarray, entry_paths: _Paths
    ) -> _Paths:
        """Extend the entry paths through many lattice segments at once and return the completed paths."""
        (segment, contexts, cost), state = entry_paths[:3], np.arange(
            len(entry_paths.stretch)
        )
        history, completed_paths = [], []
        for step in range(lengths.max()):
            positions = np.minimum(starts[segment] + step, len(self.n_readings) - 1)
            n_arcs = self.n_readings[positions] * (lengths[segment] > step)
            backpointers = row_indices(n_arcs)
            arcs = concat_ranges(self.first_arcs[positions], n_arcs)
            segment, state, reading = (
                segment[backpointers],
                state[backpointers],
                self.readings[arcs],
            )

            # Many paths share the same (state, reading) transition, so compute each one only once.
            transition, unique_idx = factorize(contexts[:, -1].take(state) + reading)
            contexts, reading, language_cost = self._moved(
                contexts.take(state[unique_idx], axis=0), reading[unique_idx]
            )

            cost = cost[backpointers] + self.costs[arcs] + language_cost[transition]
            nodes = (
                segment.view(np.uint64) << 64 - _SEGMENT_BITS
                | (contexts[:, -1] >> _SEGMENT_BITS)[transition]
            )
            best = _argmin_per_node(nodes, cost)
            segment, state, cost = segment[best], transition[best], cost[best]
            completed = np.flatnonzero(lengths[segment] == step + 1)
            history.append((completed, backpointers[best], reading[state]))
            completed_paths.append(
                (segment[completed], contexts[state[completed]], cost[completed])
            )

        segment, contexts, cost = map(np.concatenate, zip(*reversed(completed_paths)))
        entry_idx, text = _backtrack(history)
        origin = entry_idx - np.searchsorted(entry_paths.stretch, segment)
        order = np.argsort(segment, kind="stable")
        return _Paths(
            *(column[order] for column in (segment, contexts, cost, origin, text))
        )

    def _moved(
        self, contexts: np.ndarray, readings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the next contexts, output and cost of each reading. A boundary at the start of a word is ignored."""
        emits = (readings != _NOTHING) & (
            (readings != WORD_END) | (contexts[:, -1] != WORD_START[-1])
        )
        prev_contexts = contexts.compress(emits, axis=0)
        costs = np.zeros(len(readings))
        next_contexts = contexts.copy()
        costs[emits] = self.language_costs(prev_contexts, readings[emits])
        next_contexts[emits] = following(prev_contexts, readings[emits])
        return next_contexts, readings * emits, costs


def _backtrack(
    history: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry path index and decoded text of each completed path, most recently completed first."""
    output = np.zeros(
        (sum(len(completed) for completed, _, _ in history), len(history) + 1),
        np.uint32,
    )
    output[:, -1], paths = ord(_CLOSE), np.empty(0, np.int64)
    for step, (completed, backpointers, reading) in reversed(list(enumerate(history))):
        paths = np.concatenate([paths, completed])
        output[: len(paths), step], paths = reading[paths], backpointers[paths]
    return paths, np.array(
        output[output != _NOTHING].tobytes().decode("utf-32-le").split(_CLOSE)[:-1],
        object,
    )


def _argmin_per_node(nodes: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the first lowest-cost path per node. The stable sort exploits the nearly sorted input."""
    order = np.argsort(nodes, kind="stable")
    nodes, costs = nodes[order], costs[order]
    starts = run_starts(nodes)
    min_costs = np.repeat(
        np.minimum.reduceat(costs, starts), np.diff(starts, append=len(nodes))
    )
    min_idx = np.flatnonzero(costs == min_costs)
    return order[min_idx[run_starts(nodes[min_idx])]]


def _get_channel_costs(
    character: str, repeat: int, next_is_alnum: bool
) -> dict[int, float]:
    """Map each candidate reading of a character to its channel cost.

    ``repeat`` is 2 for the second character in a run of two, 3 for all but the first in a longer run, and otherwise 0.
    ``next_is_alnum`` is true if the next character is a letter or digit.
    """
    if character == _CLOSE:
        return {WORD_END: 0.0}
    costs = dict.fromkeys(map(ord, HOMOGLYPHS.get(character, "")), _SUBSTITUTION_COST)
    if character.isdigit():
        costs[WORD_END] = _STRAY_DIGIT_COST
    elif folded_characters()[ord(character)]:
        costs[ord(character)] = 0.0
    else:
        costs[WORD_END] = _MISSING_SPACE_COST * (
            next_is_alnum and character not in _WORD_SEPARATORS
        )
        costs[_NOTHING] = _FILLER_COST
    if repeat:
        costs[_NOTHING] = min(
            costs.get(_NOTHING, math.inf),
            _DOUBLING_COST if repeat == 2 else _ELONGATION_COST,
        )
    return costs


def _join_spaced_words(words: EncodedWords) -> EncodedWords:
    """Merge each run of single characters into one token, so that the decoder decides which spaces are real."""
    is_single = matches_pattern(words.vocabulary, r"^.[.,;:!?]*$")[words.codes]
    text_idx = row_indices(words.counts)
    starts = run_starts(is_single, text_idx)
    sizes = np.diff(starts, append=len(text_idx))
    is_spaced = is_single[starts] & (sizes >= _MIN_SPACED_RUN)
    starts = starts[is_spaced]
    sizes = sizes[is_spaced]

    vocabulary = words.vocabulary.cast(pa.string())
    joined = pc.binary_join(
        as_lists(vocabulary.take(words.codes[concat_ranges(starts, sizes)]), sizes), " "
    )
    codes = words.codes.copy()
    merged_idx = concat_ranges(starts + 1, sizes - 1)
    codes[starts] = len(vocabulary) + np.arange(len(starts))
    counts = words.counts - np.bincount(
        text_idx[merged_idx], minlength=len(words.counts)
    )
    return EncodedWords(
        pa.concat_arrays([vocabulary, joined]), np.delete(codes, merged_idx), counts
    )
