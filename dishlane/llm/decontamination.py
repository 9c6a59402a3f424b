"""Detect benchmark contamination in documents using approximate substring matching.

Texts are normalized by lowercasing and collapsing each run of punctuation and whitespace to one space. By the q-gram
lemma, a passage of ``w`` characters shares at least ``w + 1 - q * (e + 1)`` q-grams with any substring within edit
distance ``e``, all on ``e + 1`` adjacent diagonals. Shared q-grams are therefore counted in overlapping diagonal
bands, and only the bands that reach this threshold are aligned. The filter has no false negatives.
Phrases too short for fuzzy matching are looked up word by word and must match exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlane.llm.arrays import (
    GOLDEN_GAMMA,
    splitmix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    run_starts,
)
from dishlane.llm.documents import (
    KEY_TYPE,
    Columns,
    join_by_document_key,
    document_key,
    map_texts,
)
from dishlane.llm.words import code_points, folded_characters, to_numpy
from dishlane.operators.frames import union_all
from dishlane.operators.joins import lookup
from dishlane.runtime import materialize_packed

# The benchmark is sent to the executors in blocks of about this many characters.
BLOCK_CHARS = 4_000_000

# Match kinds, ordered from weakest to strongest evidence of a leak.
KINDS = COMMON_PHRASE, SHORT_ITEM, PASSAGE = ["common phrase", "short item", "passage"]

# Text with more q-gram hits than this is searched in chunks to bound task memory.
_MAX_HITS = 1 << 19
_ALIGNED_AT_ONCE = 8192
_GAP = 0
_LEAK = "item_id bigint, start bigint, end bigint, edits int, item_chars int"
_MOST_SCREEN_BITS = 26


@dataclass(frozen=True)
class MatchRule:
    """Matching thresholds. A leak is a passage of an item that matches with at most ``error_rate`` edits per character.

    An item's passages are its sliding windows of ``passage_chars`` and ``long_passage_chars``; the longer window
    tolerates more clustered edits. A shorter item is a single passage. Windows start every ``stride`` characters.

    Items under ``min_chars`` must match exactly, on word boundaries, as fuzzy matching would give false positives. An
    exact match of any ``excerpt_words`` consecutive words of an item is also a leak, regardless of length. A short item
    found in more than ``chance_texts`` distinct texts is a common phrase and does not count as contamination.
    """

    passage_chars: int = 50
    stride: int = 1
    error_rate: float = 0.075
    q: int = 10
    min_chars: int = 30
    long_passage_chars: int = 80
    excerpt_words: int = 13
    chance_texts: int = 10

    def __post_init__(self) -> None:
        if (
            not 0 < self.q <= self.min_chars <= self.passage_chars
            or self.stride < 1
            or self.error_rate < 0
        ):
            raise ValueError(
                f"Need 0 < q <= min_chars <= passage_chars, a stride and an error rate, not {self}"
            )
        if self.excerpt_words < 1:
            raise ValueError(f"Need excerpt_words >= 1, not {self.excerpt_words}")
        if self.shared_grams(np.arange(self.min_chars, self.widths[-1] + 1)).min() < 1:
            raise ValueError(
                f"With an error rate of {self.error_rate}, a match need not share any {self.q}-gram"
            )

    @property
    def widths(self) -> list[int]:
        return sorted(
            {self.passage_chars, max(self.passage_chars, self.long_passage_chars)}
        )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64)

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.q * (self.edit_budget(length) + 1)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``leaks`` column with one entry per ``benchmark`` item (``item_id``, ``text``) matched in ``text``.

    Each entry has the ``item_id``, the ``start`` and ``end`` code point offsets of the span covering the item's
    matches, the minimum ``edits`` across them, and the strongest ``kind`` (see ``KINDS``). Entries are sorted by id.

    All rows are returned, including those with null or duplicate ids. Texts are never truncated. Null or empty texts
    and an empty benchmark produce no leaks. Null items are ignored, and items with the same id share an entry.
    Other columns pass through; an existing ``leaks`` column is replaced. Empty input gives empty output.
    """
    match_aggs = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )
    leak = F.struct(
        "item_id", *match_aggs, F.lit(KINDS)[F.max("strength")].alias("kind")
    )
    leaks = (
        _find_matches(docs, benchmark, rule, block_chars)
        .groupBy("key", "item_id")
        .agg(leak.alias("leak"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("leak")).alias("leaks"))
    )
    return join_by_document_key(docs, leaks).withColumn(
        "leaks", F.coalesce("leaks", F.array())
    )


def is_contaminated() -> Column:
    """Whether the ``leaks`` of a document hold more than common phrases."""
    return F.exists("leaks", lambda leak: leak["kind"] != COMMON_PHRASE)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The rows of ``docs``, unchanged, in which :func:`find_leaks` finds nothing but common phrases."""
    leaks = _find_matches(docs, benchmark, rule, block_chars).filter(
        F.col("strength") > KINDS.index(COMMON_PHRASE)
    )
    return join_by_document_key(docs, leaks.select("key").distinct(), "left_anti")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    """Return all matches and their ``strength``, scanning the corpus once.

    If the benchmark spans several blocks, the scan materializes only documents that pass a :class:`CandidateFilter`.
    """
    items = benchmark.filter(F.isnotnull("text")).select(
        "item_id", F.make_valid_utf8("text").alias("text")
    )
    n_chars = items.agg(F.sum(F.length("text"))).first()[0] or 1
    n_blocks, keyed_docs = math.ceil(n_chars / block_chars), docs.select(
        document_key(), "text"
    )

    def iter_blocks() -> Iterator[list[pa.Array]]:
        for block_id in range(n_blocks):
            block = (
                items.filter(
                    F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
                )
                .distinct()
                .toArrow()
            )
            yield [column.combine_chunks() for column in block.columns]

    if n_blocks > 1:
        prefilter = CandidateFilter(n_chars, rule)
        for _, texts in iter_blocks():
            prefilter.add(texts)
        keyed_docs = materialize_packed(
            map_texts(keyed_docs, prefilter.candidates, f"key {KEY_TYPE}, text string")
        )
    block_matches = (
        map_texts(
            keyed_docs, GramIndex(*block, rule).search, f"key {KEY_TYPE}, {_LEAK}"
        )
        for block in iter_blocks()
    )
    return _with_match_strength(union_all(map(materialize_packed, block_matches)), rule)


def _with_match_strength(matches: DataFrame, rule: MatchRule) -> DataFrame:
    matches = matches.withColumn("item", F.xxhash64("item_id", "item_chars"))
    is_short = F.col("item_chars") < rule.min_chars
    doc_frequencies = (
        matches.filter(is_short)
        .groupBy("item")
        .agg(F.count_distinct("key.content").alias("n_texts"))
    )
    strength = F.when(F.col("n_texts") > rule.chance_texts, KINDS.index(COMMON_PHRASE))
    strength = strength.when(is_short, KINDS.index(SHORT_ITEM)).otherwise(
        KINDS.index(PASSAGE)
    )
    return lookup(matches, doc_frequencies, "item").withColumn("strength", strength)


@dataclass(frozen=True)
class _NormalizedTexts:
    """Normalized texts concatenated into one array: text ``i`` is ``characters[starts[i]:ends[i]]``."""

    characters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    text_origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _NormalizedTexts:
        codepoints, lengths = code_points(texts)
        text_origins = lengths_to_offsets(lengths)
        normalized = folded_characters().take(codepoints)
        in_word = normalized != _GAP
        follows_word = np.append(False, in_word)
        follows_word[text_origins] = False
        origins = np.flatnonzero(in_word | follows_word[:-1])
        characters = normalized[origins]
        bounds = np.searchsorted(origins, text_origins)
        starts, ends = bounds[:-1], bounds[1:].copy()
        is_nonempty = ends > starts
        ends[is_nonempty] -= characters[ends[is_nonempty] - 1] == _GAP
        return cls(characters, starts, ends, origins, text_origins)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start offset, end offset and hash of every word."""
        in_word = self.characters != _GAP
        continues_word = np.append(False, in_word) & np.append(in_word, False)
        continues_word[self.starts] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        char_hashes = splitmix64(
            concat_ranges(0, ends - starts) << 32 | self.characters[in_word]
        )
        text_indices = row_indices(
            np.diff(np.searchsorted(starts, self.starts), append=len(starts))
        )
        return text_indices, starts, ends, row_sums(char_hashes, ends - starts)


class _PhraseIndex:
    """Prefix index of a block's short items and excerpts. ``levels[n]`` holds hashes of their first ``n + 1`` words."""

    def __init__(self, normalized: _NormalizedTexts, rule: MatchRule) -> None:
        items, starts, ends, word_hashes = normalized.words()
        n_words = np.bincount(items)
        positions = concat_ranges(0, n_words)
        is_short = (normalized.ends - normalized.starts)[items] < rule.min_chars
        sizes = np.where(
            is_short, np.minimum(n_words[items], rule.excerpt_words), rule.excerpt_words
        )
        first_words = np.flatnonzero(positions + sizes <= n_words[items])
        lengths = ends[first_words + sizes[first_words] - 1] - starts[first_words]
        # Longer excerpts contain a full passage, so the passage search already finds them.
        should_index = lengths < rule.passage_chars + rule.stride - 1
        first_words, sizes = first_words[should_index], sizes[first_words[should_index]]
        self.items = items[first_words]
        self.starts = starts[first_words]
        self.lengths = lengths[should_index]

        self.characters = normalized.characters
        self.levels = []
        phrases = np.arange(len(first_words))
        hashes = np.zeros(len(first_words), np.uint64)
        for depth in range(sizes.max(initial=0)):
            hashes = hashes * GOLDEN_GAMMA + word_hashes[first_words[phrases] + depth]
            order = np.argsort(hashes)
            phrases, hashes = phrases[order], hashes[order]
            is_complete = sizes[phrases] == depth + 1
            self.levels.append(
                (pa.array(hashes).unique(), hashes[is_complete], phrases[is_complete])
            )
            phrases = phrases[~is_complete]
            hashes = hashes[~is_complete]

    def search(self, texts: _NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield exact phrase matches on word boundaries, as arrays with rows (document, item, start, end, edits)."""
        if not self.levels:
            return
        docs, starts, ends, word_hashes = texts.words()
        first_words = np.arange(len(word_hashes))
        hashes = np.zeros(len(word_hashes), np.uint64)
        docs = np.append(docs, -1)
        for depth, (prefix_hashes, phrase_hashes, phrases) in enumerate(self.levels):
            hashes = hashes * GOLDEN_GAMMA + word_hashes.take(
                first_words + depth, mode="clip"
            )
            is_prefix = (docs[first_words + depth] == docs[first_words]) & to_numpy(
                pc.is_in(pa.array(hashes), prefix_hashes)
            )
            first_words = first_words[is_prefix]
            hashes = hashes[is_prefix]
            entries = np.searchsorted(phrase_hashes, hashes)
            for hit, entry in _iter_range_batches(
                entries, np.searchsorted(phrase_hashes, hashes, side="right") - entries
            ):
                first_word = first_words[hit]
                phrase = phrases[entry]
                start = starts[first_word]
                end = ends[first_word + depth]
                lengths = self.lengths[phrase]
                is_equal = _spans_equal(
                    texts.characters,
                    start,
                    self.characters,
                    self.starts[phrase],
                    lengths,
                )
                matches = np.stack(
                    [
                        docs[first_word],
                        self.items[phrase],
                        start,
                        end,
                        np.zeros_like(start),
                    ]
                )
                yield _merged(matches[:, is_equal & (end - start == lengths)])


def _iter_range_batches(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``row_indices`` and ``concat_ranges`` values of the given ranges in batches of bounded size."""
    offsets = lengths_to_offsets(lengths)
    for batch_start in range(0, offsets[-1], _ALIGNED_AT_ONCE):
        positions = np.arange(
            batch_start, min(batch_start + _ALIGNED_AT_ONCE, offsets[-1])
        )
        rows = np.searchsorted(offsets, positions, side="right") - 1
        yield rows, starts[rows] + positions - offsets[rows]


def _spans_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return whether each pair of spans is equal. Consecutive pairs shifted by one position share comparisons."""
    indices = np.arange(len(lengths))
    group_starts = run_starts(left_starts - indices, right_starts - indices, lengths)
    group_sizes = np.diff(group_starts, append=len(lengths))
    spans = lengths[group_starts] + group_sizes - 1
    left_idx = concat_ranges(left_starts[group_starts], spans)
    right_idx = concat_ranges(right_starts[group_starts], spans)
    cum_mismatches = lengths_to_offsets(
        left.take(left_idx, mode="clip") != right.take(right_idx, mode="clip")
    )
    positions = concat_ranges(lengths_to_offsets(spans)[:-1], group_sizes)
    return cum_mismatches[positions + lengths] == cum_mismatches[positions]


def _merged(matches: np.ndarray) -> np.ndarray:
    """Merge matches per document and item, taking the minimum start, maximum end and minimum edits."""
    matches = matches[:, np.lexsort(matches[1::-1])]
    group_starts = run_starts(matches[0], matches[1])
    merged = np.minimum.reduceat(matches, group_starts, axis=1)
    merged[3] = np.maximum.reduceat(matches[3], group_starts)
    return merged


def _gram_hashes(characters: np.ndarray, q: int) -> np.ndarray:
    """Return a 32-bit hash of every q-gram, computed by repeatedly doubling the window width."""
    hashes = characters * np.uint32(0x9E3779B1)
    width = 1
    while width < q:
        shift = min(width, q - width)
        hashes = (hashes[:-shift] ^ hashes[:-shift] >> 15) * np.uint32(
            0x85EBCA6B
        ) + hashes[shift:]
        width += shift
    return hashes


class CandidateFilter:
    """A document prefilter with no false negatives and bounded memory, regardless of benchmark size.

    By the q-gram lemma, a match needs a minimum number of its item's q-grams within one passage length. Each q-gram
    is weighted by ``_ENOUGH`` divided by that number, stored in the low bits of a slot. The two high bits flag phrase
    prefixes and complete phrases. Hash collisions can only cause false positives.
    """

    _ENOUGH, _BEGINS_PHRASE, _IS_PHRASE = 63, 64, 128

    def __init__(self, n_chars: int, rule: MatchRule) -> None:
        self.rule = rule
        self.bits = min(n_chars.bit_length() + 6, _MOST_SCREEN_BITS)
        self.slots = np.zeros(1 << self.bits, np.uint8)

    def add(self, items: pa.Array) -> None:
        rule = self.rule
        normalized = _NormalizedTexts.of(items)
        is_long = normalized.ends - normalized.starts >= rule.min_chars
        starts = normalized.starts[is_long]
        lengths = (normalized.ends - normalized.starts)[is_long]
        min_hits = rule.shared_grams(
            np.minimum(lengths, np.array(rule.widths)[:, None])
        ).min(axis=0)
        slots = (
            _gram_hashes(normalized.characters, rule.q)[
                concat_ranges(starts, lengths - rule.q + 1)
            ]
            >> 32 - self.bits
        )
        weights = np.repeat(-(-self._ENOUGH // min_hits), lengths - rule.q + 1).astype(
            np.uint8
        )
        np.maximum.at(
            self.slots,
            slots,
            self.slots[slots] & (self._BEGINS_PHRASE | self._IS_PHRASE) | weights,
        )
        for prefix_hashes, phrase_hashes, _ in _PhraseIndex(normalized, rule).levels:
            self.slots[
                prefix_hashes.to_numpy() >> 64 - self.bits
            ] |= self._BEGINS_PHRASE
            self.slots[phrase_hashes >> 64 - self.bits] |= self._IS_PHRASE

    def candidates(self, docs: pa.RecordBatch) -> Columns:
        texts = _NormalizedTexts.of(docs["text"])
        is_candidate = np.zeros(len(docs), bool)
        weights = (
            self.slots.take(
                _gram_hashes(texts.characters, self.rule.q) >> 32 - self.bits
            )
            & self._ENOUGH
        )
        positions = np.flatnonzero(weights)
        max_span = self.rule.widths[-1] + self.rule.edit_budget(self.rule.widths[-1])
        cum_weights = lengths_to_offsets(weights[positions])
        meets_threshold = (
            cum_weights[np.searchsorted(positions, positions + max_span)]
            - cum_weights[:-1]
            >= self._ENOUGH
        )
        is_candidate[
            np.searchsorted(texts.starts, positions[meets_threshold], side="right") - 1
        ] = True

        doc_indices, _, _, word_hashes = texts.words()
        first_words = np.arange(len(word_hashes))
        hashes = np.zeros(len(word_hashes), np.uint64)
        for depth in range(self.rule.excerpt_words):
            hashes = hashes * GOLDEN_GAMMA + word_hashes.take(
                first_words + depth, mode="clip"
            )
            flags = self.slots[hashes >> 64 - self.bits]
            is_candidate[doc_indices[first_words[flags & self._IS_PHRASE > 0]]] = True
            first_words = first_words[flags & self._BEGINS_PHRASE > 0]
            hashes = hashes[flags & self._BEGINS_PHRASE > 0]
        return {name: docs[name].filter(is_candidate) for name in ("key", "text")}


class GramIndex:
    """Q-gram index of a block of benchmark items, sorted by hash, with an occupancy table to reject most misses."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, rule: MatchRule) -> None:
        normalized = _NormalizedTexts.of(texts)
        self.rule = rule
        self.item_ids = item_ids
        self.characters = normalized.characters
        self.starts = normalized.starts
        self.lengths = normalized.ends - normalized.starts
        self.phrases = _PhraseIndex(normalized, rule)
        # Shape: (number of passage widths, number of items).
        self.widths = np.minimum(self.lengths, np.array(rule.widths)[:, None])
        # Bands are two steps wide and one step apart, so the diagonals of any match fit within a single band.
        self.band_step = int(rule.edit_budget(rule.widths[-1])) + 1

        positions = concat_ranges(
            self.starts, (self.lengths - rule.q + 1) * (self.lengths >= rule.min_chars)
        )
        grams = _gram_hashes(self.characters, rule.q)[positions]
        order = np.argsort(grams)
        self.grams = grams[order]
        self.places = positions[order].astype(np.int32)
        self.slot_shift = 32 - min(len(grams).bit_length() + 4, 24)
        self.slot_starts = lengths_to_offsets(
            np.bincount(grams >> self.slot_shift, minlength=1 << 32 - self.slot_shift)
        )
        self.slot_starts = self.slot_starts.astype(np.int32)
        self.slot_is_used = np.diff(self.slot_starts) > 0

    def search(self, docs: pa.RecordBatch) -> Columns:
        """Return the matching spans per document and item. A long document may have several for one item."""
        texts = _NormalizedTexts.of(docs["text"])
        matches = [np.empty((5, 0), np.int64), *self.phrases.search(texts)]
        for text_positions, item_positions in self._hits(texts.characters):
            for regions in self._promising_regions(
                texts, text_positions, item_positions
            ):
                matches.append(self._verify(texts, regions))
        doc, item, start, end, edits = np.hstack(matches)
        return {
            "key": docs["key"].take(doc),
            "item_id": self.item_ids.take(item),
            "start": texts.origins[start] - texts.text_origins[doc],
            "end": texts.origins[end - 1] + 1 - texts.text_origins[doc],
            "edits": edits,
            "item_chars": self.lengths[item],
        }

    def _hits(self, characters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and benchmark positions of shared q-grams, in chunks that overlap by a full match length."""
        grams = _gram_hashes(characters, self.rule.q)
        positions = np.flatnonzero(self.slot_is_used.take(grams >> self.slot_shift))
        slots = grams[positions] >> self.slot_shift
        starts = self.slot_starts[slots]
        counts = self.slot_starts[slots + 1] - starts
        cum_hits = lengths_to_offsets(counts)
        overlap = self.rule.widths[-1] + self.band_step
        chunk_start = 0
        while chunk_start < len(positions):
            next_start = max(
                np.searchsorted(cum_hits, cum_hits[chunk_start] + _MAX_HITS),
                chunk_start + overlap,
            )
            chunk = slice(chunk_start, next_start + overlap)
            text_positions = np.repeat(positions[chunk], counts[chunk])
            entries = concat_ranges(starts[chunk], counts[chunk])
            is_hit = self.grams[entries] == grams[text_positions]
            yield text_positions[is_hit], self.places[entries[is_hit]].astype(np.int64)
            chunk_start = next_start

    def _promising_regions(
        self,
        texts: _NormalizedTexts,
        text_positions: np.ndarray,
        item_positions: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield regions meeting the q-gram threshold, as rows (document, item, passage start, width, band, diagonal)."""
        rule = self.rule
        min_hits = rule.shared_grams(self.widths).min(axis=0)
        items = np.searchsorted(self.starts, item_positions, side="right") - 1
        offsets = item_positions - self.starts[items]
        bands = (text_positions - offsets) // self.band_step

        # Each hit falls in two bands. A band below the threshold for the whole item is below it for every passage.
        keys = np.concatenate([bands, bands - 1]) * len(min_hits) + np.tile(items, 2)
        unique_keys, counts = np.unique(keys, return_counts=True)
        candidates = np.flatnonzero(
            np.isin(keys, unique_keys[counts >= min_hits[unique_keys % len(min_hits)]])
        )
        hits = candidates % max(len(items), 1)
        bands = keys[candidates] // len(min_hits)
        docs = np.searchsorted(texts.starts, text_positions[hits], side="right") - 1
        order = np.lexsort([offsets[hits], keys[candidates], docs])
        hits = hits[order]
        docs = docs[order]
        bands = bands[order]
        items, offsets, diagonals = (
            items[hits],
            offsets[hits],
            (text_positions - offsets)[hits],
        )
        band_starts = run_starts(docs, items, bands)
        band_sizes = np.diff(band_starts, append=len(hits))
        band_ends = np.repeat(band_starts + band_sizes, band_sizes)
        min_starts = np.roll(offsets, 1) + 1
        min_starts[band_starts] = 0

        # For each hit, emit the passages in which it is the band's first hit and that contain enough later hits.
        for widths in self.widths[:, items]:
            last_hits = np.arange(len(hits)) + rule.shared_grams(widths) - 1
            last_starts = self.lengths[items] - widths
            first_starts = np.maximum(
                offsets.take(last_hits, mode="clip") + rule.q - widths, min_starts
            )
            n_passages = np.maximum(
                np.minimum(offsets, last_starts) - first_starts + 1, 0
            ) * (last_hits < band_ends)
            for hit, passage_starts in _iter_range_batches(first_starts, n_passages):
                regions = np.stack(
                    [
                        docs[hit],
                        items[hit],
                        passage_starts,
                        widths[hit],
                        bands[hit],
                        diagonals[hit],
                    ]
                )
                yield regions[
                    :,
                    (passage_starts % rule.stride == 0)
                    | (passage_starts == last_starts[hit]),
                ]

    def _verify(self, texts: _NormalizedTexts, regions: np.ndarray) -> np.ndarray:
        """Return verified matches as rows (document, item, start, end, edits). Exact matches skip alignment."""
        docs, items, passage_starts, widths, _, diagonals = regions
        starts = diagonals + passage_starts
        is_exact = _spans_equal(
            texts.characters,
            starts,
            self.characters,
            self.starts[items] + passage_starts,
            widths,
        )
        is_exact &= (starts >= texts.starts[docs]) & (
            starts + widths <= texts.ends[docs]
        )
        exact_matches = np.stack(
            [docs, items, starts, starts + widths, np.zeros_like(starts)]
        )[:, is_exact]

        # Neighbouring passages overlap. If the overlap alone exceeds the edit budget, all of them can be pruned.
        docs, items, passage_starts, widths, bands = regions = regions[:5, ~is_exact]
        group_starts = run_starts(
            docs, items, widths, bands, passage_starts // (widths // 3 + 1)
        )
        group_sizes = np.diff(group_starts, append=len(docs))
        overlap_starts = passage_starts[group_starts + group_sizes - 1]
        overlap_widths = (passage_starts + widths)[group_starts] - overlap_starts
        overlap_edits = self._align(
            texts,
            docs[group_starts],
            items[group_starts],
            overlap_starts,
            overlap_widths,
            bands[group_starts],
        )[4]
        regions = regions[
            :, np.repeat(overlap_edits, group_sizes) <= self.rule.edit_budget(widths)
        ]

        aligned = self._align(texts, *regions)
        return _merged(
            np.hstack(
                [
                    exact_matches,
                    aligned[:, aligned[4] <= self.rule.edit_budget(regions[3])],
                ]
            )
        )

    def _align(self, texts: _NormalizedTexts, *regions: np.ndarray) -> np.ndarray:
        """Run a vectorized banded alignment of the passages and return rows (document, item, start, end, edits).

        The band is padded by the edit budget, since edits before the first or after the last shared q-gram may fall
        outside it. Each dynamic programming cell is encoded as ``edits * band width + starting diagonal``.
        """
        docs, items, passage_starts, widths, bands = regions
        margin = self.band_step - 1
        max_width = widths.max(initial=0)
        n_diagonals = 2 * self.band_step + 2 * margin
        diagonals = np.arange(n_diagonals, dtype=np.int32)[:, None]
        window_starts = bands * self.band_step - margin + passage_starts
        positions = window_starts + np.arange(max_width + n_diagonals)[:, None]
        in_bounds = (positions >= texts.starts[docs]) & (positions < texts.ends[docs])
        text = np.where(
            in_bounds,
            texts.characters.take(positions, mode="clip").astype(np.int32),
            -1,
        )
        passage = self.characters.take(
            self.starts[items] + passage_starts + np.arange(max_width)[:, None],
            mode="clip",
        )

        dp_row = np.repeat(diagonals, len(docs), axis=1)
        final_row = dp_row.copy()
        edit_cost = np.int32(n_diagonals)
        for row, characters in enumerate(passage.astype(np.int32)):
            next_row = dp_row + edit_cost * (
                text[row : row + n_diagonals] != characters
            )
            np.minimum(next_row[:-1], dp_row[1:] + edit_cost, out=next_row[:-1])
            dp_row = (
                np.minimum.accumulate(next_row - edit_cost * diagonals)
                + edit_cost * diagonals
            )
            np.copyto(final_row, dp_row, where=widths == row + 1)

        edits, start_diagonals = np.divmod(final_row.min(axis=0), n_diagonals)
        starts = np.maximum(window_starts + start_diagonals, texts.starts[docs])
        ends = np.minimum(
            window_starts + final_row.argmin(axis=0) + widths, texts.ends[docs]
        )
        return np.stack([docs, items, starts, ends, edits])
