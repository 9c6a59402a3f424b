"""Measure a text's vocabulary overlap with trusted documents using hashed words and character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dishlane.llm.arrays import (
    GOLDEN_GAMMA,
    splitmix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
)
from dishlane.llm.documents import Columns, map_texts
from dishlane.llm.words import EncodedWords, code_points, folded_characters

_SLOT_BITS = 22
_GRAM_CHARS = 3


@dataclass(frozen=True)
class KnownWords:
    """Bitmaps of the hash slots occupied by words and trigrams, one for each of two folds of the trusted documents.

    Each text is assigned to a fold by content hash and scored against the other fold. This prevents leakage: a trusted
    document scores no better than any other good document.
    """

    bits: np.ndarray

    @classmethod
    def fit(cls, trusted_docs: DataFrame) -> KnownWords:
        occupied = (
            map_texts(trusted_docs.select("text"), _find_occupied_slots, "slot int")
            .distinct()
            .toArrow()
        )
        is_occupied = np.zeros((2, 1 << _SLOT_BITS), bool)
        is_occupied.put(occupied["slot"].to_numpy(), True)
        return cls(np.packbits(is_occupied, axis=1))

    def strangeness(self, words: EncodedWords) -> list[np.ndarray]:
        """Return per-text counts of out-of-vocabulary words and of words containing an unseen trigram."""
        hashed = _HashedVocabulary.of(words)
        oov_by_fold = []
        for is_unseen in np.unpackbits(self.bits, axis=1) == 0:
            oov_by_fold.append(
                [
                    is_unseen[hashed.words],
                    row_sums(is_unseen[hashed.grams], hashed.n_grams) > 0,
                ]
            )
        other_fold = np.repeat(1 - hashed.halves, words.counts)
        return [
            row_sums(np.array(masks)[other_fold, words.codes], words.counts)
            for masks in zip(*oov_by_fold)
        ]


@dataclass(frozen=True)
class _HashedVocabulary:
    """Hash slots of a vocabulary's ``words`` and ``grams``, plus each text's fold. Ignores case and punctuation."""

    words: np.ndarray
    grams: np.ndarray
    n_grams: np.ndarray
    halves: np.ndarray

    @classmethod
    def of(cls, words: EncodedWords) -> _HashedVocabulary:
        codepoints, lengths = code_points(words.vocabulary)
        normalized = folded_characters()[codepoints]
        lengths = row_sums(normalized > 0, lengths)
        letters = np.insert(
            normalized[normalized > 0], lengths_to_offsets(lengths)[1:], 0
        )
        n_grams = lengths + 1
        ngram_hashes, positions = np.zeros(len(letters), np.uint64), concat_ranges(
            0, n_grams
        )
        for lag in range(_GRAM_CHARS):
            ngram_hashes = ngram_hashes * GOLDEN_GAMMA + np.roll(letters, lag) * (
                positions >= lag
            )
        ngram_hashes = splitmix64(ngram_hashes)
        word_hashes = splitmix64(row_sums(ngram_hashes, n_grams))
        slots = [
            (hashes >> 64 - _SLOT_BITS).view(np.int64)
            for hashes in (word_hashes, ngram_hashes)
        ]
        return cls(*slots, n_grams, (words.totals(word_hashes) >> 63).view(np.int64))


def _find_occupied_slots(docs: pa.RecordBatch) -> Columns:
    words = EncodedWords.of(docs["text"])
    hashed = _HashedVocabulary.of(words)
    in_fold = np.zeros((2, len(words.vocabulary)), bool)
    in_fold[hashed.halves[row_indices(words.counts)], words.codes] = True
    is_occupied = np.zeros((2, 1 << _SLOT_BITS), bool)
    for slots, word_mask in zip(is_occupied, in_fold):
        slots[hashed.words[word_mask]] = slots[
            hashed.grams[np.repeat(word_mask, hashed.n_grams)]
        ] = True
    return {"slot": np.flatnonzero(is_occupied)}
