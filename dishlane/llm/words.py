"""Array representations of text batches. Words repeat, so expensive work runs once per distinct word in a batch."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from dishlane.llm.arrays import from_binary, row_indices, row_sums


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: text ``i`` has ``counts[i]`` consecutive ``codes``, which index ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on whitespace and encode the words. Texts must not be null."""
        # Without trimming, Arrow sometimes treats whitespace at the very end of its buffer as a word.
        return cls.of_lists(pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(texts)))

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> EncodedWords:
        """Encode texts that are already split into words, dropping empty strings."""
        words = word_lists.flatten()
        counts = pc.list_value_length(word_lists).to_numpy()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        if not is_nonempty.all():
            words = words.filter(is_nonempty)
            counts = row_sums(is_nonempty, counts)
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), counts.astype(np.int64)
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one value or row of values per vocabulary entry) over the words of each text."""
        return row_sums(word_values.take(self.codes, axis=0), self.counts)

    def frequencies(self) -> tuple[EncodedWords, np.ndarray]:
        """Return the distinct words of each text and their frequencies within that text."""
        keys, word_counts = np.unique(
            row_indices(self.counts) << 32 | self.codes, return_counts=True
        )
        n_distinct = np.bincount(keys >> 32, minlength=len(self.counts))
        return (
            EncodedWords(self.vocabulary, keys.astype(np.int32), n_distinct),
            word_counts,
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxh3_64_intdigest, to_numpy(strings.cast(pa.large_binary()))),
        np.uint64,
        len(strings),
    )


def matches_pattern(strings: pa.Array, pattern: str) -> np.ndarray:
    """Return whether each string contains a match for the RE2 ``pattern``."""
    return to_numpy(pc.match_substring_regex(strings, pattern))


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the length of each string."""
    content, _ = from_binary(strings, np.uint8)
    characters = np.frombuffer(str(content, "utf-8").encode("utf-32-le"), np.uint32)
    return characters, pc.utf8_length(strings).to_numpy().astype(np.int64)


@cache
def folded_characters() -> np.ndarray:
    """Return a code point lookup table that lowercases letters, digits and combining marks and maps the rest to 0."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_word_char = np.char.isalnum(table.view("U1"))
    is_word_char[
        [
            code
            for code in range(0x20000)
            if unicodedata.category(chr(code)) in ("Mn", "Mc")
        ]
    ] = True
    uppercase = np.flatnonzero(np.char.isupper(table.view("U1")))
    table[uppercase] = [ord(chr(code).lower()[0]) for code in uppercase]
    return table * is_word_char


def to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
