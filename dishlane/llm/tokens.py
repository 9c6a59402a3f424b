"""Encode whole documents to token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from array import array
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from dishlane.llm.arrays import (
    as_binary,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from dishlane.llm.words import to_numpy

# The byte-level pre-tokenization pattern, and the bytes that byte-level vocabularies map to themselves.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256))

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Words that repeat within a batch are cached for later batches. The cache is cleared once it exceeds this size.
_WORD_CACHE_SIZE = 250_000


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level BPE tokenizer always splits at the space before a word, on both sides of a newline before a word,
    and at a comma or period after a letter. Texts are split at these boundaries and each distinct word is encoded
    once. Short words made of one- and two-byte UTF-8 characters use ``tiktoken``, which applies the same merges with
    less overhead. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        config = json.loads(definition)
        self._merger = (
            _build_bpe_encoding(config) if _is_plain_byte_level(config) else None
        )

        special_lead_bytes = bytes(
            token["content"].encode()[0] for token in config["added_tokens"]
        )
        self._is_ordinary = re.compile(
            rb"[^\xe0-\xff%b]{1,64}" % re.escape(special_lead_bytes)
        ).fullmatch
        self._begins_word = np.arange(256) > ord(" ")
        self._begins_word[list(_UNICODE_SPACE_LEAD_BYTES + special_lead_bytes)] = False
        self._memo: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    @property
    def restarts_at_words(self) -> bool:
        return self._merger is not None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        content, sizes = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[lengths_to_offsets(sizes)] = True
        if self._merger:
            is_boundary[self._safe_cuts(content, begins_text=is_boundary)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = as_binary(content, np.diff(boundaries)).dictionary_encode()

        if len(self._memo) > _WORD_CACHE_SIZE:
            self._memo.clear()
        get_cached = self._memo.get
        codes = words.indices.to_numpy()
        distinct_words = zip(
            to_numpy(words.dictionary), (np.bincount(codes) > 1).tolist()
        )
        encoded = [
            get_cached(word) or self._encode_word(word, is_repeated)
            for word, is_repeated in distinct_words
        ]
        ids, lengths = from_binary(pa.array(encoded, pa.large_binary()), np.uint32)
        words_per_text = np.diff(np.searchsorted(boundaries, lengths_to_offsets(sizes)))
        return ids[
            concat_ranges(lengths_to_offsets(lengths)[codes], lengths[codes])
        ], row_sums(lengths[codes], words_per_text)

    def _safe_cuts(self, content: np.ndarray, begins_text: np.ndarray) -> np.ndarray:
        def find_separators_before_words(separator: str) -> np.ndarray:
            positions = np.flatnonzero(content[:-1] == ord(separator))
            return positions[
                self._begins_word[content[positions + 1]] & ~begins_text[positions + 1]
            ]

        spaces = find_separators_before_words(" ")
        newlines = find_separators_before_words("\n")
        punctuation = np.flatnonzero((content == ord(",")) | (content == ord(".")))
        return np.concatenate(
            [
                spaces,
                newlines,
                newlines + 1,
                punctuation[_IS_ASCII_LETTER[content[punctuation - 1]]],
            ]
        )

    def _encode_word(self, word: bytes, should_cache: bool) -> bytes:
        if not (self._merger and self._is_ordinary(word)):
            return array(
                "I", self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ).tobytes()
        ids = array("I", self._merger.encode_ordinary(word.decode())).tobytes()
        if should_cache:
            self._memo[word] = ids
        return ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached on the worker across tasks."""
    return Encoder(definition)


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary entry to its raw bytes."""
    return token.translate(_OTHER_BYTES).encode("latin-1")


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer only splits on the standard pattern and applies BPE merges in token id order."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model.get("merges", [])]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and bool(merged_tokens)
        and all(
            model["vocab"].get(token) == rank
            for rank, token in enumerate(merged_tokens, 256)
        )
        and not any(
            added_token["lstrip"]
            or added_token["rstrip"]
            or set(added_token["content"]) & set(" \n,.")
            for added_token in config["added_tokens"]
        )
    )


def _build_bpe_encoding(config: dict) -> tiktoken.Encoding:
    model = config["model"]
    ranks = {
        token_bytes(token): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(model["merges"])
    }
    return tiktoken.Encoding(
        "byte-level", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
