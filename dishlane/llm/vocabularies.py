"""Tokenizer wrappers that also expose the raw bytes of each token."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from dishlane.llm.arrays import (
    as_binary,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from dishlane.llm.tokens import Encoder, token_bytes
from dishlane.sources import storage

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class ByteLevelVocabulary:
    """A byte-level tokenizer from the ``tokenizers`` library that treats special token strings as plain text."""

    def __init__(self, definition: bytes) -> None:
        config = json.loads(definition) | {"added_tokens": []}
        bytes_by_id = {
            token_id: token_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        self._encoder = Encoder(json.dumps(config))
        self.spellings = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
        )
        self.restarts_at_words = self._encoder.restarts_at_words

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        return self._encoder.encode(texts)


class SentencePieceVocabulary:
    """A SentencePiece model that adds a prefix space. Input texts must already include that space."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        piece_bytes = list(map(self._spelling, range(len(self._processor))))
        self.spellings = pa.array(piece_bytes)
        self.restarts_at_words = not any(
            map(re.compile(rb"[^ ] |\n").search, piece_bytes)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text.

        If no piece spans the boundary between a word and the following space, each distinct word is encoded once.
        """
        content, sizes = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        if self.restarts_at_words:
            is_boundary[1:-1] = (content[:-1] != ord(" ")) & (content[1:] == ord(" "))
        is_boundary[lengths_to_offsets(sizes)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = as_binary(content, np.diff(boundaries)).dictionary_encode()

        encoded = self._encode_words(words.dictionary.cast(pa.string()).to_pylist())
        codes = words.indices.to_numpy()
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        lengths = np.fromiter(map(len, encoded), np.int64)
        words_per_text = np.diff(np.searchsorted(boundaries, lengths_to_offsets(sizes)))
        return ids[
            concat_ranges(lengths_to_offsets(lengths)[codes], lengths[codes])
        ], row_sums(lengths[codes], words_per_text)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words without their leading space, which the model adds back.

        A single space or a word with no leading space is prefixed with a newline to isolate it from the added space.
        """
        encoded = self._processor.encode([word[1:] for word in words], num_threads=1)
        n_prefix_tokens = len(self._processor.encode("\n"))
        for index, word in enumerate(words):
            if word[0] != " " or len(word) == 1:
                encoded[index] = self._processor.encode(f"\n{word}")[n_prefix_tokens:]
        return encoded

    def _spelling(self, token_id: int) -> bytes:
        piece = self._processor.id_to_piece(token_id)
        if self._processor.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_MARK, " ").encode()


Vocabulary = ByteLevelVocabulary | SentencePieceVocabulary


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of either a ``tokenizers`` JSON file or a SentencePiece model."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TokenizerFile:
        """Read from the driver's local file system, falling back to any file system that Spark supports."""
        content = (
            Path(path).read_bytes()
            if Path(path).is_file()
            else storage.read_bytes(spark, path)
        )
        return cls(content, path.endswith(".json"))


@lru_cache(maxsize=2)
def vocabulary_of(file: TokenizerFile) -> Vocabulary:
    """Return the tokenizer for a file, cached on the worker across tasks."""
    return (
        ByteLevelVocabulary(file.content)
        if file.is_json
        else SentencePieceVocabulary(file.content)
    )
