"""Deobfuscate the words of a corpus using a character n-gram model trained on that corpus.

The n-gram counts grow with the corpus, so they are stored in a DataFrame. If it is small, every task gets a full copy.
Otherwise each block of documents lists the n-grams reachable in its lattices, and a join fetches only those counts.
Both strategies produce the same text. See :mod:`dishlane.llm.lattices` for the decoder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.llm.arrays import as_lists
from dishlane.llm.character_grams import GramCounts, count_grams, compute_gram_keys
from dishlane.llm.documents import (
    KEY_TYPE,
    Columns,
    annotate,
    join_by_document_key,
    document_key,
    map_batches,
    map_slices,
    map_texts,
)
from dishlane.llm.lattices import normalize_vocabulary, restore_texts
from dishlane.llm.words import EncodedWords, matches_pattern
from dishlane.operators.frames import repartition_for_fanout
from dishlane.operators.ranking import first_per_group
from dishlane.runtime import materialize

# A table of this many counts uses at most 50 MB per task.
MAX_BROADCAST_COUNTS = 2_000_000

_ALPHABETIC_WORD = r"^[\p{L}\p{M}]+$"
_KEYS_PER_BATCH = 1 << 22

_TextProcessor = Callable[[pa.Array], Columns]


@dataclass(frozen=True)
class CharacterModel:
    """N-gram ``counts`` by key (see :mod:`dishlane.llm.character_grams`), plus an in-memory ``shipped`` copy if small."""

    counts: DataFrame
    shipped: GramCounts | None

    @classmethod
    def fit(
        cls, docs: DataFrame, max_shipped: int = MAX_BROADCAST_COUNTS
    ) -> CharacterModel:
        """Fit the model by counting character n-grams in the alphabetic words of ``text``."""
        schema = "key bigint, count bigint"
        partial_counts = map_slices(
            docs.select("text"),
            lambda slices: count_grams(map(_count_alphabetic_words, slices)),
            schema,
        )
        counts = materialize(
            partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
        )
        if counts.count() > max_shipped:
            return cls(counts, None)
        return cls(
            counts,
            GramCounts.of(*(column.to_numpy() for column in counts.toArrow().columns)),
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``restored``, the most likely deobfuscation of the full ``text``, in lowercase.

        A null text gives an empty string. All rows are returned, including those with null or duplicate ids.
        """
        return self.annotate(
            docs, lambda restored: {"restored": restored}, "restored string"
        )

    def annotate(self, docs: DataFrame, work: _TextProcessor, schema: str) -> DataFrame:
        """Add or replace the columns that ``work`` computes from the restored texts."""
        if local_counts := self.shipped:
            return annotate(
                docs,
                lambda texts: work(restore_texts(texts, local_counts.costs)),
                schema,
            )
        block_schema = (
            f"documents array<{KEY_TYPE}>, texts array<string>, keys array<bigint>"
        )
        blocks = map_texts(
            docs.select(document_key(), "text"), _pack_block, block_schema
        )
        blocks = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        matched_counts = blocks.select("block", F.explode("keys").alias("key")).join(
            self.counts.hint("merge"), "key"
        )
        block_counts = (
            repartition_for_fanout(matched_counts, "block")
            .groupBy("block")
            .agg(F.collect_list(F.struct("key", "count")).alias("counts"))
        )
        blocks_with_counts = repartition_for_fanout(blocks.drop("keys"), "block").join(
            block_counts.hint("merge"), "block", "left"
        )
        results = map_batches(
            blocks_with_counts,
            partial(_restore_blocks, work),
            f"key {KEY_TYPE}, {schema}",
        )
        return join_by_document_key(docs, first_per_group(results, ["key"], ["key"]))


def _count_alphabetic_words(docs: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct alphabetic words and their frequencies."""
    words = EncodedWords.of(docs["text"])
    normalized = normalize_vocabulary(words.vocabulary).dictionary_encode()
    frequencies = np.bincount(
        normalized.indices.to_numpy()[words.codes], minlength=len(normalized.dictionary)
    )
    is_alphabetic = matches_pattern(normalized.dictionary, _ALPHABETIC_WORD)
    return normalized.dictionary.filter(is_alphabetic), frequencies[is_alphabetic]


def _pack_block(docs: pa.RecordBatch) -> Columns:
    """Pack documents and their n-gram ``keys`` into one row. The decoder never prunes, so costs don't affect the keys."""
    unique_keys, key_buffer = np.zeros(0, np.uint64), []

    def record_keys(contexts: np.ndarray, codepoints: np.ndarray) -> np.ndarray:
        nonlocal unique_keys, key_buffer
        key_buffer.append(compute_gram_keys(contexts, codepoints).ravel())
        if sum(map(len, key_buffer)) + len(key_buffer) ** 2 > _KEYS_PER_BATCH:
            unique_keys, key_buffer = (
                np.unique(np.concatenate([unique_keys, *key_buffer])),
                [],
            )
        return np.zeros(len(codepoints))

    restore_texts(docs["text"], record_keys)
    columns = {"documents": docs["key"], "texts": docs["text"]}
    columns["keys"] = np.unique(np.concatenate([unique_keys, *key_buffer])).view(
        np.int64
    )
    return {name: as_lists(values, [len(values)]) for name, values in columns.items()}


def _restore_blocks(
    work: _TextProcessor, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        counts = GramCounts.of(
            *(field.to_numpy() for field in block["counts"].flatten().flatten())
        )
        yield {
            "key": block["documents"].flatten(),
            **work(restore_texts(block["texts"].flatten(), counts.costs)),
        }
