"""Group near-duplicate documents by SimHash (Charikar, 2002).

Each of the 64 fingerprint bits is a majority vote over a text's word shingle hashes, so similar texts have a small
Hamming distance. Fingerprints are deduplicated before comparison; :mod:`dishlane.llm.hamming` links the distinct ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dishlane.llm.arrays import row_sums
from dishlane.llm.components import connected_components
from dishlane.llm.documents import Columns, annotate, join_by_document_key, document_key
from dishlane.llm.hamming import BITS, TILE_ROWS, find_hamming_edges
from dishlane.operators.frames import filter_not_null, union_all
from dishlane.operators.joins import broadcast_if_small, lookup
from dishlane.runtime import materialize_packed, get_shuffle_partitions


@dataclass(frozen=True)
class SimHash:
    """SimHash over ``shingle_words``-grams, using XXH64 with ``seed``; ``radius`` is the maximum Hamming distance."""

    shingle_words: int = 3
    seed: int = 42
    radius: int = 3

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``fingerprint``, the SimHash of the full ``text`` as a signed 64-bit integer.

        Text is split on ASCII whitespace, and only A to Z are lowercased. Shingles are weighted by frequency, and a
        text shorter than the shingle size forms a single shingle. A bit is set if more than half of the hashes have it
        set, so a tie gives 0. Null, empty and blank texts have fingerprint 0.
        """
        return annotate(docs, self.fingerprints, "fingerprint bigint")

    def fingerprints(self, texts: pa.Array) -> Columns:
        text_hashes = [
            self._shingle_hashes(text.lower().split())
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        hashes = np.fromiter(chain.from_iterable(text_hashes), np.uint64)
        counts = np.fromiter(map(len, text_hashes), int)
        fingerprints = np.zeros(len(texts), np.uint64)
        for bit in range(BITS):
            fingerprints |= (2 * row_sums(hashes >> bit & 1, counts) > counts).astype(
                np.uint64
            ) << bit
        return {"fingerprint": fingerprints.view(np.int64)}

    def _shingle_hashes(self, words: list[bytes]) -> list[int]:
        shingles = zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words))))
        )
        return list(map(xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed)))


def simhash_components(
    docs: DataFrame, simhash: SimHash = SimHash(), tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Texts are never truncated, and
    the radius is inclusive. All rows are returned, including those with null or duplicate ids; ``component_id`` is
    null only if every id in the connected component is null. Other columns are ignored. Empty input returns no rows.
    """
    return _with_components(docs.select("doc_id", "text"), simhash, tile_rows)


def drop_simhash_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each of the :func:`simhash_components`.

    Null, empty and blank texts are duplicates of each other, and long texts are not truncated. Null ids sort last.
    All rows tied for a component's smallest id are kept, and rows with the same id in different components are handled
    independently. Kept rows are returned unchanged, with all their columns. Empty input returns no rows.
    """
    components = _with_components(
        docs.select("doc_id", "text", document_key()), simhash, TILE_ROWS
    )
    duplicates = components.filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    return join_by_document_key(docs, duplicates.select("key").distinct(), "left_anti")


def _with_components(docs: DataFrame, simhash: SimHash, tile_rows: int) -> DataFrame:
    """Replace ``text`` with ``fingerprint`` and ``component_id``."""
    # Salt the join key to avoid skew, so that no single task receives all duplicates of a text.
    salt = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()),
        F.lit(get_shuffle_partitions(docs.sparkSession)),
    )
    salted = materialize_packed(
        simhash.transform(docs).drop("text").withColumn("lane", salt)
    )
    agg_exprs = (
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.collect_set("lane").alias("lanes"),
    )
    fingerprints = materialize_packed(salted.groupBy("fingerprint").agg(*agg_exprs))

    components = connected_components(
        find_hamming_edges(fingerprints, simhash.radius, tile_rows)
    )
    components = broadcast_if_small(components.withColumnRenamed("node", "fingerprint"))
    duplicates = fingerprints.join(components, "fingerprint", "left").filter(
        "component IS NOT NULL OR copies > 1"
    )
    duplicates = materialize_packed(duplicates)
    linked = filter_not_null(duplicates, "component")
    component_dfs = [
        lookup(
            linked,
            linked.groupBy("component").agg(F.min("first_id").alias("component_id")),
            "component",
        ),
        duplicates.filter("component IS NULL").withColumn(
            "component_id", F.col("first_id")
        ),
    ]
    assignments = union_all(component_dfs).select(
        "fingerprint", F.explode("lanes").alias("lane"), "component_id"
    )
    joined = lookup(salted, assignments, ["fingerprint", "lane"])
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return joined.select(*docs.drop("text").columns, "fingerprint", component_id)
