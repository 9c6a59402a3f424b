"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Shingles are weighted by frequency. Texts whose DartMinHash signatures match in a band share an LSH bucket, and two
texts in a bucket are linked if their exact similarity reaches the threshold. Classes are the connected components
of the resulting graph, so most pairwise comparisons can be skipped:

1. Exact duplicates are collapsed into one node.
2. Every node is compared with one pivot per bucket, the text with the most copies. That connects most of a class.
3. If a bucket still spans several components, the nodes outside the largest one are compared with all the others,
   in tiles of bounded size. No link between different components is missed, regardless of bucket size.

The links within each class can then be counted with :mod:`dishlane.llm.similar_sets`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dishlane.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    as_lists,
    from_binary,
    splitmix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)
from dishlane.llm.components import (
    connected_components,
    map_to_components,
    find_component_roots,
)
from dishlane.llm.dart_minhash import compute_signatures
from dishlane.llm.documents import (
    KEY_TYPE,
    Columns,
    join_by_document_key,
    document_key,
    map_batches,
    map_texts,
    temp_column_name,
)
from dishlane.llm.similar_sets import BLOCK_SETS, count_similar, count_overlaps
from dishlane.llm.words import EncodedWords, hash_strings, matches_pattern
from dishlane.operators.frames import filter_not_null, repartition_for_fanout, union_all
from dishlane.operators.joins import broadcast_if_small, lookup, sieved_lookup
from dishlane.operators.ranking import first_per_group
from dishlane.runtime import materialize_packed

# Target number of texts per block (one side of a tile); fewer if they exceed _TYPICAL_SHINGLE_COUNT shingles each.
BLOCK_TEXTS = 256
_TYPICAL_SHINGLE_COUNT = 1024

# Texts are shingled 256 at a time. The text index is packed into the top 8 bits of each hash, so one sort suffices.
_TEXT_BITS = 8
_HASH_BITS = 64 - _TEXT_BITS

# The scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
# The key.content value that marks a previous version of a text. It sorts after that of any current version.
_PREVIOUS_CONTENT_SENTINEL = 2**63 - 1
_MEMBERSHIP_EXPRS = (
    "key.doc_id",
    "keeper.doc_id AS class_id",
    "key != keeper AS is_duplicate",
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size, similarity threshold and LSH banding settings for near-duplicate detection.

    The default bands give 99.95% recall for pairs with a similarity of exactly 0.8, and 99.9996% at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 7


@dataclass(frozen=True)
class _SimilarityGraph:
    """The ``sketches`` of all rows, the distinct ``texts`` with their components, and the candidates' ``shingles``."""

    sketches: DataFrame
    texts: DataFrame
    shingles: DataFrame


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``class_id`` (the smallest id in its class) and ``is_duplicate``.

    Words are split on whitespace and lowercased; in scripts without spaces, each character is a word. A text shorter
    than a shingle becomes one shingle, so it matches only exact duplicates; null, empty and blank texts form one
    class. Texts are never truncated, and the similarity threshold is inclusive.

    Classes depend only on the text. Null ids sort last when choosing a class id, and duplicate rows get the same
    result. Other columns are ignored. Empty input returns no rows.
    """
    return _assign_representatives(
        _build_similarity_graph(
            docs.select(document_key(), "text"), similarity, block_texts
        )
    ).selectExpr(*_MEMBERSHIP_EXPRS)


def near_duplicate_links(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return :func:`near_duplicate_classes` with ``n_links``, the number of other rows similar to each document.

    Each exact copy or duplicate row counts as one link, and ``n_copies`` is the number of such links. Class
    membership is transitive, so a document with few links in a large class is dissimilar to most of its members.
    """
    graph = _build_similarity_graph(
        docs.select(document_key(), "text"), similarity, BLOCK_TEXTS
    )
    nodes = filter_not_null(graph.texts, "component").select(
        "node", F.col("component").alias("group"), "copies"
    )
    shingle_sets = graph.shingles.withColumnRenamed("shingles", "elements")
    texts = lookup(
        graph.texts,
        count_similar(nodes, shingle_sets, similarity.threshold, block_sets),
        "node",
    )
    n_copies = F.coalesce("copies", F.lit(1)) - 1
    counts = {
        "n_links": n_copies + F.coalesce("n_similar", F.lit(0)),
        "n_copies": n_copies,
    }
    return (
        _assign_representatives(replace(graph, texts=texts))
        .withColumns(counts)
        .selectExpr(*_MEMBERSHIP_EXPRS, *counts)
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_texts: int = BLOCK_TEXTS,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, from each of the :func:`near_duplicate_classes`.

    Cleaning can hide a duplicate by removing the content it shares with its original. To catch these, ``earlier`` may
    provide one previous ``text`` per ``doc_id``. A document is also dropped if its previous text is in the class
    of a smaller id.
    """
    versions = docs.select(document_key(), "text")
    key_col = temp_column_name()
    if earlier is not None:
        previous_key = F.struct("doc_id", F.lit(_PREVIOUS_CONTENT_SENTINEL)).cast(
            KEY_TYPE
        )
        versions = versions.union(
            filter_not_null(earlier, "doc_id").select(previous_key, "text")
        )
    assignments = materialize_packed(
        _assign_representatives(
            _build_similarity_graph(versions, similarity, block_texts)
        )
        .groupBy("key", "keeper")
        .count()
    )
    previous_duplicates = assignments.filter(
        _is_previous_version() & F.expr("key.doc_id != keeper.doc_id")
    ).selectExpr("key.doc_id AS hidden_id")
    current = assignments.filter(~_is_previous_version()).join(
        previous_duplicates, F.expr("key.doc_id = hidden_id"), "left"
    )
    flagged = current.selectExpr(
        "key", "count", "key = keeper AND hidden_id IS NULL AS stays"
    )
    duplicate_keys = materialize_packed(flagged.filter("NOT stays OR count > 1"))

    repeated_rows = join_by_document_key(
        docs, duplicate_keys.filter("stays").select("key"), "left_semi"
    ).withColumn(key_col, document_key())
    deduplicated = first_per_group(repeated_rows, [key_col], ["doc_id"]).drop(key_col)
    return join_by_document_key(docs, duplicate_keys.select("key"), "left_anti").union(
        deduplicated
    )


def _is_previous_version() -> Column:
    return F.col("key.content") == _PREVIOUS_CONTENT_SENTINEL


def _build_similarity_graph(
    docs: DataFrame, similarity: SimilaritySettings, block_texts: int
) -> _SimilarityGraph:
    """Build the similarity graph from ``key`` and ``text`` columns. Isolated nodes have a null ``component``."""
    schema = f"key {KEY_TYPE}, fingerprint binary, size bigint, buckets array<bigint>"
    sketches = materialize_packed(
        map_texts(docs, partial(_compute_sketches, similarity), schema)
    )
    # The top bits of a node id grow with its copy count, which makes the largest id a good pivot.
    node_id = (
        F.shiftleft(F.floor(F.log2("copies")), 56) + F.monotonically_increasing_id()
    )
    sketch_aggs = [F.first(name).alias(name) for name in ("size", "buckets")]
    distinct_texts = sketches.groupBy("fingerprint").agg(
        F.count("*").alias("copies"), _min_key().alias("key"), *sketch_aggs
    )
    texts = materialize_packed(distinct_texts.withColumn("node", node_id))

    edges, shingles = _build_edges(docs, texts, similarity, block_texts)
    components = broadcast_if_small(connected_components(edges))
    texts = materialize_packed(
        texts.select("fingerprint", "key", "node", "copies").join(
            components, "node", "left"
        )
    )
    return _SimilarityGraph(sketches, texts, shingles)


def _assign_representatives(graph: _SimilarityGraph) -> DataFrame:
    """Return each row's ``key`` and the key of its class representative (``keeper``).

    The columns joined from ``graph.texts`` are null for singleton classes.
    """
    linked = filter_not_null(graph.texts, "component")
    assignments = [
        lookup(
            linked,
            linked.groupBy("component").agg(_min_key().alias("keeper")),
            "component",
        ),
        graph.texts.filter("component IS NULL AND copies > 1").withColumn(
            "keeper", F.col("key")
        ),
    ]
    joined = graph.sketches.select("key", "fingerprint").join(
        union_all(assignments).drop("key"), "fingerprint", "left"
    )
    return joined.withColumn("keeper", F.coalesce("keeper", "key"))


def _min_key() -> Column:
    """Return an aggregate expression for the key with the smallest id, ordering null ids last."""
    return F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]


def _build_edges(
    docs: DataFrame, texts: DataFrame, similarity: SimilaritySettings, block_texts: int
) -> tuple[DataFrame, DataFrame]:
    """Return edges with the same connectivity as all similar pairs within buckets, and the candidates' shingles."""
    bucket_entries = texts.select(
        "node", "size", "key", F.explode("buckets").alias("bucket")
    )
    pivots = materialize_packed(
        bucket_entries.groupBy("bucket")
        .agg(_bucket_pivot().alias("pivot"))
        .filter(F.isnotnull("pivot"))
    )
    members = materialize_packed(bucket_entries.drop("key").join(pivots, "bucket"))
    non_pivots = members.filter("node != pivot")

    candidates = texts.select("key", "node").join(members, "node", "left_semi")
    candidates = first_per_group(
        sieved_lookup(docs, candidates, "key", "inner"), ["key"], ["key"]
    )
    build_shingles = partial(_build_shingle_sets, similarity)
    shingles = materialize_packed(
        map_texts(candidates, build_shingles, "node bigint, shingles binary")
    )

    def build_singleton_blocks(node: str) -> DataFrame:
        return shingles.select(
            F.col("node").alias(node),
            F.array(F.struct("node", "shingles")).alias(f"{node}_block"),
        )

    def compare(tiles: DataFrame) -> DataFrame:
        return map_batches(
            tiles,
            partial(_compare_tiles, similarity.threshold),
            "left bigint, right bigint",
        )

    pivot_pairs = non_pivots.select("node", "pivot").repartition("node").distinct()
    pivot_pairs = pivot_pairs.join(build_singleton_blocks("node"), "node").join(
        build_singleton_blocks("pivot"), "pivot"
    )
    components = connected_components(
        compare(
            pivot_pairs.select(F.array("node_block", "pivot_block").alias("blocks"))
        )
    )
    non_pivots = map_to_components(
        non_pivots.withColumn("component", F.col("node")), components, "component"
    )
    edges = components.toDF("left", "right").unionByName(
        compare(_build_unresolved_tiles(non_pivots, shingles, block_texts))
    )
    return edges, shingles


def _bucket_pivot() -> Column:
    """Return an aggregate expression for a bucket's largest node id.

    The result is null if the bucket holds a single text, or only one document's current and previous versions.
    """
    is_one_document = (
        (F.count("*") == 2)
        & (F.bit_xor(F.xxhash64("key.doc_id")) == 0)
        & F.bool_or(_is_previous_version())
    )
    return F.when((F.count("*") > 1) & ~is_one_document, F.max("node"))


def _build_unresolved_tiles(
    members: DataFrame, shingles: DataFrame, block_texts: int
) -> DataFrame:
    """Build tiles of one or two ``blocks`` that cover every cross-component pair within each bucket.

    A bucket's first blocks mix components and are paired with all its blocks. If the bucket needs more than one
    block, its largest component gets dedicated blocks, which are paired only with the mixed ones.
    """
    load = F.greatest(F.col("size") / _TYPICAL_SHINGLE_COUNT, F.lit(1)) / block_texts
    dedicated_load = F.when(F.sum("load") > 1, F.max("load")).otherwise(0)
    layouts = (
        members.groupBy("bucket", "component")
        .agg(F.sum(load).alias("load"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_components"),
            F.max_by("component", "load").alias("largest"),
            F.ceil(dedicated_load).alias("n_settled"),
            F.ceil(F.sum("load") - dedicated_load).alias("n_mixed"),
        )
        .filter("n_components > 1")
    )
    is_dedicated = (F.col("component") == F.col("largest")) & (F.col("n_settled") > 0)
    node_hash = F.xxhash64("node")
    n_mixed = F.col("n_mixed")
    block = F.when(is_dedicated, n_mixed + F.pmod(node_hash, "n_settled")).otherwise(
        F.pmod(node_hash, n_mixed)
    )
    n_partners = F.when(is_dedicated, n_mixed).otherwise(n_mixed + F.col("n_settled"))
    tile_blocks = (
        lookup(members, layouts, "bucket", "inner")
        .join(shingles, "node")
        .groupBy("bucket", block.alias("block"), n_partners.alias("n_partners"))
        .agg(
            F.collect_list(
                F.struct(F.col("component").alias("node"), "shingles")
            ).alias("texts")
        )
        .withColumn(
            "partner",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_partners") - 1)),
        )
        .select(
            "bucket", F.sort_array(F.array("block", "partner")).alias("tile"), "texts"
        )
    )
    return (
        repartition_for_fanout(tile_blocks, "bucket", "tile")
        .groupBy("bucket", "tile")
        .agg(F.collect_list("texts").alias("blocks"))
    )


def _compute_sketches(similarity: SimilaritySettings, docs: pa.RecordBatch) -> Columns:
    words, counts = _hash_words(docs["text"])
    n_hashes = similarity.bands * similarity.band_rows
    signatures = np.vstack(
        [
            compute_signatures(*sets, n_hashes)
            for sets in _weighted_shingles(words, counts, similarity.shingle_words)
        ]
    )
    buckets = (
        splitmix64(signatures ^ splitmix64(np.arange(n_hashes)))
        .reshape(-1, similarity.band_rows)
        .sum(axis=1)
    )
    return {
        "key": docs["key"],
        "fingerprint": pa.array(
            map(xxh3_128_digest, np.split(words, lengths_to_offsets(counts)[1:-1]))
        ),
        "size": counts,
        "buckets": as_lists(
            buckets.view(np.int64), np.full(len(docs), similarity.bands)
        ),
    }


def _build_shingle_sets(
    similarity: SimilaritySettings, docs: pa.RecordBatch
) -> Columns:
    """Build sets with one distinct element per shingle occurrence, reducing weighted Jaccard to plain Jaccard."""
    words, counts = _hash_words(docs["text"])
    occurrences = [
        np.repeat(shingles, weights)
        + concat_ranges(0, weights).astype(np.uint64) * GOLDEN_GAMMA
        for shingles, weights, _ in _weighted_shingles(
            words, counts, similarity.shingle_words
        )
    ]
    sizes = np.maximum(counts - similarity.shingle_words + 1, 1)
    return {
        "node": docs["node"],
        "shingles": as_binary(np.concatenate(occurrences), sizes),
    }


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if matches_pattern(texts, _UNSPACED_SCRIPT_PATTERN).any():
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    words = EncodedWords.of(texts)
    return hash_strings(pc.utf8_lower(words.vocabulary))[words.codes], words.counts


def _weighted_shingles(
    words: np.ndarray, counts: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each text's distinct shingles, their frequencies and the distinct shingle count, in batches of texts."""
    offsets = lengths_to_offsets(counts)
    for start in range(0, len(counts), 1 << _TEXT_BITS):
        lengths = counts[start : start + (1 << _TEXT_BITS)]
        padded_lengths = np.maximum(lengths, width)
        pad_positions = np.repeat(
            lengths_to_offsets(lengths)[1:], padded_lengths - lengths
        )
        padded = np.insert(
            words[offsets[start] : offsets[start + len(lengths)]], pad_positions, 0
        )
        window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for position in range(width):
            window_hashes = (
                window_hashes * GOLDEN_GAMMA
                + padded[position : position + len(window_hashes)]
            )
        sizes = padded_lengths - width + 1
        shingles = (
            splitmix64(
                window_hashes[
                    concat_ranges(lengths_to_offsets(padded_lengths)[:-1], sizes)
                ]
            )
            >> _TEXT_BITS
        )
        packed, weights = np.unique(
            row_indices(sizes).astype(np.uint64) << _HASH_BITS | shingles,
            return_counts=True,
        )
        yield packed & (1 << _HASH_BITS) - 1, weights, np.bincount(
            (packed >> _HASH_BITS).astype(np.int64)
        )


def _compare_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Compare each tile's first block with its last and yield only the edges needed to connect similar nodes."""
    for batch in batches:
        blocks = batch["blocks"].flatten()
        nodes, shingle_sets = blocks.flatten().flatten()
        nodes, (shingles, sizes) = nodes.to_numpy(), from_binary(
            shingle_sets, np.uint64
        )
        tile_offsets, block_offsets = (
            lengths_to_offsets(pc.list_value_length(level))
            for level in (batch["blocks"], blocks)
        )
        set_offsets = lengths_to_offsets(sizes)
        edges = [np.empty((2, 0), np.int64)]
        for first_block, end_block in zip(tile_offsets, tile_offsets[1:]):
            start, left_end, right_start, end = block_offsets[
                [first_block, first_block + 1, end_block - 1, end_block]
            ]
            tile = shingles[set_offsets[start] : set_offsets[end]]
            intersection_sizes = count_overlaps(
                tile, sizes[start:end], left_end - start, end - right_start
            )
            union_sizes = (
                sizes[start:left_end, None]
                + sizes[right_start:end]
                - intersection_sizes
            )
            left, right = np.nonzero(intersection_sizes / union_sizes >= threshold)
            roots = find_component_roots(left, right + right_start - start, end - start)
            edges.append([nodes[start:end], nodes[start + roots]])
        edges = np.hstack(edges)
        left, right = np.unique(edges[:, edges[0] != edges[1]], axis=1)
        yield {"left": left, "right": right}
