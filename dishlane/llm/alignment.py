"""Align the tokens that two tokenizers, A and B, produce for the same text.

A shared boundary (a *cut*) is a byte offset where both an A token and a B token end. These boundaries split the text
into groups, the smallest spans that both tokenizers cover with complete tokens. A chunk is any byte range of the text.
The tokens that end in a chunk form a *fragment* with three parts:

- an open prefix, up to the first shared boundary, which completes a group that may have started in an earlier chunk;
- the closed groups between shared boundaries;
- an open suffix, after the last shared boundary, which starts a group that a later chunk completes.

A chunk with no shared boundary has only a prefix. Composing two fragments joins the suffix of the first to the prefix
of the second. Composition is associative, with the empty chunk as its identity, so the chunks of a long document are
tokenized in separate tasks and merged with a tree aggregation.

Tokens are packed as little-endian 32-bit integers: ``2 * id`` for A and ``2 * id + 1`` for B. A group stores its A
tokens followed by its B tokens. It has at least one of each, so consecutive groups need no delimiter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlane.llm.arrays import (
    as_binary,
    as_lists,
    from_binary,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    run_starts,
)
from dishlane.llm.documents import Columns, map_slices, map_texts
from dishlane.llm.vocabularies import TokenizerFile, vocabulary_of
from dishlane.llm.words import to_numpy
from dishlane.operators.frames import repartition_for_fanout
from dishlane.runtime import materialize_packed, distribute_package

CHUNK_BYTES = 1 << 15
FAN_IN = 8

TOKEN_TYPE = np.dtype("<u4")

# The two encodings and their offsets use about 60 times as much memory as the input text.
_SLICE_BYTES = 1 << 19

_FRAGMENT_PARTS = ("a_prefix", "b_prefix", "groups", "a_suffix", "b_suffix")
_FRAGMENT_SCHEMA = ", ".join(
    [
        "is_exact boolean, has_cut boolean",
        *(f"{name} binary" for name in _FRAGMENT_PARTS),
    ]
)
_CHUNK_KEY_SCHEMA = "doc_id bigint, row bigint, chunk int"

# Both tokenizer types can safely restart at a line feed or single space that is not followed by whitespace.
# The byte sequences in the lookahead are the UTF-8 prefixes of Unicode whitespace characters.
_SAFE_BOUNDARY_PATTERN = re.compile(
    rb"(?:\n|(?<! ) )(?!\Z|[\x00-\x20]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe1\xa0\x8e|\xe2[\x80\x81]|\xe3\x80\x80)"
)

_TokenizerFiles = tuple[TokenizerFile, TokenizerFile]


class _Tokens(NamedTuple):
    """One tokenizer's output for a batch of chunks: the ID, chunk index and end offset of each token."""

    ids: np.ndarray
    chunks: np.ndarray
    ends: np.ndarray


def align_tokenizers(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    chunk_bytes: int = CHUNK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and packed ``groups``; see :func:`unpack_groups`.

    Both tokenizers encode the full text with a leading space and no truncation. Special token strings are treated
    as plain text.

    ``groups`` is empty if the text is null or empty, or if either tokenizer does not round-trip it exactly.
    Rows with null or duplicate IDs are kept. Other columns are ignored. Empty input produces an empty result.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError(
            f"Need chunk_bytes >= 1 and fan_in >= 2, not {chunk_bytes} and {fan_in}"
        )
    files = TokenizerFile.read(docs.sparkSession, a_file), TokenizerFile.read(
        docs.sparkSession, b_file
    )
    prefixed_text = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias(
        "text"
    )
    is_long = F.coalesce(F.octet_length("text") >= chunk_bytes, F.lit(False))

    def tokenize_chunks(chunks: DataFrame) -> DataFrame:
        return map_texts(
            chunks,
            partial(_build_fragments, files),
            f"{_CHUNK_KEY_SCHEMA}, {_FRAGMENT_SCHEMA}",
            _SLICE_BYTES,
        )

    single_chunk_columns = [
        F.lit(0).alias(name) for name in ("row", "chunk", "n_before", "n_after")
    ]
    short_doc_fragments = tokenize_chunks(
        docs.filter(~is_long).select("doc_id", prefixed_text, *single_chunk_columns)
    )

    long_docs = docs.filter(is_long).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), prefixed_text
    )
    schema = f"{_CHUNK_KEY_SCHEMA}, text string, n_before int, n_after int"
    chunks = materialize_packed(
        map_slices(long_docs, partial(_split_into_chunks, files, chunk_bytes), schema)
    )
    (last_chunk,) = chunks.agg(F.max("chunk")).first()
    long_doc_fragments = tokenize_chunks(repartition_for_fanout(chunks, "row", "chunk"))
    while last_chunk:
        long_doc_fragments = _merge_adjacent_fragments(long_doc_fragments, fan_in)
        last_chunk = last_chunk // fan_in
    return _finalize_fragments(short_doc_fragments.unionByName(long_doc_fragments))


def unpack_groups(alignments: DataFrame) -> DataFrame:
    """Decode the packed ``groups`` column into an array of structs with ``a_ids`` and ``b_ids``."""
    distribute_package(alignments.sparkSession)
    unpack_udf = F.arrow_udf(
        _unpack_group_array, "array<struct<a_ids: array<int>, b_ids: array<int>>>"
    )
    return alignments.withColumn("groups", unpack_udf("groups"))


def _unpack_group_array(groups: pa.Array) -> pa.Array:
    tokens, counts = from_binary(groups, TOKEN_TYPE)
    runs = as_lists(
        (tokens >> 1).astype(np.int32),
        np.diff(run_starts(tokens & 1), append=len(tokens)),
    )
    ids_by_side = [runs.take(np.arange(side, len(runs), 2)) for side in (0, 1)]
    return as_lists(
        pa.StructArray.from_arrays(ids_by_side, ["a_ids", "b_ids"]),
        row_sums(is_last_in_side(tokens), counts) // 2,
    )


def is_last_in_side(tokens: np.ndarray) -> np.ndarray:
    """Return a mask of the last A token and last B token in each group. All groups must be complete."""
    return (tokens ^ np.roll(tokens, -1)) & 1 == 1


def empty_fragment() -> Column:
    """Return the identity element for :func:`compose`."""
    return F.struct(
        F.lit(True), F.lit(False), *[F.lit(b"")] * len(_FRAGMENT_PARTS)
    ).cast(f"struct<{_FRAGMENT_SCHEMA}>")


def compose(left: Column, right: Column) -> Column:
    """Merge the fragments of two adjacent chunks.

    Their open ends are concatenated. This closes a group only if both fragments contain a shared boundary.
    """
    empty_bytes = F.lit(b"")
    is_closed = left["has_cut"] & right["has_cut"]
    left_tails = [
        F.when(left["has_cut"], left[f"{side}_suffix"]).otherwise(
            left[f"{side}_prefix"]
        )
        for side in "ab"
    ]
    joined_by_side = {
        side: F.concat(left_tail, right[f"{side}_prefix"])
        for side, left_tail in zip("ab", left_tails)
    }
    spanning_group = F.when(is_closed, F.concat(*joined_by_side.values())).otherwise(
        empty_bytes
    )
    parts = {"groups": F.concat(left["groups"], spanning_group, right["groups"])}
    for side, joined in joined_by_side.items():
        prefix = f"{side}_prefix"
        suffix = f"{side}_suffix"
        parts[prefix] = F.when(left["has_cut"], left[prefix]).otherwise(joined)
        parts[suffix] = F.when(left["has_cut"] & ~right["has_cut"], joined).otherwise(
            right[suffix]
        )
    return F.struct(
        (left["is_exact"] & right["is_exact"]).alias("is_exact"),
        (left["has_cut"] | right["has_cut"]).alias("has_cut"),
        *[parts[name].alias(name) for name in _FRAGMENT_PARTS],
    )


def _merge_adjacent_fragments(fragments: DataFrame, fan_in: int) -> DataFrame:
    """Run one level of the tree aggregation, merging every ``fan_in`` consecutive fragments of a document."""
    indexed_fragment = F.struct(
        "chunk", F.struct("is_exact", "has_cut", *_FRAGMENT_PARTS).alias("fragment")
    )
    composed = F.reduce(
        F.sort_array(F.collect_list(indexed_fragment))["fragment"],
        empty_fragment(),
        compose,
    )
    by_parent = fragments.groupBy(
        "doc_id", "row", F.floor(F.col("chunk") / fan_in).cast("int").alias("parent")
    )
    return by_parent.agg(composed.alias("fragment")).selectExpr(
        "doc_id", "row", "parent AS chunk", "fragment.*"
    )


def _finalize_fragments(fragments: DataFrame) -> DataFrame:
    """Convert each full-document fragment to packed groups.

    A document starts and ends on a shared boundary, so its prefix is the first group and its suffix is empty.
    """
    groups = F.when(
        F.col("is_exact"), F.concat("a_prefix", "b_prefix", "groups")
    ).otherwise(F.lit(b""))
    return fragments.select("doc_id", groups.alias("groups"))


def _split_into_chunks(
    files: _TokenizerFiles, chunk_bytes: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Split texts at multiples of ``chunk_bytes``, even in the middle of a word or character.

    Each chunk includes ``n_before`` and ``n_after`` bytes of context, up to the nearest boundaries where both
    tokenizers can safely restart. A span with no safe boundary is split at most once, because every chunk that
    overlaps it must tokenize the entire span.
    """
    for doc in (doc for batch in slices for doc in batch.to_pylist()):
        text_bytes = doc["text"].encode()
        can_restart = all(vocabulary_of(file).restarts_at_words for file in files)
        inner_boundaries = (
            [match.start() for match in _SAFE_BOUNDARY_PATTERN.finditer(text_bytes, 1)]
            if can_restart
            else []
        )
        safe_boundaries = np.array([0, *inner_boundaries, len(text_bytes)])
        split_offsets = np.arange(0, len(text_bytes), chunk_bytes)
        context_starts = safe_boundaries[
            np.searchsorted(safe_boundaries, split_offsets, side="right") - 1
        ]
        starts, context_starts = split_offsets[run_starts(context_starts)], np.unique(
            context_starts
        )
        ends = np.append(starts[1:], len(text_bytes))
        context_ends = safe_boundaries[np.searchsorted(safe_boundaries, ends)]
        yield {
            "doc_id": [doc["doc_id"]] * len(starts),
            "row": np.full(len(starts), doc["row"]),
            "chunk": np.arange(len(starts)),
            "text": [
                text_bytes[start:end]
                for start, end in zip(context_starts, context_ends)
            ],
            "n_before": starts - context_starts,
            "n_after": context_ends - ends,
        }


def _build_fragments(files: _TokenizerFiles, chunks: pa.RecordBatch) -> Columns:
    texts = chunks["text"].cast(pa.binary())
    vocabularies = list(map(vocabulary_of, files))
    encodings = [vocabulary.encode(texts) for vocabulary in vocabularies]
    is_exact = np.ones(len(chunks), bool)
    for vocabulary, (ids, counts) in zip(vocabularies, encodings):
        is_exact &= to_numpy(
            pc.equal(
                pc.binary_join(as_lists(vocabulary.spellings.take(ids), counts), b""),
                texts,
            )
        )

    # Offsets index into the concatenation of the texts that round-trip exactly, so they are comparable between A and B.
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() * is_exact)
    tokens_by_side = []
    starts = text_offsets[:-1] + chunks["n_before"].to_numpy()
    ends = text_offsets[1:] - chunks["n_after"].to_numpy()
    for vocabulary, (ids, counts) in zip(vocabularies, encodings):
        ids = ids[np.repeat(is_exact, counts)]
        chunk_indices = row_indices(counts * is_exact)
        token_ends = np.cumsum(
            pc.binary_length(vocabulary.spellings).to_numpy()[ids], dtype=np.int64
        )
        ends_in_chunk = (token_ends > starts[chunk_indices]) & (
            token_ends <= ends[chunk_indices]
        )
        tokens_by_side.append(
            _Tokens(
                ids[ends_in_chunk],
                chunk_indices[ends_in_chunk],
                token_ends[ends_in_chunk],
            )
        )
    key_columns = {name: chunks[name] for name in ("doc_id", "row", "chunk")}
    return {
        **key_columns,
        "is_exact": is_exact,
        **_split_at_shared_boundaries(*tokens_by_side, len(chunks)),
    }


def _split_at_shared_boundaries(a: _Tokens, b: _Tokens, n_chunks: int) -> Columns:
    """Split each chunk's tokens into runs at shared boundaries and return its prefix, closed groups and suffix."""
    run_sizes = []
    for side, other_side in ((a, b), (b, a)):
        is_boundary = np.isin(side.ends, other_side.ends, kind="table")
        n_runs = np.bincount(side.chunks[is_boundary], minlength=n_chunks) + 1
        run_sizes.append(
            np.bincount(
                lengths_to_offsets(is_boundary)[:-1] + side.chunks,
                minlength=n_runs.sum(),
            )
        )
    (a_sizes, b_sizes), tokens = run_sizes, np.empty(
        len(a.ids) + len(b.ids), TOKEN_TYPE
    )
    run_offsets = lengths_to_offsets(a_sizes + b_sizes)[:-1]
    tokens[concat_ranges(run_offsets, a_sizes)] = 2 * a.ids
    tokens[concat_ranges(run_offsets + a_sizes, b_sizes)] = 2 * b.ids + 1

    has_cut = n_runs > 1
    first_runs = lengths_to_offsets(n_runs)[:-1]
    last_runs = lengths_to_offsets(n_runs)[1:] - 1
    prefix_sizes = [sizes[first_runs] for sizes in run_sizes]
    suffix_sizes = [sizes[last_runs] * has_cut for sizes in run_sizes]
    n_closed_tokens = row_sums(a_sizes + b_sizes, n_runs) - sum(
        prefix_sizes + suffix_sizes
    )
    parts = as_binary(
        tokens, np.column_stack([*prefix_sizes, n_closed_tokens, *suffix_sizes]).ravel()
    )
    part_columns = {
        name: parts.take(np.arange(i, len(parts), len(_FRAGMENT_PARTS)))
        for i, name in enumerate(_FRAGMENT_PARTS)
    }
    return {"has_cut": has_cut, **part_columns}
