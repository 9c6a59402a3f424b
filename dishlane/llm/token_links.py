"""Map tokens between two tokenizers using the links in a corpus's alignments.

A link is an A token and a B token that end at the same byte: the last token on each side of a group. Mapping each
B token to its most frequently linked A token transfers a model's predictions from one vocabulary to the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishlane.llm.alignment import TOKEN_TYPE, is_last_in_side
from dishlane.llm.arrays import (
    as_lists,
    bounded_slices,
    from_binary,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    sum_by_key,
)
from dishlane.llm.documents import SLICE_BYTES, Columns, map_batches
from dishlane.llm.vocabularies import TokenizerFile, vocabulary_of
from dishlane.llm.words import to_numpy

_SUMMARY_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def count_links(alignments: DataFrame) -> DataFrame:
    """Return the ``count`` of each linked ``a_id``, ``b_id`` pair in ``alignments``, including duplicate rows.

    ``is_best`` flags the A token most frequently linked with each ``b_id``. All tied tokens are flagged.

    One token in a link is always a suffix of the other, so the row count is roughly bounded by the size of the two
    vocabularies in bytes, regardless of corpus size. Each task pre-aggregates its links before the shuffle.
    """
    partial_counts = map_batches(
        alignments.select("groups"), _count_pairs, "a_id int, b_id int, count bigint"
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def summarize_alignments(alignments: DataFrame, links: DataFrame) -> DataFrame:
    """Compute summary statistics for each alignment row.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links flagged as
    best), ``count_sum`` (the sum of the links' counts) and ``groups_sha256`` (the digest of the groups serialized as
    ``1,2|7;3|8,9``).

    ``links`` comes from :func:`count_links`, which bounds its size, and is sent to every task. Missing pairs count
    as 0. A document without tokens gets zeros and an empty digest. Other columns are ignored.
    """
    a_ids, b_ids, counts, is_best = map(
        to_numpy, links.select("a_id", "b_id", "count", "is_best").toArrow().columns
    )
    summarize = partial(
        _summarize_batches,
        _pack_pairs(a_ids, b_ids),
        np.append(counts, 0),
        np.append(is_best, False),
    )
    numeric_fields = ", ".join(
        f"{name} bigint" for name in ("doc_id", *_SUMMARY_COLUMNS)
    )
    return map_batches(
        alignments.select("doc_id", "groups"),
        summarize,
        f"{numeric_fields}, groups_sha256 string",
    )


def locate_links(alignments: DataFrame, a_file: str) -> DataFrame:
    """Return one row per ``doc_id`` and zero-based ``group``, with its linked ``a_id`` and ``b_id`` and its offsets.

    A group spans the half-open range ``[a_start, a_end)`` of the document's A tokens, ``[b_start, b_end)`` of its B
    tokens and ``[byte_start, byte_end)`` of its UTF-8 text, excluding the added prefix space. At the end of a group,
    both models have consumed the same bytes, so their predictions can be compared there.

    ``a_file`` is the path of the alignments' tokenizer A. No shuffle is needed. Every row is processed, regardless of
    length and including null or duplicate ids. A document without tokens yields no rows. Other columns are ignored.
    """
    span_fields = ", ".join(
        f"{unit}_{bound} bigint"
        for unit in ("a", "b", "byte")
        for bound in ("start", "end")
    )
    locate = partial(
        _locate_links_in_batches, TokenizerFile.read(alignments.sparkSession, a_file)
    )
    schema = f"doc_id bigint, `group` int, a_id int, b_id int, {span_fields}"
    return map_batches(alignments.select("doc_id", "groups"), locate, schema)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[rows]
            for rows in bounded_slices(
                pc.binary_length(batch["groups"]).to_numpy(), SLICE_BYTES
            )
        )


def _pack_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _extract_linked_pairs(tokens: np.ndarray) -> np.ndarray:
    return _pack_pairs(*(tokens[is_last_in_side(tokens)] >> 1).reshape(-1, 2).T)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    pairs = np.zeros(0, np.int64)
    counts = np.zeros(0, np.int64)
    for alignments in _slice_batches(batches):
        links = _extract_linked_pairs(from_binary(alignments["groups"], TOKEN_TYPE)[0])
        pairs, counts = sum_by_key(
            np.concatenate([pairs, links]),
            np.concatenate([counts, np.ones_like(links)]),
        )
    yield {"a_id": pairs >> 32, "b_id": pairs.astype(np.int32), "count": counts}


def _summarize_batches(
    pairs: np.ndarray,
    counts: np.ndarray,
    is_best: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for alignments in _slice_batches(batches):
        tokens, n_tokens = from_binary(alignments["groups"], TOKEN_TYPE)
        pair_indices = (
            pc.index_in(_extract_linked_pairs(tokens), pa.array(pairs))
            .fill_null(len(pairs))
            .to_numpy()
        )
        n_b = row_sums(tokens & 1 == 1, n_tokens)
        n_groups = row_sums(is_last_in_side(tokens), n_tokens) // 2
        yield {
            "doc_id": alignments["doc_id"],
            "n_a": n_tokens - n_b,
            "n_b": n_b,
            "n_groups": n_groups,
            "n_links": n_groups,
            "n_best": row_sums(is_best[pair_indices], n_groups),
            "count_sum": row_sums(counts[pair_indices], n_groups),
            "groups_sha256": [
                sha256(text[:-1]).hexdigest() if text else ""
                for text in _serialize_groups(tokens, n_tokens)
            ],
        }


def _locate_links_in_batches(
    a_file: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    token_lengths = pc.binary_length(vocabulary_of(a_file).spellings).to_numpy()
    for alignments in _slice_batches(batches):
        tokens, n_tokens = from_binary(alignments["groups"], TOKEN_TYPE)
        is_last = is_last_in_side(tokens)
        a_ids, b_ids = (tokens[is_last] >> 1).reshape(-1, 2).T
        n_a, n_b = np.diff(np.flatnonzero(is_last), prepend=-1).reshape(-1, 2).T
        n_bytes = row_sums(token_lengths[tokens[tokens & 1 == 0] >> 1], n_a)
        n_groups = row_sums(is_last, n_tokens) // 2

        group_indices = concat_ranges(0, n_groups)
        links = {
            "doc_id": alignments["doc_id"].take(row_indices(n_groups)),
            "group": group_indices,
            "a_id": a_ids,
            "b_id": b_ids,
        }
        for unit, sizes in (
            ("a", n_a),
            ("b", n_b),
            ("byte", n_bytes - (group_indices == 0)),
        ):
            offsets = lengths_to_offsets(sizes)[:-1]
            starts = offsets - offsets[np.arange(len(group_indices)) - group_indices]
            links |= {f"{unit}_start": starts, f"{unit}_end": starts + sizes}
        yield links


def _serialize_groups(tokens: np.ndarray, n_tokens: np.ndarray) -> list[bytes]:
    """Serialize each document's ids, each followed by ``,``, or by ``|`` or ``;`` if it ends a group's A or B side."""
    encoded = pa.array(2 * tokens + is_last_in_side(tokens)).dictionary_encode()
    ids, flags = np.divmod(encoded.dictionary.to_numpy(), 4)
    serialized = pc.binary_join_element_wise(
        pa.array(ids).cast(pa.string()), pa.array(",|,;").take(flags), ""
    )
    return (
        pc.binary_join(as_lists(serialized.take(encoded.indices), n_tokens), "")
        .cast(pa.binary())
        .to_pylist()
    )
