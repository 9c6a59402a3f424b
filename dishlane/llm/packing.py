"""Pack tokenized documents into fixed-capacity training sequences using the minimum bin slack heuristic.

Chunks of equal length are interchangeable, so bins are planned from the exact length histogram, which has at most
``capacity`` entries regardless of corpus size. Spark then assigns the chunks to their planned slots.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dishlane.functions.columns import named
from dishlane.llm.arrays import (
    as_binary,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)
from dishlane.llm.documents import Columns, map_texts, temp_column_name
from dishlane.llm.tokens import encoder_for
from dishlane.operators.joins import lookup
from dishlane.runtime import materialize, get_shuffle_partitions
from dishlane.sources import storage

DEFAULT_SEQUENCE_LENGTH = 2048

# The number of chunks of each length in a bin, and the number of bins that use this pattern.
PackingPattern = tuple[Counter[int], int]


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned integers of ``id_bytes`` bytes). Only a document's first chunk can be partial.

    A null or empty text yields one chunk containing ``end_id``. Every row is treated as a document, even if its id
    is null or duplicated. Other columns are ignored.
    """
    definition = _read_tokenizer_definition(docs.sparkSession, tokenizer_path)
    if max(encoder_for(definition).vocabulary_size - 1, end_id) >= 256**id_bytes:
        raise ValueError(f"The ids of {tokenizer_path} do not fit in {id_bytes} bytes")
    chunk_fn = partial(
        _chunk_batch,
        definition=definition,
        capacity=capacity,
        end_id=end_id,
        id_type=f"<u{id_bytes}",
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(docs.select("doc_id", "text"), chunk_fn, schema)


def _read_tokenizer_definition(spark: SparkSession, path: str) -> str:
    """Read the tokenizer JSON from the submitting machine, falling back to any file system that Spark supports."""
    return (
        Path(path).read_text("utf-8")
        if Path(path).is_file()
        else json.dumps(storage.read_json(spark, path))
    )


def _chunk_batch(
    docs: pa.RecordBatch, definition: str, capacity: int, end_id: int, id_type: str
) -> Columns:
    ids, counts = encoder_for(definition).encode(docs["text"])
    ids = np.insert(ids, lengths_to_offsets(counts)[1:], end_id)
    counts = counts + 1
    n_chunks = -(-counts // capacity)
    doc_idx = row_indices(n_chunks)
    chunk_idx = concat_ranges(0, n_chunks)
    ends = counts[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    return {
        "doc_id": docs["doc_id"].take(doc_idx),
        "piece": chunk_idx,
        "start": starts,
        "length": ends - starts,
        "ids": as_binary(ids.astype(id_type, copy=False), ends - starts),
    }


def pack_chunks(
    chunks: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence. Both start at 0 and leave no gaps.

    ``chunks`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass through;
    existing ``sequence_id`` and ``offset`` columns are replaced. Chunks of equal length are assigned in a
    deterministic pseudo-random order. Empty input returns no rows.
    """
    salt_col, base_rank_col, rank_col, slot_col = (temp_column_name() for _ in range(4))
    chunks = materialize(
        chunks.withColumn(
            salt_col,
            F.pmod(
                F.xxhash64("doc_id", "piece"),
                F.lit(get_shuffle_partitions(chunks.sparkSession)),
            ),
        )
    )
    # Salt the ranking window to avoid skew, since most chunks may have the same length.
    bucket_counts = materialize(chunks.groupBy("length", salt_col).count())
    histogram = dict(
        bucket_counts.groupBy("length").sum("count").limit(capacity + 1).collect()
    )
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    base_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_col)
    ) - F.col("count")
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", salt_col).orderBy("doc_id", "piece")
    )
    ranked = lookup(
        chunks,
        bucket_counts.select("length", salt_col, base_rank.alias(base_rank_col)),
        ["length", salt_col],
    )
    assigned = (
        ranked.withColumn(rank_col, F.col(base_rank_col) + rank_in_bucket - 1)
        .withColumn(
            slot_col,
            _build_slot_lookup(list(plan_bins(histogram, capacity)))(
                "length", rank_col
            ),
        )
        .withColumns(
            {name: F.col(slot_col)[name] for name in ("sequence_id", "offset")}
        )
    )
    return assigned.select(
        *map(named, chunks.drop(salt_col, "sequence_id", "offset").columns),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` in order and the ``doc_ids`` and ``lengths`` of its chunks."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length")))
    ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids")
    return packed.groupBy("sequence_id").agg(
        ids, chunks["doc_id"].alias("doc_ids"), chunks["length"].alias("lengths")
    )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Iterator[PackingPattern]:
    """Greedily fill each bin with the longest remaining chunk plus the chunks that minimize slack.

    Starting with the longest chunk saves the short ones for filling gaps. A pattern remains the best fit until its
    chunks run out, so it is applied to as many bins as possible at once.
    """
    available = Counter(histogram)
    lengths = sorted(+available)
    while lengths:
        longest = lengths[-1]
        available[longest] -= 1
        pattern = find_best_fit_subset(available, lengths, capacity - longest)
        available[longest] += 1
        pattern[longest] += 1
        n_bins = min(available[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            available[length] -= count * n_bins
            if not available[length]:
                lengths.remove(length)
        yield pattern, n_bins


def find_best_fit_subset(
    available: Mapping[int, int], lengths: list[int], capacity: int
) -> Counter[int]:
    """Return the subset of ``available`` chunks with the largest total length that does not exceed ``capacity``.

    Solves subset sum with a bitset in which bit ``s`` marks sum ``s`` as reachable. ``lengths`` must be sorted
    ascending. They are tried longest first, in groups of 1, 2, 4... copies, stopping early at an exact fit.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        remaining = min(available[length], capacity // length)
        count = 1
        while remaining:
            count = min(count, remaining)
            steps.append((reachable, length, count))
            reachable |= reachable << length * count & capacity_mask
            remaining, count = remaining - count, 2 * count
        if reachable >> capacity:
            break

    target_sum = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, count in reversed(steps):
        if not prev_reachable >> target_sum & 1:
            selected[length] += count
            target_sum -= length * count
    return selected


def _build_slot_lookup(patterns: list[PackingPattern]) -> Callable[[str, str], Column]:
    """Build a UDF that maps a chunk's length and its rank among chunks of that length to its planned slot."""
    runs, first_bin = [], 0
    for pattern, n_bins in patterns:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            runs.append((length, first_bin, offset, count, count * n_bins))
            offset += length * count
        first_bin += n_bins
    lengths, first_bins, first_offsets, chunks_per_bin, n_chunks = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    run_starts = lengths_to_offsets(n_chunks)

    def find_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        global_rank = (
            run_starts[np.searchsorted(lengths, length.to_numpy())] + rank.to_numpy()
        )
        run_idx = np.searchsorted(run_starts, global_rank, side="right") - 1
        bin_idx, rank_in_bin = np.divmod(
            global_rank - run_starts[run_idx], chunks_per_bin[run_idx]
        )
        slots = [
            first_bins[run_idx] + bin_idx,
            first_offsets[run_idx] + rank_in_bin * lengths[run_idx],
        ]
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    return F.arrow_udf(find_slot, "sequence_id bigint, offset bigint")
