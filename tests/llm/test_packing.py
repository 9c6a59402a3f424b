import itertools
import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dishlane.llm import queries
from dishlane.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    find_best_fit_subset,
    pack_chunks,
    plan_bins,
)
from dishlane.llm.tokens import Encoder
from dishlane.operators.frames import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import read_table_rows

CHARACTERS = " \n\r\t.,'<|a1Zé語🙂\x00\x1c\x85\xa0 　́"
FRAGMENTS = st.sampled_from(
    [*CHARACTERS, "  ", "\n\n", "'s", "word", "<|endoftext|>", "x" * 70]
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.resolve_tokenizer_path())


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (
        Path(queries.resolve_tokenizer_path()).with_name(request.param).read_text()
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS, max_size=20).map("".join) | st.text(max_size=20), max_size=8
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@given(st.lists(st.integers(1, 30), max_size=10), st.integers(0, 60))
def test_best_fit_subset_matches_brute_force(lengths, capacity):
    length_counts = Counter(lengths)
    selected = find_best_fit_subset(length_counts, sorted(length_counts), capacity)
    sums = {
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in itertools.combinations(lengths, size)
    }
    assert selected <= length_counts and sum(selected.elements()) == max(
        total for total in sums if total <= capacity
    )


def test_minimum_slack_uses_fewer_bins_than_first_fit_decreasing():
    assert sum(n_bins for _, n_bins in plan_bins(Counter([5, 4, 4, 3, 2, 2]), 10)) == 2


def test_plan_size_is_bounded_for_large_chunk_counts():
    histogram = {length: 10**12 // (length + 100) for length in range(1, 2049)}
    plan = list(plan_bins(histogram, 2048))
    assert len(plan) < 10_000
    assert (
        sum(n for _, n in plan)
        <= 1.0001 * sum(length * n for length, n in histogram.items()) / 2048
    )


def assert_packed_without_gaps(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    assert (
        len(sequence_lengths)
        <= math.ceil(sum(sequence_lengths.values()) / capacity) + 1
    )


def test_packed_sequences_contain_exactly_the_input_tokens(spark, tokenizer):
    rng = random.Random(3)
    rows = [(n, generate_prose(rng, rng.choice([2, 5, 9, 40]))) for n in range(200)] + [
        (n, "one") for n in range(200, 300)
    ]
    rows += [
        (300, " a" * 63),
        (301, " a" * 64),
        (302, " a" * 127),
        (303, generate_prose(rng, 30_000)),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "ids")
    chunks = tokenize_and_chunk(docs, queries.resolve_tokenizer_path(), 64, id_bytes=2)
    packed = pack_chunks(with_conflicting_columns(chunks, "offset", "count"), 64)
    packed_rows = packed.collect()
    assert_packed_without_gaps(packed_rows, 64)
    assert {chunk["count"] for chunk in packed_rows} == {"own count"}

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u2")
        for row in assemble_sequences(packed).collect()
    }
    actual = [
        (
            *chunk[:3],
            tuple(sequences[chunk.sequence_id][chunk.offset :][: chunk.length]),
        )
        for chunk in packed_rows
    ]
    expected = []
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        bounds = [0, *reversed(range(len(ids), 0, -64))]
        expected += [
            (doc_id, n, start, ids[start:end])
            for n, (start, end) in enumerate(itertools.pairwise(bounds))
        ]
    assert Counter(actual) == Counter(expected)


def test_query_returns_checksum_for_each_chunk(spark, tiny_dir, tokenizer):
    chunks = queries.sequence_packing(spark, tiny_dir).collect()
    docs = read_table_rows(tiny_dir, "documents")
    ids = {
        doc["doc_id"]: np.array([*tokenizer.encode(doc["text"]).ids, 0], "<u4")
        for doc in docs
    }
    assert_packed_without_gaps(chunks, 2048)
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))
    assert all(
        chunk.ids_crc32 == zlib.crc32(ids[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                make_documents_df(spark, []), queries.resolve_tokenizer_path()
            )
        ).collect()
        == []
    )


def test_rejects_oversized_chunks_and_token_id_overflow(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_chunks(
            create_literal_table(
                spark, [(1, 0, 9)], "doc_id bigint, piece int, length bigint"
            ),
            8,
        )
    with pytest.raises(ValueError, match="do not fit in 1 bytes"):
        tokenize_and_chunk(
            make_documents_df(spark, []), queries.resolve_tokenizer_path(), id_bytes=1
        )
