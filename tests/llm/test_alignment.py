import random
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dishlane.llm import queries
from dishlane.llm.alignment import (
    align_tokenizers,
    compose,
    empty_fragment,
    unpack_groups,
)
from dishlane.llm.token_links import count_links, locate_links, summarize_alignments
from dishlane.operators.frames import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_table_rows, write_parquet

TOKENIZER_FILES = queries.resolve_tokenizer_path(), queries.resolve_tokenizer_path(
    name=queries.PIECE_TOKENIZER_FILE
)
PARTS_SCHEMA = (
    "a_prefix binary, b_prefix binary, groups binary, a_suffix binary, b_suffix binary"
)
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\0",
    "the",
    "'s",
    "'",
]
EDGE_CASE_FRAGMENTS += [
    "Unbelievable",
    "2024",
    "...",
    ",",
    "é",
    "麺類",
    "か",
    "🙂",
    "ﬁ",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "{",
]


@cache
def tokenizers():
    tokenizer_a = Tokenizer.from_file(TOKENIZER_FILES[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=TOKENIZER_FILES[1])


def expected_token_groups(text):
    """Encode the full text with tokenizers A and B and return their token IDs for each aligned group."""
    if not text or "▁" in text:
        return []
    tokenizer_a, tokenizer_b = tokenizers()
    a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    b_lengths = [
        (
            1
            if tokenizer_b.is_byte(n)
            else len(tokenizer_b.id_to_piece(n).replace("▁", " ").encode())
        )
        for n in b_ids
    ]
    a_ids = a_encoding.ids
    token_lengths = (map(len, a_encoding.tokens), b_lengths)
    a_index, b_index = (
        {end: n for n, end in enumerate(accumulate(lengths, initial=0))}
        for lengths in token_lengths
    )
    boundaries = sorted(a_index.keys() & b_index.keys())
    return [
        (a_ids[a_index[start] : a_index[end]], b_ids[b_index[start] : b_index[end]])
        for start, end in pairwise(boundaries)
    ]


def pack_token_groups(*groups):
    tokens = [
        2 * token_id + side
        for group in groups
        for side, ids in enumerate(group)
        for token_id in ids
    ]
    return b"".join(token.to_bytes(4, "little") for token in tokens)


def report_by_brute_force(rows):
    groups_per_doc = [expected_token_groups(text) for _, text in rows]
    link_counts = Counter(
        (a[-1], b[-1]) for groups in groups_per_doc for a, b in groups
    )
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    def summarize_document(groups):
        links = [(link_counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
        )
        totals = sum(count == max_count for count, max_count in links), sum(
            count for count, _ in links
        )
        return *sizes, *totals, serialized and sha256(serialized.encode()).hexdigest()

    return [
        (doc_id, *summarize_document(groups))
        for (doc_id, _), groups in zip(rows, groups_per_doc)
    ]


@pytest.mark.parametrize(("chunk_bytes", "fan_in"), [(10_000, 8), (1, 16), (13, 2)])
def test_alignment_matches_full_text_for_any_chunk_size_and_fan_in(
    spark, chunk_bytes, fan_in
):
    rng = random.Random(28)
    rows = [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30))))
        for n in range(400)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        (500, "x" * 150),
        (501, "words before the mark ▁ and words after it"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "row", "chunk", "groups"
    )
    expected = [
        (doc_id, [{"a_ids": a, "b_ids": b} for a, b in expected_token_groups(text)])
        for doc_id, text in rows
    ]
    assert_rows(
        unpack_groups(align_tokenizers(docs, *TOKENIZER_FILES, chunk_bytes, fan_in)),
        expected,
    )


def test_locate_links_returns_token_and_byte_spans(spark):
    rng = random.Random(34)
    rows = [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30))))
        for n in range(100)
    ]
    rows += [*EDGE_CASE_ROWS, (9005, generate_prose(rng, 8_000, "de"))]
    expected = []
    for doc_id, text in rows:
        a_end = b_end = byte_end = 0
        for group_index, (a, b) in enumerate(expected_token_groups(text)):
            n_bytes = sum(len(tokenizers()[0].id_to_token(token)) for token in a) - (
                group_index == 0
            )
            spans = (
                a_end,
                a_end + len(a),
                b_end,
                b_end + len(b),
                byte_end,
                byte_end + n_bytes,
            )
            expected.append((doc_id, group_index, a[-1], b[-1], *spans))
            a_end, b_end, byte_end = spans[1::2]
        assert byte_end == len((text or "").encode())
    alignments = with_conflicting_columns(
        align_tokenizers(make_documents_df(spark, rows), *TOKENIZER_FILES),
        "group",
        "a_id",
    )
    assert_rows(locate_links(alignments, TOKENIZER_FILES[0]), expected)


@pytest.mark.parametrize("rows", [[], [(1, b"")]])
def test_locate_links_returns_no_rows_without_tokens(spark, rows):
    assert_rows(
        locate_links(
            create_literal_table(spark, rows, "doc_id bigint, groups binary"),
            TOKENIZER_FILES[0],
        ),
        [],
    )


def test_fragments_form_a_monoid(spark):
    rng = random.Random(29)

    def make_fragment():
        has_cut = rng.random() < 0.5
        parts = [rng.randbytes(rng.randrange(3)) for _ in range(5)]
        return (
            rng.random() < 0.9,
            has_cut,
            *parts[:2],
            *[part * has_cut for part in parts[2:]],
        )

    schema = ", ".join(
        f"{name} struct<is_exact boolean, has_cut boolean, {PARTS_SCHEMA}>"
        for name in "xyz"
    )
    triples = create_literal_table(
        spark,
        [(make_fragment(), make_fragment(), make_fragment()) for _ in range(200)],
        schema,
    )
    x, y, z = map(F.col, "xyz")
    is_associative = compose(compose(x, y), z) == compose(x, compose(y, z))
    has_identity = (compose(x, empty_fragment()) == x) & (
        compose(empty_fragment(), x) == x
    )
    assert triples.filter(is_associative & has_identity).count() == 200


def test_tied_links_are_all_marked_best_and_unseen_links_count_as_zero(spark):
    def make_alignments_df(*rows):
        return with_conflicting_columns(
            create_literal_table(
                spark, enumerate(rows), "doc_id bigint, groups binary"
            ),
            "count",
        )

    links = count_links(
        make_alignments_df(
            *[pack_token_groups(([1, 2], [7]), ([3], [8, 7]))] * 2,
            pack_token_groups(([4], [7])),
        )
    )
    assert_rows(links, [(2, 7, 2, True), (3, 7, 2, True), (4, 7, 1, False)])
    new_alignments = make_alignments_df(
        pack_token_groups(([1, 3], [7]), ([4], [7]), ([5], [6, 7])), b""
    )
    expected = [
        (0, 4, 4, 3, 3, 1, 3, sha256(b"1,3|7;4|7;5|6,7").hexdigest()),
        (1, 0, 0, 0, 0, 0, 0, ""),
    ]
    assert_rows(summarize_alignments(new_alignments, links), expected)


@pytest.mark.parametrize("is_empty", [False, True])
def test_alignment_query_matches_brute_force(spark, tiny_dir, tmp_path, is_empty):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    rows = (
        []
        if is_empty
        else [
            *rows,
            *EDGE_CASE_ROWS,
            (9005, generate_prose(random.Random(30), 60_000, "fr")),
        ]
    )
    write_parquet(
        tmp_path / "documents.parquet",
        rows,
        StructType.fromDDL("doc_id bigint, text string"),
    )
    assert_rows(
        queries.tokenizer_alignment(spark, str(tmp_path)), report_by_brute_force(rows)
    )
