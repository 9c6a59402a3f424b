import random
import re

import numpy as np
import pyarrow as pa
import pytest

from dishlane.llm import decontamination, queries
from dishlane.llm.decontamination import (
    GramIndex,
    MatchRule,
    CandidateFilter,
    drop_contaminated,
    find_leaks,
    is_contaminated,
)
from dishlane.operators.frames import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, read_table_rows


def folded(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(passages, text):
    """Return the minimum edit distance from any of the equal-length passages to any substring of the text."""
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    distances = np.zeros((len(passages), len(text) + 1), int)
    for column in np.array([list(map(ord, passage)) for passage in passages]).T:
        partial_costs = np.minimum(
            distances[:, :-1] + (code_points != column[:, None]), distances[:, 1:] + 1
        )
        distances = (
            np.minimum.accumulate(
                np.hstack([distances[:, :1] + 1, partial_costs]) - offsets, axis=1
            )
            + offsets
        )
    return distances.min()


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "q", "q" + text[position]])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize("max_hits", [1 << 19, 20])
@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(40, 7, 0.1, 4, 20)], ids=["default", "short"]
)
def test_filter_retains_every_full_alignment_match(monkeypatch, rule, max_hits):
    monkeypatch.setattr(decontamination, "_MAX_HITS", max_hits)
    rng = random.Random(7)
    items = [generate_prose(rng, n) for n in (2, 6, 9, 13, 22)] + ["ab " * 35]
    texts = []
    for _ in range(90):
        item = rng.choice(items)
        leak = apply_random_edits(
            rng,
            item[rng.choice([0, 0, len(item) // 4]) :],
            rng.randrange(len(item) // 8 + 1),
        )
        texts.append(
            f"{generate_prose(rng, rng.choice([0, 8]))} {leak} {generate_prose(rng, rng.choice([0, 8]))}"
        )

    expected = {}
    for item_id, item in enumerate(map(folded, items)):
        for width in {
            min(len(item), chars)
            for chars in (rule.passage_chars, rule.long_passage_chars)
        }:
            starts = [*range(0, len(item) - width, rule.stride), len(item) - width]
            passages = {item[start : start + width] for start in starts}
            for doc_id, text in enumerate(map(folded, texts)):
                edits = min_edit_distance(passages, text)
                if (
                    edits <= rule.edit_budget(width)
                    if width >= rule.min_chars
                    else f" {item} " in f" {text} "
                ):
                    expected[doc_id, item_id] = min(
                        edits, expected.get((doc_id, item_id), edits)
                    )
        item_words = item.split()
        for doc_id, text in enumerate(map(folded, texts)):
            if any(
                f" {' '.join(item_words[i : i + 13])} " in f" {text} "
                for i in range(len(item_words) - 12)
            ):
                expected[doc_id, item_id] = 0

    index = GramIndex(pa.array(range(len(items))), pa.array(items), rule)
    matches = pa.table(
        index.search(pa.record_batch({"key": range(len(texts)), "text": texts}))
    ).to_pandas()
    assert matches.groupby(["key", "item_id"])["edits"].min().to_dict() == expected
    candidate_filter = CandidateFilter(sum(map(len, items)), rule)
    for item in items:
        candidate_filter.add(pa.array([item]))
    candidates = candidate_filter.candidates(
        pa.record_batch(
            {
                "key": range(len(texts) + 1),
                "text": [*texts, generate_prose(rng, 99, "es")],
            }
        )
    )
    assert (
        {doc_id for doc_id, _ in expected}
        <= set(candidates["key"].to_pylist())
        <= set(range(len(texts)))
    )
    assert (
        20 < len(expected) < 80
        and max(expected.values()) >= rule.edit_budget(rule.passage_chars) - 1
    )


@pytest.mark.parametrize("block_chars", [10**6, 150])
def test_locates_leaks_and_keeps_clean_documents(spark, block_chars):
    rng = random.Random(8)
    first = " ".join(words(rng, 20))
    second = " ".join(words(rng, 40))
    long_text = generate_prose(rng, 200_000) + " 🙂 "
    items = [
        (1, first),
        (1, first),
        (2, second),
        (3, None),
        (4, ""),
        (5, "lone"),
        (None, generate_prose(rng, 30)),
    ]
    benchmark = create_literal_table(spark, items, "item_id bigint, text string")
    reformatted = first.upper().replace(" ", "!!\n")
    contaminated = [
        (1, long_text + first),
        (2, f"{reformatted} {second}"),
        (3, second[:150].rpartition(" ")[0]),
        (None, first),
    ]
    contaminated += [
        (5, first[:50]),
        (6, first[50:100]),
        *(row for row in EDGE_CASE_ROWS if row[1] == "lone"),
    ]
    clean = [
        (4, first[:40]),
        (4, first[40:80]),
        (1, generate_prose(rng, 50)),
        *(row for row in EDGE_CASE_ROWS if row[1] != "lone"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, contaminated + clean).coalesce(1), "key", "leaks"
    )

    annotated_rows = find_leaks(docs, benchmark, block_chars=block_chars).collect()
    leaks_by_doc = {
        row.doc_id: list(map(tuple, row.leaks)) for row in annotated_rows if row.leaks
    }
    assert leaks_by_doc.keys() == {1, 2, 3, 5, 6, 9004, None} and [
        leak[0] for leak in leaks_by_doc[3]
    ] == [2]
    assert leaks_by_doc[1] == [
        (1, len(long_text), len(long_text + first), 0, "passage")
    ]
    assert leaks_by_doc[2] == [
        (1, 0, len(reformatted), 0, "passage"),
        (2, len(reformatted) + 1, len(contaminated[1][1]), 0, "passage"),
    ]
    passthrough_values = ("own key", "own leaks", "own a.b")
    assert_rows(
        drop_contaminated(docs, benchmark, block_chars=block_chars),
        [(*row, *passthrough_values) for row in clean],
    )


def test_ten_blocks_find_same_leaks_with_one_corpus_scan(spark, monkeypatch):
    rng = random.Random(41)
    items = [generate_prose(rng, 30) for _ in range(20)]
    texts = [
        f"{generate_prose(rng, 50, 'fr')} {apply_random_edits(rng, item, 3)}"
        for item in items
    ]
    docs = make_documents_df(
        spark,
        list(enumerate(texts + [generate_prose(rng, 80, "fr") for _ in range(200)])),
    )
    benchmark = create_literal_table(
        spark, enumerate(items), "item_id bigint, text string"
    )
    single_block_df = find_leaks(docs, benchmark)
    map_texts = decontamination.map_texts
    rows_read = []

    def map_texts_spy(df, *args):
        rows_read.append(df.count())
        return map_texts(df, *args)

    monkeypatch.setattr(decontamination, "map_texts", map_texts_spy)
    assert_rows(
        find_leaks(docs, benchmark, block_chars=sum(map(len, items)) // 10 + 1),
        single_block_df,
    )
    assert rows_read == [220] + [20] * 10


def test_reports_common_phrase_without_dropping_documents(spark):
    rows = [(n, f"the end of story {n}") for n in range(11)] + [
        (n, "The quokka riddle") for n in range(20, 40)
    ]
    benchmark = create_literal_table(
        spark, [(1, "The"), (2, "quokka riddle?")], "item_id bigint, text string"
    )
    result = (
        find_leaks(make_documents_df(spark, rows), benchmark)
        .select(is_contaminated(), "leaks.kind")
        .distinct()
    )
    assert_rows(
        result, [(False, ["common phrase"]), (True, ["common phrase", "short item"])]
    )
    assert_rows(drop_contaminated(make_documents_df(spark, rows), benchmark), rows[:11])


def find_leak_rows(texts, items):
    index = GramIndex(pa.array(range(len(items))), pa.array(items), MatchRule())
    matches = pa.table(
        index.search(pa.record_batch({"key": range(len(texts)), "text": texts}))
    )
    return {
        tuple(row.values()) for row in matches.drop_columns("item_chars").to_pylist()
    }


def test_short_items_match_exactly_and_as_whole_words():
    texts = [
        "So: who WROTE  it?",
        "who wrote items",
        "who wrate it",
        "who wrote",
        "it",
        "",
        "Émile",
        "xémile",
    ]
    matches = find_leak_rows(texts, ["Who wrote it", "", "?", "émile", "who wrote it!"])
    assert matches == {(0, 0, 4, 17, 0), (0, 4, 4, 17, 0), (6, 3, 0, 5, 0)}
    assert find_leak_rows(["", "..."], ["émile"]) == set()


def test_finds_every_thirteen_word_excerpt():
    item_words = words(random.Random(9), 30) + list("abcdefghijklmnop")
    texts = [
        f"zzzzzzzz {' '.join(item_words[i : i + 13])} zzzzzzzz"
        for i in range(len(item_words) - 12)
    ]
    assert {
        leak[0]
        for leak in find_leak_rows(
            [*texts, " ".join(item_words[-12:])], [" ".join(item_words)]
        )
    } == set(range(len(texts)))


@pytest.mark.parametrize(
    "places", [range(5, 80, 14), range(32, 50, 3)], ids=["spread", "close"]
)
def test_six_edits_in_eighty_characters_are_allowed_at_every_offset(places):
    # Build a synthetic benchmark item and deliberately corrupted excerpts of it.
    item = "".join(random.Random(10).choices("abcdefghijklmnop", k=200))
    texts = [
        "".join("z" if n in places else item[offset + n] for n in range(80))
        for offset in range(121)
    ]
    assert {leak[0] for leak in find_leak_rows(texts, [item])} == set(range(121))


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "x" * 99)]), (EDGE_CASE_ROWS, [])]
)
def test_empty_tables(spark, rows, items):
    result = find_leaks(
        make_documents_df(spark, rows),
        create_literal_table(spark, items, "item_id bigint, text string"),
    )
    assert_rows(result, [(*row, []) for row in rows])


def test_rejects_error_rate_beyond_filter_guarantee():
    with pytest.raises(ValueError, match="need not share"):
        MatchRule(error_rate=0.2)


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, small_dir):
    items = [folded(row["text"]) for row in read_table_rows(small_dir, "benchmark")]
    texts = {
        row["doc_id"]: folded(row["text"])
        for row in read_table_rows(small_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_rows(queries.benchmark_leaks(spark, small_dir).drop("leaks"), expected)
