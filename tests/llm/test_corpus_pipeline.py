import random

import numpy as np
import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from dishlane.llm.queries import read_table, resolve_tokenizer_path
from dishlane.runtime import materialize_as_parquet
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, with_conflicting_columns
from tests.support import assert_rows, write_parquet

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, dropped_lines string"


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_tables(rows, items):
        rows = [(*row, None, None, "own score", "own lines") for row in rows]
        write_parquet(tmp_path / "documents.parquet", rows, StructType.fromDDL(COLUMNS))
        write_parquet(
            tmp_path / "benchmark.parquet",
            items,
            StructType.fromDDL("item_id bigint, text string"),
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_drops_expected_rows_and_packing_is_lossless(
    spark, folder_with, monkeypatch
):
    rng = random.Random(22)
    languages = ["en", "fr"] * 20
    clean_texts = [
        generate_prose(rng, 30_000 if n == 9 else 150, lang)
        for n, lang in enumerate(languages)
    ]
    question = generate_prose(rng, 25)
    rows = [
        (n, f"{text}\nPage {n} of 40" if n >= 30 else text, languages[n])
        for n, text in enumerate(clean_texts)
    ]
    rows[5] = (5, clean_texts[5], None)
    unreadable = [(100, None, "en"), (101, "", None), (102, "12 34", "fr")]
    boilerplate = [(200, "Page 7 of 9", "en")]
    duplicates = [
        rows[2],
        (300, clean_texts[0], "en"),
        (301, f"{clean_texts[1]} eau", "fr"),
    ]
    contaminated = [(400, f"{generate_prose(rng, 80)} {question}", "en")]

    stage_inputs = []

    def spy_on(stage):
        def run(session, docs, data_dir):
            stage_inputs.append(docs)
            return stage(session, docs, data_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    input_dir = folder_with(
        rows + unreadable + boilerplate + duplicates + contaminated, [(1, question)]
    )
    pieces = corpus_pipeline.run(spark, input_dir)

    assert [docs.count() for docs in stage_inputs] == [48, 45, 44, 41, 40]
    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    for row in stage_inputs[-1].collect():
        assert (row.lang, row.n_chars) == (languages[row.doc_id], len(row.text))
        assert (row.score, row.dropped_lines) == ("own score", "own lines")

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    packed_ids = [b""] * len(clean_texts)
    for piece in pieces.orderBy("piece").collect():
        packed_ids[piece.doc_id] += piece.ids
    clean_texts[30] += "\nPage 30 of 40"
    assert [
        tokenizer.decode(np.frombuffer(token_bytes, "<u2")[:-1])
        for token_bytes in packed_ids
    ] == clean_texts


def apply_stages(spark, data_dir, *stage_names):
    docs = read_table(spark, data_dir, "documents")
    for name in stage_names:
        docs = materialize_as_parquet(
            dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
        )
    return docs


def test_drops_near_duplicates_reduced_to_fragments_by_line_dedup(spark, folder_with):
    rng = random.Random(42)
    article = [generate_prose(rng, 60) for _ in range(8)]
    unique_text = generate_prose(rng, 300)
    near_duplicates = [
        (2, [*article[:3], generate_prose(rng, 15), *article[3:]]),
        (3, [f"{article[0]} eau", *article[1:]]),
    ]
    rows = [
        (n, "\n".join(lines), "en")
        for n, lines in [(1, article), *near_duplicates, (4, [unique_text, article[5]])]
    ]
    deduplicated_df = apply_stages(
        spark, folder_with(rows, []), "line_dedup", "near_dedup"
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [rows[0][:2], (4, unique_text)]
    )


@pytest.mark.parametrize("labelled", [["en", "de", "es"], ["en"], []])
def test_unlabelled_language_is_never_relabelled(spark, folder_with, labelled):
    rng = random.Random(43)
    languages = ["en", "de", "es", "fr"] * 15
    rows = [
        (n, generate_prose(rng, 60, lang), lang if lang in labelled and n > 8 else None)
        for n, lang in enumerate(languages)
    ]
    expected = [(n, lang) for n, lang in enumerate(languages) if lang in labelled] or [
        (row[0], None) for row in rows
    ]
    assert_rows(
        apply_stages(spark, folder_with(rows, []), "language_id").select(
            "doc_id", "lang"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [9004, 9004, None]),
        ("line_dedup", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
        ("near_dedup", [9001, 9004, None]),
        ("decontamination", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
        ("packing", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, folder_with, name, kept
):
    data_dir = folder_with([(*row, "en") for row in EDGE_CASE_ROWS], [(1, None)])
    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents").drop("n_chars"),
        "key",
        "lang_pred",
        "leaks",
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert_rows(result.select("doc_id"), [(doc_id,) for doc_id in kept])
    assert name == "packing" or result.dtypes == docs.dtypes


def test_empty_input_returns_no_rows(spark, folder_with):
    assert corpus_pipeline.run(spark, folder_with([], [])).collect() == []
