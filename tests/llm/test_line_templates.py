import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.types import StructType

from dishlane.llm import line_templates, queries
from dishlane.llm.line_templates import TemplateTree, drop_template_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, write_parquet


def cleaned_by_brute_force(rows, tree, keep_first):
    def parse(line):
        masked = [
            "<*>" if re.search(r"\d|://|\S@\S", token) else token
            for token in line.split()
        ]
        tokens = line.split() if set(masked) == {"<*>"} else masked
        return [
            ((len(tokens), *tokens[: tree.leading_tokens]), *indexed_token)
            for indexed_token in enumerate(tokens)
        ]

    lines = [
        (doc_id, text, parse(line))
        for doc_id, text in rows
        for line in (text or "").split("\n")
    ]
    support = Counter(key for _, _, token_keys in lines for key in token_keys)

    def extract_template(token_keys):
        min_support = sorted(support[key] for key in token_keys)[
            -math.ceil(tree.similarity * len(token_keys) - 1e-9)
        ]
        return tuple(key for key in token_keys if support[key] >= min_support)

    docs_by_template = defaultdict(list)
    for doc_id, text, token_keys in lines:
        if token_keys:
            docs_by_template[extract_template(token_keys)].append(
                (math.inf if doc_id is None else doc_id, text)
            )

    def is_dropped(text, line):
        matching_docs = (
            docs_by_template[extract_template(parse(line))] if line.split() else []
        )
        min_docs = 2 if len(line.split()) >= tree.long_tokens else tree.min_documents
        return len({doc_text for _, doc_text in matching_docs}) >= min_docs and not (
            keep_first and min(matching_docs)[1] == text
        )

    for doc_id, text in rows:
        doc_lines = (text or "").split("\n")
        dropped = [
            line_number
            for line_number, line in enumerate(doc_lines)
            if is_dropped(text, line)
        ]
        yield doc_id, text and "\n".join(
            line for n, line in enumerate(doc_lines) if n not in dropped
        ), dropped


def mixed_corpus():
    rng = random.Random(1)
    line_factories = [
        lambda: generate_prose(rng, rng.randint(1, 25)),
        lambda: " ".join(
            rng.choices("ab", k=2) + rng.choices("abcdef", k=rng.randint(1, 6))
        ),
        lambda: f"Posted by {words(rng, 1)[0]} on {rng.choice(['Monday', 'Friday'])} in the news section",
        lambda: f"Page {rng.randrange(99)} of {rng.randrange(99)}",
        lambda: f"{rng.randrange(999)} {rng.randrange(999)}",
        lambda: " All  rights reserved.\r",
        lambda: "",
    ]
    rows = [
        (
            n,
            "\n".join(
                make_line()
                for make_line in rng.choices(line_factories, k=rng.randint(1, 8))
            ),
        )
        for n in range(150)
    ]
    return (
        rows
        + [(n + 1000, rows[3][1]) for n in range(70)]
        + [(None, "Page 1 of 2\nrest")]
        + EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("max_leaf_tokens", "keep_first"), [(2_000_000, False), (60, True), (0, False)]
)
def test_templates_are_independent_of_leaf_splitting(
    spark, monkeypatch, max_leaf_tokens, keep_first
):
    monkeypatch.setattr(line_templates, "MAX_LEAF_TOKENS", max_leaf_tokens)
    rows = mixed_corpus()
    result = drop_template_lines(
        make_documents_df(spark, rows).repartition(3), keep_first=keep_first
    )
    assert_rows(result, list(cleaned_by_brute_force(rows, TemplateTree(), keep_first)))


def test_generalizes_variable_fields_and_keeps_prose_and_duplicate_documents(spark):
    rng = random.Random(2)
    bodies = [
        generate_prose(rng, 30),
        generate_prose(rng, 200_000),
        "\n".join(generate_prose(rng, 12) for _ in range(5000)),
    ]
    footers = [
        f"Written by {name} for the paper on {day} May"
        for name, day in (("Ann", 1), ("Bo", 22), ("Cy", 3))
    ]
    duplicates = [(n, "The same page\nthree times over") for n in (10, 11, 12)]
    docs = make_documents_df(
        spark, [*enumerate(map("\n".join, zip(bodies, footers))), *duplicates]
    )
    result = drop_template_lines(
        with_conflicting_columns(docs, "key", "line", "dropped_lines")
    )
    assert_rows(result.select("doc_id", "text"), [*enumerate(bodies), *duplicates])
    assert_rows(
        result.select("key", "line", "`a.b`").distinct(),
        [("own key", "own line", "own a.b")],
    )


@pytest.mark.parametrize(
    ("max_leaf_tokens", "keep_first"),
    [(2_000_000, False), (2_000_000, True), (0, False)],
)
def test_deduplicates_long_lines_shared_by_two_documents(
    spark, monkeypatch, max_leaf_tokens, keep_first
):
    monkeypatch.setattr(line_templates, "MAX_LEAF_TOKENS", max_leaf_tokens)
    rng = random.Random(3)
    passage = generate_prose(rng, 60)
    sentence = generate_prose(rng, 10)
    duplicate_text = generate_prose(rng, 60)
    rows = [
        (n, f"{generate_prose(rng, 5000)}\n{passage}\nThank you\n{sentence}")
        for n in (1, 2)
    ] + [(3, duplicate_text), (4, duplicate_text)]
    result = drop_template_lines(
        make_documents_df(spark, rows), keep_first=keep_first
    ).select("doc_id", "dropped_lines")
    assert_rows(
        result, [(1, [] if keep_first else [1, 3]), (2, [1, 3]), (3, []), (4, [])]
    )


def test_query_deduplicates_edited_article_and_drops_all_footers(spark, tmp_path):
    rng = random.Random(4)
    article = "\n".join(generate_prose(rng, n) for n in (60, 12, 80))
    addition = generate_prose(rng, 40)
    other = generate_prose(rng, 40)
    texts = [article, f"{article}\n{addition}", other]
    rows = [
        (n, f"{text}\nPosted by user{n} on {n + 11} May")
        for n, text in enumerate(texts)
    ]
    write_parquet(
        tmp_path / "documents.parquet",
        rows,
        StructType.fromDDL("doc_id bigint, text string"),
    )
    expected = [
        (0, article, [3], 1),
        (1, addition, [0, 1, 2, 4], 4),
        (2, other, [1], 1),
    ]
    assert_rows(queries.template_line_dedup(spark, str(tmp_path)), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(make_documents_df(spark, [])).collect() == []


def test_rejects_min_documents_below_two():
    with pytest.raises(ValueError, match="min_documents"):
        TemplateTree(min_documents=1)
