import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from dishlane.llm import queries, similar_sets
from dishlane.llm.arrays import splitmix64
from dishlane.llm.components import connected_components
from dishlane.llm.dart_minhash import NO_DART, compute_signatures
from dishlane.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_classes,
    near_duplicate_links,
)
from dishlane.operators.frames import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    min_node_per_component,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, read_table_rows


def links_by_brute_force(rows):
    def count_shingles(text):
        tokens = text.lower().split()
        return Counter(
            " ".join(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, 1))
        )

    def are_similar(left, right):
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        return 9 * overlap >= 4 * (left.total() + right.total())

    shingles_by_doc = {doc_id: count_shingles(text) for doc_id, text in rows}
    links = [
        pair
        for pair in combinations(shingles_by_doc, 2)
        if are_similar(*map(shingles_by_doc.get, pair))
    ]
    component_by_doc = min_node_per_component(shingles_by_doc, links)
    tokens_by_doc = {doc_id: tuple(text.lower().split()) for doc_id, text in rows}
    n_links = Counter(node for pair in links for node in pair)
    n_copies = Counter(tokens_by_doc.values())
    return [
        (
            doc_id,
            min_id,
            doc_id != min_id,
            n_links[doc_id],
            n_copies[tokens_by_doc[doc_id]] - 1,
        )
        for doc_id, min_id in component_by_doc.items()
    ]


@pytest.mark.parametrize("n_elements", [1, 6, 3000])
def test_signature_match_rate_approximates_weighted_jaccard(n_elements):
    weights = np.random.default_rng(n_elements).lognormal(size=(2, n_elements))
    elements = np.tile(splitmix64(np.arange(n_elements)), 2)
    sizes = np.array([n_elements, 0, n_elements])
    first, empty, second = compute_signatures(elements, weights.ravel(), sizes, 4096)
    assert (first == second).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert (empty == NO_DART).all() and (first != NO_DART).all()
    assert (
        compute_signatures(
            elements[:n_elements][::-1], weights[0, ::-1], sizes[:1], 4096
        )
        == first
    ).all()


@pytest.mark.parametrize("edges_per_task", [10_000, 120])
def test_connected_components_on_path_and_star_graphs(spark, edges_per_task):
    edges = (
        [(n, n + 1) for n in range(300) if n % 100]
        + [(-1, n) for n in range(1000, 1200)]
        + [(5000, 5000), (1, 2)]
    )
    components = dict(
        connected_components(
            create_literal_table(spark, edges, "left bigint, right bigint"),
            edges_per_task,
        ).collect()
    )
    assert min_node_per_component(
        components, components.items()
    ) == min_node_per_component(set(sum(edges, ())), edges)
    assert len(set(components.values())) == 5


def generate_near_duplicates():
    rng = random.Random(9)

    def mutate(tokens, n_edits):
        positions = rng.sample(range(len(tokens)), n_edits)
        return [
            f"x{rng.random()}" if position in positions else token
            for position, token in enumerate(tokens)
        ]

    original = words(rng, 150)
    chain = [words(rng, 150)]
    for _ in range(25):
        chain.append(mutate(chain[-1], 2))
    outliers = [mutate(original, 5) for _ in range(15)]
    texts = [mutate(original, rng.randrange(6)) for _ in range(120)]
    texts += chain + outliers + [mutate(tokens, 1) for tokens in outliers]
    texts += [original[:70] + words(rng, 60) for _ in range(30)] + [
        original[:10] * n for n in (2, 10, 11)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("block_texts", [256, 6])
def test_classes_match_brute_force_with_many_near_duplicates(spark, block_texts):
    rows = generate_near_duplicates()
    expected = [row[:3] for row in links_by_brute_force(rows)]
    assert_rows(
        near_duplicate_classes(
            make_documents_df(spark, rows).repartition(3), block_texts=block_texts
        ),
        expected,
    )
    assert 40 < len({min_id for _, min_id, _ in expected}) < 120


@pytest.mark.parametrize("block_sets", [1024, 2])
def test_link_counts_match_brute_force_across_block_sizes(spark, block_sets):
    rows = generate_near_duplicates()
    rows += [(1000 + n, text.upper()) for n, (_, text) in enumerate(rows[::7] * 2)]
    result = near_duplicate_links(
        make_documents_df(spark, rows).repartition(3), block_sets=block_sets
    )
    assert_rows(result, links_by_brute_force(rows))


def test_link_counts_for_edge_cases_and_at_similarity_threshold(spark):
    tokens = [str(n) for n in range(104)]
    rows = [
        (1, " ".join(tokens)),
        *[(2, " ".join(tokens[:84]))] * 2,
        (None, " ".join(tokens[20:])),
    ]
    rows += [(3, None), (4, ""), (5, " \n"), (6, "alone")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "n_links", "copies", "group"
    )
    expected_linked = [
        (1, 1, False, 3, 0),
        (2, 1, True, 2, 1),
        (2, 1, True, 2, 1),
        (None, 1, True, 1, 0),
    ]
    expected_blank = [(3, 3, False, 2, 2), (4, 3, True, 2, 2), (5, 3, True, 2, 2)]
    assert_rows(
        near_duplicate_links(docs),
        [*expected_linked, *expected_blank, (6, 6, False, 0, 0)],
    )


def test_count_similar_skips_pairwise_comparisons_for_dense_cluster(spark, monkeypatch):
    tiles, make_tiles = [], similar_sets._tiles
    monkeypatch.setattr(
        similar_sets,
        "_tiles",
        lambda members: tiles.append(make_tiles(members)) or tiles[0],
    )
    common_elements = np.arange(100)
    rows = [
        (n, np.append(np.delete(common_elements, n % 100), 1000 + n).tobytes())
        for n in range(3000)
    ]
    nodes = create_literal_table(
        spark,
        [(n, 7, 2) for n in range(3000)],
        "node bigint, group bigint, copies bigint",
    )
    counts = similar_sets.count_similar(
        nodes, create_literal_table(spark, rows, "node bigint, elements binary"), 0.8
    )
    assert_rows(counts, [(n, 5998) for n in range(3000)])
    assert tiles[0].isEmpty()


def test_deduplication_keeps_one_row_per_class(spark):
    long_text = generate_prose(random.Random(10), 150_000)
    tokens = [str(n) for n in range(104)]
    rows = [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, long_text[:400_000]),
        (5, "LONE\n"),
        (None, long_text),
    ]
    rows += [
        (6, " ".join(tokens)),
        (7, " ".join(tokens[:84])),
        (8, " ".join(tokens[21:])),
        *[(8, "other")] * 2,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), "key", "node", "keeper"
    )
    expected = [rows[n] for n in (0, 2, 3, 5, 7, 8)] + [(9001, None), (None, "unnamed")]
    assert_rows(
        drop_near_duplicates(docs),
        [(*row, "own key", "own node", "own keeper", "own a.b") for row in expected],
    )


def test_scripts_without_spaces_are_shingled_by_character(spark):
    rng = random.Random(40)
    first, second = (
        "".join(chr(0x4E00 + rng.randrange(500)) for _ in range(3000)) for _ in range(2)
    )
    docs = make_documents_df(
        spark, [(1, first), (2, f"{first[:1500]}。{first[1500:]}"), (3, second)]
    )
    assert_rows(
        near_duplicate_classes(docs), [(1, 1, False), (2, 1, True), (3, 3, False)]
    )


@pytest.mark.parametrize("operator", [near_duplicate_classes, near_duplicate_links])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    assert_rows(queries.near_duplicates(spark, tiny_dir), links_by_brute_force(rows))
