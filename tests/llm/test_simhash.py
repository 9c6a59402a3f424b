import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64

from dishlane.llm import queries
from dishlane.llm.hamming import PopcountGrid, find_hamming_edges
from dishlane.llm.simhash import SimHash, drop_simhash_duplicates, simhash_components
from dishlane.operators.frames import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    min_node_per_component,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_table_rows


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def close_pairs(values, radius):
    return [
        (left, right)
        for left, right in combinations(values, 2)
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def components_by_brute_force(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    roots = min_node_per_component(distinct, close_pairs(distinct, 3))
    rows_with_id = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_root = {roots[value]: doc_id for doc_id, value in rows_with_id}
    return [
        (doc_id, value, min_id_by_root.get(roots[value]))
        for doc_id, value in fingerprints
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text("aBÉ🙂 \t\n\x0b\x0c\r\x1c\x85\xa0\0", max_size=25),
        min_size=1,
        max_size=5,
    )
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(texts):
    assert SimHash().fingerprints(pa.array(texts))["fingerprint"].tolist() == [
        signed(fingerprint(t)) for t in texts
    ]


@pytest.mark.parametrize("n_segments", [1, 2, 4])
def test_cells_are_neighbors_only_if_popcounts_are_within_radius(n_segments):
    grid = PopcountGrid(n_segments, 3)
    deltas = [
        delta
        for delta in product(range(-3, 4), repeat=n_segments)
        if sum(map(abs, delta)) <= 3
    ]
    offsets = sorted(int(np.polyval(delta, grid.base)) for delta in deltas)
    assert grid.steps_up() == offsets[len(offsets) // 2 :] and grid.n_neighbors == len(
        offsets
    )


def test_fraction_of_pairs_compared_decreases_with_table_size():
    grids = [PopcountGrid.for_table(10**power, 3, 1024) for power in (4, 6, 8, 10)]
    fractions = [grid.n_neighbors * grid.usual_share for grid in grids]
    assert (
        grids[0].n_segments == 1
        and fractions == sorted(fractions, reverse=True)
        and fractions[-1] < 1e-3
    )


@pytest.mark.parametrize(
    ("radius", "tile_rows", "n_segments"),
    [(3, 1024, 1), (3, 4, 3), (6, 16, 2), (0, 16, 2)],
)
def test_tiling_preserves_connected_components(spark, radius, tile_rows, n_segments):
    rng = random.Random(26)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [0, 2**64 - 1, 1 << 63, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(600):
        values.append(flip_random_bits(rng.choice(values), rng.randint(1, 7)))
    dense_cluster = [values[9] ^ bits for bits in range(256)]
    values = set(map(signed, values + dense_cluster))
    df = create_literal_table(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = find_hamming_edges(df, radius, tile_rows).collect()
    pairs = close_pairs(values, radius)
    assert (
        PopcountGrid.for_table(len(values), radius, tile_rows).n_segments == n_segments
    )
    assert min_node_per_component(values, edges) == min_node_per_component(
        values, pairs
    )
    assert len(edges) <= len(pairs) / (5 if tile_rows > len(values) else 1)


def test_components_handle_edge_cases_long_texts_and_many_duplicates(spark):
    long_text = generate_prose(random.Random(27), 30_000)
    rows = [
        (5, long_text),
        (3, f"{long_text.upper()} more"),
        (4, long_text[:50_000]),
        (None, "copy"),
        *EDGE_CASE_ROWS,
    ]
    rows += [(n, "Copy") for n in range(100, 600)]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint", "lane", "component_id"
    )
    expected = [
        (doc_id, signed(value), min_id)
        for doc_id, value, min_id in components_by_brute_force(rows)
    ]
    assert_rows(simhash_components(docs), expected)
    assert [min_id for _, _, min_id in expected[:11]] == [
        3,
        3,
        4,
        100,
        9001,
        9001,
        9001,
        9001,
        9004,
        9004,
        None,
    ]


def test_deduplication_keeps_min_doc_id_per_component(spark):
    long_text = generate_prose(random.Random(27), 30_000)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (5, "the same id with another text"),
        (None, "copy"),
        *EDGE_CASE_ROWS,
    ]
    rows += [(n, "Copy") for n in range(100, 600)]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "key", "fingerprint", "component_id"
    )
    expected = [
        row
        for row, (doc_id, _, min_id) in zip(rows, components_by_brute_force(rows))
        if doc_id == min_id
    ]
    passthrough_values = ("own key", "own fingerprint", "own component_id", "own a.b")
    result = drop_simhash_duplicates(docs)
    assert_rows(result, [(*row, *passthrough_values) for row in expected])
    assert result.columns == docs.columns and [doc_id for doc_id, _ in expected] == [
        3,
        5,
        9001,
        9004,
        9004,
        None,
        100,
    ]


@pytest.mark.parametrize("operator", [simhash_components, drop_simhash_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in components_by_brute_force(rows)
    ]
    assert_rows(queries.simhash_duplicates(spark, small_dir), expected)
