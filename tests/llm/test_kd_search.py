import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dishlane.llm import kd_search, queries
from dishlane.llm.kd_search import (
    KDNode,
    TopKResults,
    quantize,
    find_top_inner_products,
    search_tree,
)
from dishlane.operators.frames import create_literal_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, read_table_rows


def table(spark, rows):
    return with_conflicting_columns(
        create_literal_table(spark, rows, "vec_id bigint, vector array<bigint>"),
        "shard",
        "score",
    )


def neighbors_by_brute_force(query_rows, rows, k):
    def filter_valid(candidates):
        return [
            (vec_id, vector)
            for vec_id, vector in candidates
            if vec_id is not None and vector is not None and None not in vector
        ]

    for query_id, query in filter_valid(query_rows):
        hits = sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in filter_valid(rows)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(hits[:k], 1)
        )


@pytest.mark.parametrize(("shard_rows", "block_rows"), [(10_000, 10_000), (300, 20)])
def test_search_is_exact_with_ties_duplicates_and_edge_case_vectors(
    spark, shard_rows, block_rows
):
    vectors = np.random.default_rng(4).integers(-3, 4, (1200, 4))
    vectors[::3] = [3, 3, -3, 2]
    edge_cases = [
        (None, [9, 9, 9, 9]),
        (2000, None),
        (2001, [1, None]),
        (2002, []),
        (2003, [5]),
        (2003, [5]),
        (2004, [1] * 9),
    ]
    rows = [*enumerate(vectors.tolist()), *edge_cases]
    query_rows = rows[:50] + edge_cases[:5]
    result = find_top_inner_products(
        table(spark, query_rows), table(spark, rows), 7, True, shard_rows, block_rows
    )
    assert_rows(result, list(neighbors_by_brute_force(query_rows, rows, 7)))


def test_duplicate_rows_do_not_cause_task_skew(spark, monkeypatch):
    def search_with_row_limit(block, shard, *args):
        from dishlane.llm.kd_search import _search_shard

        if max(len(block), len(shard)) > 200:
            raise MemoryError(
                f"{len(block)} queries and {len(shard)} vectors in one task"
            )
        return _search_shard(block, shard, *args)

    monkeypatch.setattr(kd_search, "_search_shard", search_with_row_limit)
    vectors_df = table(spark, [(1, [2, 3])] * 500 + [(2, [9, 9])])
    result = find_top_inner_products(
        vectors_df, vectors_df, 2, shard_rows=100, block_rows=100
    )
    assert_rows(result.filter("query_id = 2"), [(2, 1, 2, 162), (2, 2, 1, 45)])


def test_large_scores_are_exact_and_oversized_k_returns_all_neighbors(spark):
    rows = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [2**30 + 1, 3])]
    result = find_top_inner_products(
        table(spark, rows), table(spark, rows), 20, skip_own_id=True, shard_rows=2
    )
    assert_rows(result, list(neighbors_by_brute_force(rows, rows, 20)))


@pytest.mark.parametrize(("asked", "rows"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_queries_or_vectors_return_no_rows(spark, asked, rows):
    assert (
        find_top_inner_products(table(spark, asked), table(spark, rows), 3).collect()
        == []
    )


def test_bounding_boxes_and_propagated_lower_bound_prune_most_candidates():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-1000, 1000, (20_000, 3))
    query_vectors = rng.integers(-9, 10, (40, 3))
    root = KDNode.build(vectors, np.arange(len(vectors)), 32)
    kth_scores = np.sort(query_vectors @ vectors.T)[:, -10]
    cold_start = TopKResults.above(np.full(40, -(2**63)), 10)
    warm_start = TopKResults.above(kth_scores, 10)
    assert (
        search_tree(root, query_vectors, warm_start)
        < search_tree(root, query_vectors, cold_start)
        < 0.2 * len(query_vectors) * len(vectors)
    )
    assert (
        (cold_start.scores[:, -1] == kth_scores).all()
        and (cold_start.ids == warm_start.ids).all()
        and warm_start.found.all()
    )


def test_only_finite_vectors_are_quantized(spark):
    rows = [([0.5, -0.01],), ([1.0, math.nan],), ([-math.inf],), ([None],), (None,)]
    result = create_literal_table(spark, rows, "v array<float>").select(
        quantize(F.col("v"), 64)
    )
    assert [vector for (vector,) in result.collect()] == [
        [32, -1],
        None,
        None,
        None,
        None,
    ]


def test_query_matches_brute_force(spark, tiny_dir):
    embeddings = read_table_rows(tiny_dir, "embeddings")
    rows = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    expected = neighbors_by_brute_force(
        [row for row in rows if row[0] % 20 == 0], rows, 20
    )
    assert_rows(queries.exact_vector_search(spark, tiny_dir), list(expected))
