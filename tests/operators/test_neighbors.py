import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dishlane.operators.cooccurrence import conditional_share, cosine, top_neighbors
from dishlane.operators.frames import create_literal_table
from dishlane.operators.vector_search import SearchSettings, nearest_vectors
from tests.brute_force import squared_distances
from tests.support import assert_rows

FORMULAS = {
    cosine: lambda n, a, b: n / math.sqrt(a * b),
    conditional_share: lambda n, a, b: n / a,
}


def memberships():
    rng = random.Random(7)
    group_sizes = (
        [150, 120, 90]
        + [rng.randint(8, 30) for _ in range(12)]
        + [rng.randint(1, 5) for _ in range(60)]
    )
    return [
        (f"g{group}", item)
        for group, size in enumerate(group_sizes)
        for item in rng.sample(range(160), size)
    ]


def neighbors_by_brute_force(rows, k, measure):
    groups_by_item = defaultdict(set)
    for group, item in rows:
        groups_by_item[item].add(group)
    expected = []
    for item, groups in groups_by_item.items():
        overlaps = {
            other: len(groups & other_groups)
            for other, other_groups in groups_by_item.items()
            if other != item and groups & other_groups
        }
        scored = [
            (other, n, FORMULAS[measure](n, len(groups), len(groups_by_item[other])))
            for other, n in overlaps.items()
        ]
        top_k = sorted(
            scored, key=lambda neighbor: (-round(neighbor[2], 9), neighbor[0])
        )[:k]
        expected += [(item, rank, *neighbor) for rank, neighbor in enumerate(top_k, 1)]
    return expected


@pytest.mark.parametrize("measure", FORMULAS)
@pytest.mark.parametrize(
    ("wide_group", "signature_length"), [(1_000, 32), (50, 32), (6, 32), (6, 2)]
)
def test_top_neighbors_match_brute_force_across_wide_group_settings(
    spark, measure, wide_group, signature_length
):
    rows = memberships()
    expected = neighbors_by_brute_force(rows, 4, measure)
    df = create_literal_table(
        spark,
        rows + rows[:200] + [(None, 1), (None, 2), ("g0", None)],
        "group string, item bigint",
    )
    assert_rows(top_neighbors(df, 4, measure, wide_group, signature_length), expected)


@pytest.mark.parametrize("measure", FORMULAS)
def test_top_neighbors_match_brute_force_when_small_groups_resolve_only_some_items(
    spark, measure
):
    rng = random.Random(11)
    clusters = [range(start, start + 6) for start in range(0, 120, 6)]
    members = [
        rng.sample(cluster, 4)
        for cluster in clusters
        for _ in range(rng.choice([3, 20, 60]))
    ]
    members += [rng.sample(range(120), rng.randint(20, 90)) for _ in range(12)]
    rows = [(group, item) for group, items in enumerate(members) for item in items]
    result = top_neighbors(
        create_literal_table(spark, rows, "group bigint, item bigint"), 2, measure, 6, 3
    )
    assert_rows(result, neighbors_by_brute_force(rows, 2, measure))


@pytest.mark.parametrize("wide_group", [1_000, 5])
def test_rounded_similarity_ties_are_broken_by_smallest_neighbor_id(spark, wide_group):
    def score_with_near_ties(n_shared, size, neighbor_size):
        return n_shared - neighbor_size * 1e-11

    rows = [
        (group, item)
        for item in range(20)
        for group in ["all", *(f"{item} {n}" for n in range(20 - item))]
    ]
    result = top_neighbors(
        create_literal_table(spark, rows, "group string, item bigint"),
        2,
        score_with_near_ties,
        wide_group,
    )
    assert_rows(result.where("item = 10").select("rank", "neighbor"), [(1, 0), (2, 1)])


def test_groups_with_billions_of_pairs_are_not_expanded(spark):
    items = spark.range(60_000).select(F.col("id").alias("item"))
    df = items.withColumn("group", F.explode(F.lit(["a", "b", "c"])))
    result = (
        top_neighbors(df, 2)
        .where("item >= 2")
        .groupBy("rank", "neighbor", "n_shared", "similarity")
        .count()
    )
    assert_rows(result, [(1, 0, 3, 1.0, 59_998), (2, 1, 3, 1.0, 59_998)])


def test_wide_groups_outside_signature_are_not_expanded_for_resolved_items(spark):
    pair_groups = [
        F.concat(F.lit(prefix), F.shiftright("item", 1)) for prefix in "uvwxyz"
    ]
    items = spark.range(60_000).select(F.col("id").alias("item"))
    df = items.withColumn("group", F.explode(F.array(*map(F.lit, "abc"), *pair_groups)))
    result = (
        top_neighbors(df, 1, signature_length=1)
        .groupBy(F.expr("item ^ neighbor"), "n_shared")
        .count()
    )
    assert_rows(result, [(1, 9, 60_000)])


def make_vectors_df(spark, vectors):
    return create_literal_table(
        spark,
        [(str(n), list(v)) for n, v in enumerate(vectors)],
        "id string, vector array<double>",
    )


@pytest.mark.parametrize(
    ("settings", "min_recall"),
    [
        (SearchSettings(probes=64, tile_rows=300), 1.0),
        (SearchSettings(cell_size=50), 0.95),
        (SearchSettings(cell_size=20, max_fanout=20), 0.9),
    ],
    ids=["every cell probed", "one level", "two levels"],
)
def test_nearest_vectors_meets_min_recall(spark, settings, min_recall):
    rng = np.random.default_rng(8)
    vectors = np.hstack([rng.integers(0, 3, (6_400, 4)), rng.normal(size=(6_400, 3))])
    vectors[rng.random(len(vectors)) < 1 / 3] = vectors[0]
    queries, candidates = vectors[:400], vectors[400:]
    distances = np.sqrt(squared_distances(queries, candidates))

    result = nearest_vectors(
        make_vectors_df(spark, queries), make_vectors_df(spark, candidates), 5, settings
    ).toPandas()
    query_ids = result["id"].astype(int)
    match_ids = result["match"].astype(int)
    assert result.groupby("id")["match"].nunique().tolist() == [5] * len(
        queries
    ) and len(result) == 5 * len(queries)
    np.testing.assert_allclose(
        result["distance"], distances[query_ids, match_ids], atol=1e-12
    )
    assert (
        result["distance"] <= np.sort(distances)[query_ids, 4] + 1e-9
    ).mean() >= min_recall


@pytest.mark.parametrize("candidates", [[], [[0.0, 0.0]]])
def test_nearest_vectors_with_too_few_candidates(spark, candidates):
    result = nearest_vectors(
        make_vectors_df(spark, [[3.0, 4.0]]), make_vectors_df(spark, candidates), 5
    )
    assert_rows(result, [("0", "0", 5.0)] * len(candidates))
