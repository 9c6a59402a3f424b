import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from dishlane.llm.centroids import SortedCentroidIndex, assign_vectors, cluster_vectors
from dishlane.operators.frames import create_literal_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, write_parquet

SCHEMA = "vec_id bigint, vector array<bigint>"


def squared_distances(vectors, centroids):
    return ((vectors[:, None] - centroids) ** 2).sum(axis=2)


def clusters_by_brute_force(rows, k, iterations):
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[0] is None,
            sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        ),
    )
    vectors = np.array([vector for _, vector in rows])
    centroids = np.array([vector for _, vector in sorted_rows[:k]])
    for _ in range(iterations):
        assignments = squared_distances(vectors, centroids).argmin(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = (
                vectors[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )
    distances = squared_distances(vectors, centroids)
    return centroids, distances.argmin(axis=1), distances.min(axis=1)


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 40),
    st.integers(1, 6),
    st.sampled_from([2, 5, 10**8]),
)
def test_index_search_finds_all_nearest_centroids_including_ties(
    seed, k, n_dimensions, extent
):
    centroids, vectors = np.split(
        np.random.default_rng(seed).integers(-extent, extent, (k + 30, n_dimensions)),
        [k],
    )
    actual = SortedCentroidIndex(centroids).distances(vectors)
    exact = squared_distances(vectors, centroids)
    is_nearest = exact == exact.min(axis=1, keepdims=True)
    assert (actual[is_nearest] == exact[is_nearest]).all() and (actual >= exact).all()


def test_index_search_prunes_most_centroids():
    centroids, vectors = np.split(
        np.random.default_rng(31).integers(-10_000, 10_000, (2200, 2)), [2000]
    )
    assert (
        SortedCentroidIndex(centroids).distances(vectors)
        == squared_distances(vectors, centroids)
    ).mean() < 0.05


def test_rejects_vector_components_that_would_overflow():
    with pytest.raises(ValueError, match="quantize more coarsely"):
        SortedCentroidIndex(np.zeros((1, 2), np.int64)).distances(
            np.array([[np.iinfo(np.int64).min, 0]])
        )


@pytest.mark.parametrize(
    ("n_random", "k", "iterations"), [(500, 12, 3), (500, 3, 0), (0, 400, 20)]
)
def test_clusters_match_brute_force_with_invalid_and_duplicate_rows(
    spark, n_random, k, iterations
):
    rng = random.Random(32)
    rows = [(n, [rng.randint(-9, 3) for _ in range(3)]) for n in range(n_random)]
    rows += [(1000 + n, [1, 1, 1]) for n in range(300)] + [
        (None, [-7, 0, 2]),
        (2000, [0, -1, 0]),
        (2000, [0, -1, 0]),
    ]
    invalid_rows = [
        (3000, None),
        (3001, []),
        (3002, [1, None, 1]),
        (3003, [1] * 100_000),
    ]
    vectors_df = with_conflicting_columns(
        create_literal_table(spark, rows + invalid_rows, SCHEMA),
        "cluster",
        "distance",
        "draw",
    )
    result = cluster_vectors(vectors_df.repartition(5), 3, k, iterations)

    centroids, assignments, distances = clusters_by_brute_force(rows, k, iterations)
    assert_rows(
        result.assignments,
        list(zip([row[0] for row in rows], assignments.tolist(), distances.tolist())),
    )
    cluster_distances = [
        distances[assignments == cluster].tolist() for cluster in range(len(centroids))
    ]
    expected = [
        (n, centroids[n].tolist(), len(dists), sum(dists), int(distances.sum()))
        for n, dists in enumerate(cluster_distances)
    ]
    assert_rows(result.clusters, expected)


def test_empty_input_produces_no_clusters_or_assignments(spark):
    result = cluster_vectors(create_literal_table(spark, [], SCHEMA), 3, 4, 2)
    assert result.assignments.collect() == result.clusters.collect() == []
    with pytest.raises(ValueError, match="no clusters"):
        assign_vectors(
            create_literal_table(spark, [(1, [0, 0, 0])], SCHEMA), result.clusters
        )


def test_stored_clusters_reproduce_their_assignments(spark, tmp_path):
    vectors_df = create_literal_table(
        spark,
        enumerate(np.random.default_rng(33).integers(-9, 9, (300, 4)).tolist()),
        SCHEMA,
    )
    result = cluster_vectors(vectors_df, 4, 7, 2)
    result.clusters.write.parquet(f"{tmp_path}/clusters")
    stored_clusters = spark.read.parquet(f"{tmp_path}/clusters")
    assert_rows(
        assign_vectors(
            with_conflicting_columns(vectors_df, "cluster", "distance"), stored_clusters
        ),
        result.assignments,
    )
    assert_rows(assign_vectors(vectors_df.limit(0), stored_clusters), [])


def test_streaming_vectors_are_assigned_to_nearest_cluster(spark, tmp_path):
    clusters = create_literal_table(
        spark, [(9, [4, 0]), (2, [0, 0])], "cluster int, centroid array<bigint>"
    )
    batches = [
        [(1, [2, 1]), (2, [3, 0]), (3, None)],
        [(None, [-1, 0]), (2, [3, 0]), (4, [1]), (5, [1, None])],
    ]
    for batch_id, rows in enumerate(batches):
        write_parquet(
            tmp_path / "in" / f"{batch_id}.parquet", rows, StructType.fromDDL(SCHEMA)
        )
        assignments = assign_vectors(
            spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/in"), clusters
        )
        writer = assignments.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", f"{tmp_path}/progress"
        )
        writer.start(f"{tmp_path}/out").awaitTermination()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        [(1, 2, 5), (2, 9, 1), (2, 9, 1), (None, 2, 1)],
    )
