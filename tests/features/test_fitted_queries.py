"""Invariant checks for feature queries that depend on a fitted model or an approximation."""

import numpy as np
import pytest

from dishlane.features import expected_sql, queries
from dishlane.features.assembly import FEATURES, ORDER_FEATURES
from dishlane.features.locations import COORDINATES, choose_cluster_count
from dishlane.sources.expected_sql import LOCATIONS
from tests import brute_force
from tests.support import assert_matches_sql, assert_rows, query_name, sql_to_pandas

CENTER = ["center_latitude", "center_longitude"]


def cohort_features_sql(cohort):
    columns = ", ".join(name for name in FEATURES if name != "primary_cluster")
    features_sql = expected_sql.CUSTOMER_FEATURES_WITHOUT_CLUSTER
    return f"SELECT customer_id, {columns} FROM ({features_sql}) WHERE dataset = '{cohort}'"


@pytest.fixture(scope="module")
def clustered(spark, data_dir):
    return queries.location_clusters(spark, data_dir)


def test_location_clusters(clustered, data_dir):
    trimmed_sql = f"SELECT * EXCLUDE (location_type_clean) FROM ({expected_sql.LOCATIONS_TRIMMED})"
    assert_matches_sql(
        clustered.drop("location_cluster", *CENTER), data_dir, trimmed_sql
    )
    pdf = clustered.toPandas()
    points = pdf[COORDINATES].to_numpy()
    centers = pdf.groupby("location_cluster")[CENTER].first()
    assert centers.index.tolist() == list(range(choose_cluster_count(len(pdf))))
    assert (
        brute_force.squared_distances(points, centers).argmin(axis=1)
        == pdf["location_cluster"]
    ).all()
    brute_force.assert_good_clustering(points, centers)


def test_customer_location_features(spark, clustered, data_dir):
    features = queries.customer_location_features(spark, data_dir)
    assert_matches_sql(
        features.drop("primary_cluster"),
        data_dir,
        expected_sql.LOCATION_FEATURES_WITHOUT_CLUSTER,
    )
    modes = (
        clustered.toPandas()
        .groupby(["dataset", "customer_id"])["location_cluster"]
        .agg(lambda c: c.mode()[0])
    )
    expected = [(*key, mode) for key, mode in modes.items()]
    assert_rows(features.select("dataset", "customer_id", "primary_cluster"), expected)


def test_cluster_count_sweep(spark, data_dir):
    points = sql_to_pandas(data_dir, expected_sql.LOCATIONS_TRIMMED)[
        COORDINATES
    ].to_numpy()
    sweep = queries.cluster_count_sweep(spark, data_dir).toPandas()
    assert sweep.groupby("k").size().to_dict() == {k: k for k in range(5, 16)}
    assert (sweep["n_points"] == len(points)).all()
    for _, clusters in sweep.sort_values("location_cluster").groupby("k"):
        sq_distances = brute_force.squared_distances(points, clusters[CENTER])
        assert (
            clusters["n_locations"].tolist()
            == np.bincount(sq_distances.argmin(axis=1)).tolist()
        )
        np.testing.assert_allclose(
            clusters["cost"],
            np.bincount(sq_distances.argmin(axis=1), sq_distances.min(axis=1)),
            atol=1e-9,
        )
        brute_force.assert_good_clustering(points, clusters[CENTER])


@pytest.mark.parametrize(
    ("query", "cohort"),
    [
        (queries.train_customer_features, "train"),
        (queries.cold_start_customer_features, "test"),
    ],
    ids=query_name,
)
def test_unscaled_customer_features(spark, any_dir, query, cohort):
    features = query(spark, any_dir)
    assert (
        features.dtypes == [("customer_id", "string"), *FEATURES.items()]
        and len(FEATURES) == 40
    )
    assert_matches_sql(
        features.drop("primary_cluster"), any_dir, cohort_features_sql(cohort)
    )


def test_scaled_customer_features_use_train_statistics(spark, data_dir):
    scaled = queries.customer_features_scaled(spark, data_dir).toPandas()
    raw = {
        cohort: sql_to_pandas(data_dir, cohort_features_sql(cohort))
        for cohort in ("train", "test")
    }
    train = raw["train"].drop(columns="customer_id")
    for cohort, pdf in scaled.groupby("dataset"):
        expected = (raw[cohort][train.columns] - train.mean()) / train.std(
            ddof=0
        ).replace(0, 1)
        actual_groups = pdf[train.columns].groupby(pdf["customer_id"])
        expected_groups = expected.groupby(raw[cohort]["customer_id"])
        np.testing.assert_allclose(
            actual_groups.mean(), expected_groups.mean(), atol=1e-9
        )
        assert len(pdf) == len(expected)
    primary_cluster = scaled.query("dataset == 'train'")["primary_cluster"]
    assert (primary_cluster.mean(), primary_cluster.std(ddof=0)) == pytest.approx(
        (0, 1)
    )
    assert (
        scaled.query("dataset == 'test'")[list(ORDER_FEATURES)].nunique() == 1
    ).all()


def test_approx_coordinate_trim(spark, data_dir):
    locations = sql_to_pandas(data_dir, f"SELECT * FROM {LOCATIONS}")
    report = queries.approx_coordinate_trim(spark, data_dir).collect()
    assert sorted(row.dataset for row in report) == ["test", "train"]
    for row in report:
        mask = locations["dataset"] == row.dataset
        assert row.n_rows == mask.sum()
        for axis in COORDINATES:
            brute_force.assert_near_quantile(
                row[f"{axis}_lo"], locations[axis].dropna(), 0.01
            )
            brute_force.assert_near_quantile(
                row[f"{axis}_hi"], locations[axis].dropna(), 0.99
            )
            mask &= locations[axis].between(row[f"{axis}_lo"], row[f"{axis}_hi"])
        assert row.n_kept == mask.sum()


def test_approx_high_value_customers(spark, data_dir):
    result = queries.approx_high_value_customers(spark, data_dir)
    total_spent_sql = (
        f"SELECT customer_id, total_spent FROM ({expected_sql.CUSTOMER_ORDER_STATS})"
    )
    assert_matches_sql(
        result.select("customer_id", "total_spent"), data_dir, total_spent_sql
    )
    pdf = result.toPandas()
    (threshold,) = pdf["threshold"].unique()
    brute_force.assert_near_quantile(threshold, pdf["total_spent"], 0.8)
    assert (pdf["is_high_value_customer"] == (pdf["total_spent"] > threshold)).all()


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (queries.location_clusters, 0),
        (queries.cluster_count_sweep, 0),
        (queries.approx_high_value_customers, 0),
        (queries.approx_coordinate_trim, 2),
    ],
    ids=query_name,
)
def test_empty_tables(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows
