"""Validate fitted recommenders against brute-force results and held-out orders."""

import math

import numpy as np
import pytest

from dishlane.features import queries as feature_queries
from dishlane.features.expected_sql import LOCATIONS_TRIMMED
from dishlane.recommend import collaborative, expected_sql, queries
from dishlane.recommend.lookalike import SIMILARITY_FEATURES
from dishlane.sources.schemas import ADDRESS
from tests.support import assert_matches_sql, sql_to_pandas, sql_rows


def pair_counts(data_dir, comparison):
    return sql_rows(
        data_dir,
        f"""SELECT customer_id, vendor_id, count(*) FROM train_orders
        WHERE customer_id IS NOT NULL AND vendor_id IS NOT NULL
            AND ordered_at {comparison} TIMESTAMPTZ '2024-09-15 00:00:00+00' GROUP BY ALL""",
    )


def test_customer_skew_handling_does_not_change_recommendations(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(collaborative, "MAX_VENDORS_IN_ONE_TASK", 5)
    result = queries.similar_vendor_recommendations(spark, awkward_dir)
    assert_matches_sql(result, awkward_dir, expected_sql.SIMILAR_VENDOR_RECOMMENDATIONS)


def test_lookalikes_approximate_exact_nearest_neighbors(spark, data_dir):
    scaled = feature_queries.customer_features_scaled(spark, data_dir).toPandas()
    vectors = (
        scaled[SIMILARITY_FEATURES]
        .fillna(0)
        .groupby([scaled["dataset"], scaled["customer_id"]])
        .mean()
    )
    customers_with_orders = sql_to_pandas(
        data_dir, "SELECT DISTINCT customer_id FROM train_orders"
    )["customer_id"]
    candidates = vectors.loc["train"][
        lambda train: train.index.isin(customers_with_orders)
    ]

    result = queries.approx_lookalike_customers(spark, data_dir).toPandas()
    assert len(SIMILARITY_FEATURES) == 14 and set(result["customer_id"]) == set(
        vectors.loc["test"].index
    )
    top_k_hits = []
    for customer_id, neighbors in result.sort_values(
        ["distance", "train_customer_id"]
    ).groupby("customer_id"):
        other_candidates = candidates.drop(customer_id, errors="ignore")
        distances = ((other_candidates - vectors.loc["test", customer_id]) ** 2).sum(
            axis=1
        ) ** 0.5
        assert (
            neighbors["neighbor_rank"].tolist() == [1, 2, 3, 4, 5]
            and neighbors["train_customer_id"].is_unique
        )
        np.testing.assert_allclose(
            neighbors["distance"], distances[neighbors["train_customer_id"]], atol=1e-9
        )
        top_k_hits += list(neighbors["distance"] <= distances.nsmallest(5).max() + 1e-9)
    assert np.mean(top_k_hits) >= 0.95


@pytest.mark.parametrize("query", [queries.approx_lookalike_customers])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
