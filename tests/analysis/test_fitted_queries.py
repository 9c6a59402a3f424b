"""Property checks for analysis queries that use fitted models or approximations."""

import numpy as np
import pytest

from dishlane.analysis import queries, reach
from dishlane.features.expected_sql import CUSTOMER_ORDER_HABITS, CUSTOMER_ORDER_STATS
from dishlane.sources.inputs import read_table
from tests import brute_force
from tests.support import sql_to_pandas, sql_rows

MONTHLY_ORDERS = """(
    SELECT *, coalesce(strftime(make_timestamp(epoch_us(ordered_at)), '%Y-%m'), 'unknown') AS order_month
    FROM train_orders WHERE vendor_id IS NOT NULL
)"""


def z_scores(pdf):
    return (pdf - pdf.mean()) / pdf.std(ddof=0).replace(0, 1)


def assert_close_counts(actual, expected):
    """Assert that rows match exactly, allowing a 4% tolerance on the approximate count in the last column."""
    assert [row[:-1] for row in sorted(actual)] == [
        row[:-1] for row in sorted(expected)
    ]
    assert [row[-1] for row in sorted(actual)] == pytest.approx(
        [row[-1] for row in sorted(expected)], rel=0.04
    )


def test_behavior_segments(spark, data_dir):
    behavior = sql_to_pandas(
        data_dir,
        f"""SELECT total_orders, avg_order_value, unique_vendors, favorite_rate
        FROM ({CUSTOMER_ORDER_STATS}) JOIN ({CUSTOMER_ORDER_HABITS}) USING (customer_id) ORDER BY customer_id""",
    )
    result = (
        queries.customer_behavior_segments(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    points = result.drop(columns="segment").to_numpy()
    np.testing.assert_allclose(points, z_scores(behavior), atol=1e-9)
    centroids = result.groupby("segment").mean()
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (
        brute_force.squared_distances(points, centroids).argmin(axis=1)
        == result["segment"]
    ).mean() >= 0.995
    brute_force.assert_good_clustering(points, centroids, max_drift=0.02)


def test_principal_components(spark, data_dir):
    statistics = sql_to_pandas(data_dir, CUSTOMER_ORDER_STATS)
    covariance = z_scores(
        statistics.drop(columns=["customer_id", "favorite_vendor", "primary_location"])
    ).cov(ddof=0)
    result = queries.customer_principal_components(spark, data_dir).toPandas()
    vectors = (
        result.pivot(index="feature", columns="component", values="loading")
        .loc[covariance.index]
        .to_numpy()
    )
    variances, ratios = (
        result.groupby("component")[["explained_variance", "explained_share"]]
        .first()
        .to_numpy()
        .T
    )
    assert len(result) == 80
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(5), atol=1e-9)
    np.testing.assert_allclose(covariance @ vectors, vectors * variances, atol=1e-9)
    np.testing.assert_allclose(variances, np.linalg.eigvalsh(covariance)[::-1][:5])
    np.testing.assert_allclose(ratios, variances / np.trace(covariance))


def test_vendor_reach_by_month_and_overall(spark, any_dir):
    expected = sql_rows(
        any_dir,
        f"""SELECT vendor_id, coalesce(order_month, 'all'), count(order_id), count(DISTINCT customer_id)
        FROM {MONTHLY_ORDERS} GROUP BY GROUPING SETS ((vendor_id, order_month), (vendor_id))""",
    )
    assert_close_counts(queries.approx_vendor_reach(spark, any_dir).collect(), expected)


def test_vendor_reach_over_month_range(spark, data_dir):
    sketches = reach.build_monthly_sketches(read_table(spark, data_dir, "train_orders"))
    expected = sql_rows(
        data_dir,
        f"""SELECT vendor_id, count(order_id), count(DISTINCT customer_id)
        FROM {MONTHLY_ORDERS} WHERE order_month IN ('2024-07', '2024-08', '2024-09') GROUP BY 1""",
    )
    assert_close_counts(
        reach.estimate_reach_between(sketches, "2024-07", "2024-09").collect(), expected
    )
