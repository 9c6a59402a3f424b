import pytest

from dishlane.streaming import expected_sql, queries
from tests.support import assert_query_matches_sql, query_name

CASES = [
    (queries.stream_order_intake, expected_sql.STREAM_ORDER_INTAKE),
    (queries.stream_interaction_matrix, expected_sql.STREAM_INTERACTION_MATRIX),
    (queries.stream_vendor_popularity, expected_sql.STREAM_VENDOR_POPULARITY),
    (queries.stream_customer_order_stats, expected_sql.STREAM_CUSTOMER_ORDER_STATS),
    (queries.stream_daily_vendor_orders, expected_sql.STREAM_DAILY_VENDOR_ORDERS),
    (queries.stream_customer_cleaning, expected_sql.STREAM_CUSTOMER_CLEANING),
    (
        queries.stream_request_recommendations,
        expected_sql.STREAM_REQUEST_RECOMMENDATIONS,
    ),
]


@pytest.mark.parametrize(("query", "sql"), CASES, ids=query_name)
def test_query_matches_expected_sql(spark, all_dirs, query, sql):
    assert_query_matches_sql(spark, query, sql, all_dirs)
