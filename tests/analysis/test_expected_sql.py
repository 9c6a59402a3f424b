import pytest

from dishlane.analysis import expected_sql, queries
from tests.support import assert_query_matches_sql, query_name

CASES = [
    (queries.customer_segment_summary, expected_sql.CUSTOMER_SEGMENT_SUMMARY),
    (queries.tag_performance, expected_sql.TAG_PERFORMANCE),
    (queries.customer_tag_affinity, expected_sql.CUSTOMER_TAG_AFFINITY),
]


@pytest.mark.parametrize(("query", "sql"), CASES, ids=query_name)
def test_query_matches_expected_sql(spark, all_dirs, query, sql):
    assert_query_matches_sql(spark, query, sql, all_dirs)
