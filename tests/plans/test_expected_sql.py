import pytest

from dishlane.plans import expected_sql, queries
from tests.support import assert_query_matches_sql, query_name

CASES = [
    (queries.explore_job, expected_sql.EXPLORE_JOB),
    (queries.preprocess_job, expected_sql.PREPROCESS_JOB),
    (queries.popularity_submission_job, expected_sql.POPULARITY_SUBMISSION_JOB),
    (queries.submission_scoring_job, expected_sql.SUBMISSION_SCORES),
    (queries.point_in_time_features_job, expected_sql.POINT_IN_TIME_FEATURES),
    (queries.raw_files_load, expected_sql.RAW_FILES_LOAD),
    (queries.order_files_load, expected_sql.ORDER_FILES_LOAD),
    (queries.rejected_delivery_lines, expected_sql.REJECTED_DELIVERY_LINES),
    (queries.order_upsert, expected_sql.ORDER_UPSERT),
    (queries.interaction_matrix_refresh, expected_sql.INTERACTION_MATRIX_REFRESH),
]


@pytest.mark.parametrize(("query", "sql"), CASES, ids=query_name)
def test_query_matches_expected_sql(spark, all_dirs, query, sql):
    assert_query_matches_sql(spark, query, sql, all_dirs)
