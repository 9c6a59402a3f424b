import pytest

from dishlane.profiling import expected_sql, queries
from tests.support import assert_query_matches_sql, query_name

CASES = [
    (queries.table_structure, expected_sql.TABLE_STRUCTURE),
    (queries.numeric_column_summary, expected_sql.NUMERIC_COLUMN_SUMMARY),
    (queries.text_column_summary, expected_sql.TEXT_COLUMN_SUMMARY),
    (queries.missing_values, expected_sql.MISSING_VALUES),
    (queries.gender_distribution, expected_sql.GENDER_DISTRIBUTION),
    (queries.customer_age_stats, expected_sql.CUSTOMER_AGE_STATS),
    (queries.account_flag_counts, expected_sql.ACCOUNT_FLAG_COUNTS),
    (queries.top_languages, expected_sql.TOP_LANGUAGES),
    (queries.cohort_overlap, expected_sql.COHORT_OVERLAP),
    (queries.locations_per_customer_stats, expected_sql.LOCATIONS_PER_CUSTOMER_STATS),
    (
        queries.locations_per_customer_distribution,
        expected_sql.LOCATIONS_PER_CUSTOMER_DISTRIBUTION,
    ),
    (queries.location_type_counts, expected_sql.LOCATION_TYPE_COUNTS),
    (queries.order_overview, expected_sql.ORDER_OVERVIEW),
    (queries.order_flag_shares, expected_sql.ORDER_FLAG_SHARES),
    (queries.top_vendors, expected_sql.TOP_VENDORS),
    (queries.orders_per_customer_histogram, expected_sql.ORDERS_PER_CUSTOMER_HISTOGRAM),
    (queries.order_value_histogram, expected_sql.ORDER_VALUE_HISTOGRAM),
    (queries.vendor_bounding_box, expected_sql.VENDOR_BOUNDING_BOX),
    (queries.top_tag_strings, expected_sql.TOP_TAG_STRINGS),
    (queries.key_integrity_audit, expected_sql.KEY_INTEGRITY_AUDIT),
    (queries.cohort_drift, expected_sql.COHORT_DRIFT),
]


@pytest.mark.parametrize(("query", "sql"), CASES, ids=query_name)
def test_query_matches_expected_sql(spark, all_dirs, query, sql):
    assert_query_matches_sql(spark, query, sql, all_dirs)
