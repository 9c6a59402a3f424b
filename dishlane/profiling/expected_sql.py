"""Independent DuckDB SQL reference queries that give the tests the expected result of each profiling query."""

from dishlane.sources.expected_sql import (
    CUSTOMERS,
    INPUTS,
    LOCATIONS,
    ORDERS,
    TRAIN_CUSTOMERS,
    VENDORS,
)
from dishlane.sources.schemas import TABLES


def _unpivot_sql(cast_type: str, *spark_types: str) -> str:
    """Build SQL that unpivots input columns of the given Spark types (default: all), adding a null row per column."""
    selects = [
        f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, v "
        f"FROM (SELECT {field.name}::{cast_type} AS v FROM {source_sql} UNION ALL SELECT NULL)"
        for table, source_sql in INPUTS.items()
        for field in TABLES[table]
        if not spark_types or field.dataType.simpleString() in spark_types
    ]
    return f"({' UNION ALL '.join(selects)})"


def _top_values_sql(table: str, column: str, k: int, rank: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, {column})::INT AS {rank}, {column}, count(*) AS n
FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY {rank} <= {k}
"""


def _flag_counts_sql(table: str, *flag_columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name} AS flag_value, count(*) AS n "
        f"FROM {table} WHERE {name} IS NOT NULL GROUP BY {name}"
        for name in flag_columns
    )


def _histogram_sql(values: str, n_bins: int, count: str) -> str:
    return f"""
WITH kept AS ({values}),
span AS (
    SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS low, max(v) + if(min(v) = max(v), 0.5, 0) AS high
    FROM kept HAVING count(*) > 0
),
bins AS (
    SELECT i::INT AS bin, low + (high - low) * i / {n_bins} AS lo, low + (high - low) * (i + 1) / {n_bins} AS hi
    FROM (SELECT *, unnest(range({n_bins})) AS i FROM span)
)
SELECT bin, lo, hi, count(v) AS {count}
FROM bins LEFT JOIN kept ON v >= lo - 1e-9 AND (v < hi - 1e-9 OR bin = {n_bins} - 1)
GROUP BY ALL
"""


def _key_checks_sql(table: str, key: str) -> str:
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key.split(", "))
    failure_counts = {
        "null_key": f"count(*) FILTER (NOT ({key_not_null}))",
        "repeated_key": f"count(*) FILTER ({key_not_null}) - count(DISTINCT ({key})) FILTER ({key_not_null})",
        "repeated_row": f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {INPUTS[table]}))",
    }
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{check_name}' AS check_name, count(*) AS n_rows, {count_expr} AS n_failed "
        f"FROM {table}"
        for check_name, count_expr in failure_counts.items()
    )


def _foreign_key_check_sql(
    table: str, check_name: str, parent_table: str, **columns: str
) -> str:
    key_not_null = " AND ".join(f"c.{name} IS NOT NULL" for name in columns)
    join_condition = " AND ".join(
        f"c.{foreign_key} = p.{parent_key}"
        for foreign_key, parent_key in columns.items()
    )
    return (
        f"SELECT '{table}', '{check_name}', (SELECT count(*) FROM {table}), count(*) "
        f"FROM {table} c ANTI JOIN {parent_table} p ON {join_condition} WHERE {key_not_null}"
    )


_ADDRESS = "customer_id, location_number"
_ORDERS_PER_CUSTOMER = "SELECT count(*) AS v FROM train_orders WHERE customer_id IS NOT NULL GROUP BY customer_id"
_LOCATIONS_PER_CUSTOMER = f"""(
    SELECT dataset, customer_id, count(location_number) AS n_locations
    FROM {LOCATIONS} WHERE customer_id IS NOT NULL GROUP BY ALL
)"""

TABLE_STRUCTURE = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, name AS column_name, (cid + 1)::INT AS column_position,
    CASE WHEN type IN ('INTEGER', 'BIGINT') THEN 'integer' WHEN type = 'DOUBLE' THEN 'float'
        WHEN type = 'VARCHAR' THEN 'text' ELSE 'timestamp' END AS type_family,
    (SELECT count(*) FROM {table}) AS n_rows, (count(*) OVER ())::INT AS n_columns
FROM pragma_table_info('{table}')
""" for table in INPUTS)

NUMERIC_COLUMN_SUMMARY = f"""
SELECT table_name, column_name, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value,
    min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
    quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM {_unpivot_sql("DOUBLE", "int", "bigint", "double")} GROUP BY ALL
"""

TEXT_COLUMN_SUMMARY = f"""
SELECT table_name, column_name, sum(n)::BIGINT AS n_values, count(v) AS n_distinct,
    first(v ORDER BY n DESC, v) AS top_value, nullif(max(n), 0) AS top_count
FROM (SELECT table_name, column_name, v, count(v) AS n FROM {_unpivot_sql("VARCHAR", "string")} GROUP BY ALL)
GROUP BY ALL
"""

MISSING_VALUES = f"""
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, column_name)::INT AS missing_rank
FROM (
    SELECT table_name, column_name, count(*) - 1 - count(v) AS n_missing,
        100e0 * n_missing / (count(*) - 1) AS pct_missing
    FROM {_unpivot_sql("VARCHAR")} GROUP BY table_name, column_name HAVING n_missing > 0
)
"""

GENDER_DISTRIBUTION = """
SELECT gender, count(*) AS n,
    round_even(10000e0 * n / (SELECT count(*) FROM train_customers), 0) / 100 AS pct_all,
    100e0 * n / (SELECT count(gender) FROM train_customers) AS pct_non_null
FROM train_customers WHERE gender IS NOT NULL GROUP BY gender
"""

CUSTOMER_AGE_STATS = f"""
SELECT count(age) AS n_ages, avg(age) AS mean_age, median(age) AS median_age, min(age) AS min_age,
    max(age) AS max_age
FROM (SELECT 2025 - dob AS age FROM {TRAIN_CUSTOMERS})
"""

ACCOUNT_FLAG_COUNTS = _flag_counts_sql("train_customers", "status", "verified")

TOP_LANGUAGES = _top_values_sql("train_customers", "language", 10, "language_rank")

COHORT_OVERLAP = """
SELECT *, 100e0 * n_overlap / nullif(n_test, 0) AS pct_of_test
FROM (
    SELECT (SELECT count(*) FROM train_customers) AS n_train, (SELECT count(*) FROM test_customers) AS n_test,
        count(customer_id) AS n_overlap
    FROM (SELECT customer_id FROM train_customers INTERSECT SELECT customer_id FROM test_customers)
)
"""

LOCATIONS_PER_CUSTOMER_STATS = f"""
SELECT dataset, count(n_locations) AS n_customers, avg(n_locations) AS mean_locations,
    median(n_locations::DOUBLE) AS median_locations, max(n_locations) AS max_locations
FROM (VALUES ('train'), ('test')) cohorts(dataset) LEFT JOIN {_LOCATIONS_PER_CUSTOMER} USING (dataset)
GROUP BY dataset
"""

LOCATIONS_PER_CUSTOMER_DISTRIBUTION = f"""
SELECT n_locations, count(*) AS n_customers FROM {_LOCATIONS_PER_CUSTOMER} WHERE dataset = 'train' GROUP BY ALL
"""

LOCATION_TYPE_COUNTS = f"""
SELECT dataset, location_type, count(*) AS n FROM {LOCATIONS} WHERE location_type IS NOT NULL GROUP BY ALL
"""

ORDER_OVERVIEW = f"""
WITH per_customer AS ({_ORDERS_PER_CUSTOMER})
SELECT count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers, count(DISTINCT vendor_id) AS n_vendors,
    (SELECT avg(v) FROM per_customer) AS mean_orders,
    (SELECT median(v::DOUBLE) FROM per_customer) AS median_orders,
    (SELECT max(v) FROM per_customer) AS max_orders,
    avg(grand_total) AS mean_value, median(grand_total) AS median_value, max(grand_total) AS max_value
FROM {ORDERS}
"""

ORDER_FLAG_SHARES = f"""
SELECT *, round_even(10000e0 * n / sum(n) OVER (PARTITION BY column_name), 0) / 100 AS pct
FROM ({_flag_counts_sql("train_orders", "is_favorite", "is_rated")})
"""

TOP_VENDORS = _top_values_sql("train_orders", "vendor_id", 10, "vendor_rank")

ORDERS_PER_CUSTOMER_HISTOGRAM = _histogram_sql(
    f"SELECT v::DOUBLE AS v FROM ({_ORDERS_PER_CUSTOMER})", 30, "n_customers"
)

ORDER_VALUE_HISTOGRAM = _histogram_sql(
    f"SELECT grand_total AS v FROM {ORDERS} WHERE v <= (SELECT quantile_cont(grand_total, 0.99) FROM {ORDERS})",
    50,
    "n_orders",
)

VENDOR_BOUNDING_BOX = f"""
SELECT count(*) AS n_vendors, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
    min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM {VENDORS}
"""

TOP_TAG_STRINGS = _top_values_sql("vendor_catalog", "vendor_tag_name", 15, "tag_rank")

KEY_INTEGRITY_AUDIT = " UNION ALL ".join(
    [
        _key_checks_sql("train_customers", "customer_id"),
        _key_checks_sql("test_customers", "customer_id"),
        _key_checks_sql("train_locations", _ADDRESS),
        _key_checks_sql("test_locations", _ADDRESS),
        _key_checks_sql("train_orders", "order_id"),
        _foreign_key_check_sql(
            "train_locations",
            "unknown_customer",
            "train_customers",
            customer_id="customer_id",
        ),
        _foreign_key_check_sql(
            "test_locations",
            "unknown_customer",
            "test_customers",
            customer_id="customer_id",
        ),
        _foreign_key_check_sql(
            "train_orders",
            "unknown_customer",
            "train_customers",
            customer_id="customer_id",
        ),
        _foreign_key_check_sql(
            "train_orders", "unknown_vendor", "vendor_catalog", vendor_id="id"
        ),
        _foreign_key_check_sql(
            "train_orders",
            "unknown_location",
            "train_locations",
            customer_id="customer_id",
            location_number="location_number",
        ),
    ]
)

COHORT_DRIFT = f"""
WITH cells AS (
    SELECT dataset, unnest(['gender', 'status', 'verified', 'language']) AS feature,
        unnest([gender, status::VARCHAR, verified::VARCHAR, language]) AS v
    FROM {CUSTOMERS}
    UNION ALL SELECT dataset, 'location_type', location_type FROM {LOCATIONS}
),
counts AS (
    SELECT feature, coalesce(v, '(missing)') AS feature_value,
        count(*) FILTER (dataset = 'train') AS n_train, count(*) FILTER (dataset = 'test') AS n_test
    FROM cells GROUP BY ALL
),
shares AS (
    SELECT *, n_train / nullif(sum(n_train) OVER (PARTITION BY feature), 0) AS train_share,
        n_test / nullif(sum(n_test) OVER (PARTITION BY feature), 0) AS test_share
    FROM counts
)
SELECT *, sum(abs(train_share - test_share)) OVER (PARTITION BY feature) / 2 AS drift FROM shares
"""
