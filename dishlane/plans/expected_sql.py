"""What each exact job query returns, stated independently in DuckDB SQL. The tests compare the two."""

from dishlane.features import expected_sql as features
from dishlane.recommend.expected_sql import (
    LOCAL_POPULARITY_RECOMMENDATIONS,
    MOST_ORDERED_VENDOR,
    NEAREST_VENDORS,
)
from dishlane.sources.expected_sql import ORDER_UPDATES, ORDERS
from dishlane.sources.schemas import INPUT_FILES, ORDER_FILE


def _cast_column_sql(name: str, kind: str) -> str:
    """One declared column of a delivered line."""
    text = f"fields[list_position(header, '{name}')]"
    is_number = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    conditions = {
        "string": f"{text} NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')",
        "double": is_number,
    }
    condition = conditions.get(
        kind, f"{is_number} AND try_cast({text} AS DOUBLE) % 1 = 0"
    )
    return f"CASE WHEN {condition} THEN try_cast({text} AS {kind}) END AS {name}"


_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),'
_REQUIRED_COLUMN_CASES = " ".join(
    f"WHEN '{table}' THEN {schema.names}" for table, schema in INPUT_FILES.items()
)

_DELIVERED_LINES = rf"""
WITH lines AS (
    SELECT file_name, line_number, split_part(file_name, '/', 1) AS target_table,
        regexp_replace(line_text, '\r$', '') AS text,
        if(line_number = 1, lower(regexp_replace(text, '^\x{{feff}}', '')), text) || ',' AS terminated
    FROM export_lines
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(terminated, '(?:{_CSV_FIELD_PATTERN})*') THEN [
        if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])
        FOR field IN regexp_extract_all(terminated, '{_CSV_FIELD_PATTERN}')
    ] END AS fields
    FROM lines
)
SELECT *, line_number <> 1 AND text <> '' AS is_record, CASE target_table {_REQUIRED_COLUMN_CASES} END AS needed,
    coalesce(list_has_all(header, needed), false) AS accepted,
    CASE WHEN needed IS NULL THEN 'unknown_table' WHEN header IS NULL THEN 'unreadable_header'
        WHEN NOT accepted THEN 'missing_column' WHEN fields IS NULL THEN 'unclosed_quote'
        WHEN len(fields) > len(header) THEN 'too_many_fields' END AS reason
FROM split LEFT JOIN (SELECT file_name, fields AS header FROM split WHERE line_number = 1 AND text <> '')
    USING (file_name)
"""

RAW_FILES_LOAD = f"""
SELECT file_name, target_table, accepted, count(*) FILTER (is_record) AS n_records,
    count(reason) FILTER (is_record) AS n_rejected, n_records - n_rejected AS n_loaded
FROM ({_DELIVERED_LINES}) GROUP BY file_name, target_table, accepted
"""

ORDER_FILES_LOAD = f"""
SELECT file_name, line_number, {", ".join(_cast_column_sql(field.name, field.dataType.simpleString()) for field in ORDER_FILE)}
FROM ({_DELIVERED_LINES}) WHERE starts_with(file_name, 'train_orders/') AND is_record AND reason IS NULL
"""

REJECTED_DELIVERY_LINES = f"""
SELECT file_name, line_number, reason, text AS line_text
FROM ({_DELIVERED_LINES}) WHERE is_record AND reason IS NOT NULL
"""

EXPLORE_JOB = """
SELECT (SELECT count(*) FROM train_customers) AS n_train_customers,
    (SELECT count(*) FROM test_customers) AS n_test_customers,
    (SELECT count(customer_id) / nullif(count(DISTINCT customer_id), 0) FROM train_orders) AS avg_orders_per_customer,
    (SELECT count(DISTINCT vendor_id) FROM train_orders) AS vendors_with_orders,
    (SELECT count(location_number) / nullif(count(DISTINCT customer_id), 0)
        FROM train_locations WHERE customer_id IS NOT NULL) AS avg_locations_per_customer,
    (SELECT count(*) FROM vendor_catalog) AS n_vendors
"""

PREPROCESS_JOB = f"""
SELECT (SELECT count(*) FROM train_customers) AS train_rows, (SELECT count(*) FROM test_customers) AS test_rows,
    40 AS n_customer_features, (SELECT count(*) FROM vendor_catalog) AS vendor_rows,
    (SELECT 23 + count(DISTINCT feature) FROM ({features.VENDOR_TAG_FLAGS}))::INT AS n_vendor_features,
    (SELECT count(*) FROM ({features.INTERACTION_MATRIX})) AS pair_rows,
    (SELECT least(greatest(count(*) // 1000, 5), 15, count(DISTINCT (latitude, longitude)))
        FROM ({features.LOCATIONS_TRIMMED}))::INT AS n_clusters
"""

POPULARITY_SUBMISSION_JOB = f"""
SELECT *, coalesce(customer_id, 'nan') || ' X ' || coalesce(location_number::VARCHAR, 'nan')
    || ' X ' || vendor_id || ' 0' AS line
FROM (SELECT customer_id, location_number, ({MOST_ORDERED_VENDOR}) AS vendor_id FROM test_locations)
WHERE vendor_id IS NOT NULL
"""

SUBMISSION_SCORES = f"""
WITH answers AS (
    SELECT 'popularity_submission_job' AS submission, * FROM ({POPULARITY_SUBMISSION_JOB})
    UNION ALL BY NAME
    SELECT 'local_popularity_recommendations' AS submission, * FROM ({LOCAL_POPULARITY_RECOMMENDATIONS})
    UNION ALL BY NAME SELECT 'nearest_vendors' AS submission, * FROM ({NEAREST_VENDORS})
),
requests AS (
    SELECT DISTINCT customer_id, location_number,
        unnest(['all', if(customer_id IN (SELECT customer_id FROM train_orders), 'returning', 'new')]) AS segment
    FROM test_locations WHERE customer_id IS NOT NULL AND location_number IS NOT NULL
),
outcomes AS (
    SELECT *, len(list_intersect(coalesce(recommended, []), coalesce(ordered, []))) AS correct
    FROM (VALUES ('popularity_submission_job'), ('local_popularity_recommendations'), ('nearest_vendors')) s(submission)
    CROSS JOIN (SELECT unnest(['new', 'returning', 'all']) AS segment)
    LEFT JOIN requests USING (segment)
    LEFT JOIN (SELECT submission, customer_id, location_number, list(DISTINCT vendor_id) AS recommended
        FROM answers WHERE vendor_id IS NOT NULL GROUP BY ALL) USING (submission, customer_id, location_number)
    LEFT JOIN (SELECT customer_id, location_number, list(DISTINCT vendor_id) AS ordered
        FROM test_orders WHERE vendor_id IS NOT NULL GROUP BY ALL) USING (customer_id, location_number)
)
SELECT submission, segment, count(customer_id) AS n_requests, count(recommended) AS n_answered,
    count(ordered) AS n_cases,
    coalesce(sum(len(recommended)) FILTER (ordered IS NOT NULL), 0)::BIGINT AS n_recommended,
    coalesce(sum(len(ordered)), 0)::BIGINT AS n_ordered, sum(correct)::BIGINT AS n_correct,
    count(*) FILTER (correct > 0) / nullif(n_cases, 0) AS hit_rate,
    n_correct / nullif(n_recommended, 0) AS "precision", n_correct / nullif(n_ordered, 0) AS recall,
    2 * n_correct / nullif(n_recommended + n_ordered, 0) AS f1
FROM outcomes GROUP BY submission, segment
"""

ORDER_UPSERT = f"""
SELECT * EXCLUDE (received_at), NULL::BIGINT AS update_id FROM {ORDERS} ANTI JOIN order_updates USING (order_id)
UNION ALL
SELECT * EXCLUDE (update_id, updated_at), update_id FROM {ORDER_UPDATES}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
"""

INTERACTION_MATRIX_REFRESH = features.interaction_matrix_sql(f"({ORDER_UPSERT})")


def _history_features_sql(prefix: str, same_keys: str, more: str = "") -> str:
    """The features of each numbered order over the earlier records that share these keys."""
    return f"""(
    SELECT number, count(h.order_id) AS {prefix}_orders, coalesce(sum(h.grand_total), 0) AS {prefix}_spent,
        count(*) FILTER (h.is_favorite = 'Yes') AS {prefix}_favorites,
        coalesce(avg(h.vendor_rating), 0) AS {prefix}_avg_rating{more}
    FROM placed o LEFT JOIN {ORDERS} h
        ON {same_keys} AND h.received_at < o.ordered_at AND coalesce(h.ordered_at, h.received_at) < o.ordered_at
    GROUP BY number
)"""


_SAME_CUSTOMER = "h.customer_id = o.customer_id"
_SAME_VENDOR = "h.vendor_id = o.vendor_id"
_VENDOR_REACH = """, count(DISTINCT h.customer_id) AS vendor_customers,
        (0.4 * vendor_orders + 0.3 * vendor_customers + 0.3 * vendor_favorites)::DOUBLE AS popularity_score"""

POINT_IN_TIME_FEATURES = f"""
WITH placed AS MATERIALIZED (
    SELECT row_number() OVER () AS number, order_id, customer_id, vendor_id, location_number, ordered_at
    FROM train_orders WHERE customer_id IS NOT NULL AND vendor_id IS NOT NULL AND ordered_at IS NOT NULL
)
SELECT * EXCLUDE (number) FROM placed
JOIN {_history_features_sql("customer", _SAME_CUSTOMER, ", count(DISTINCT h.vendor_id) AS customer_vendors")} USING (number)
JOIN {_history_features_sql("vendor", _SAME_VENDOR, _VENDOR_REACH)} USING (number)
JOIN {_history_features_sql("pair", f"{_SAME_CUSTOMER} AND {_SAME_VENDOR}")} USING (number)
"""
