"""Batch DuckDB SQL for the expected final result of each exact streaming query, used as a reference in tests."""

from dishlane.features import expected_sql as features
from dishlane.recommend.expected_sql import MOST_ORDERED_VENDOR
from dishlane.sources.expected_sql import ORDERS

STREAM_ORDER_INTAKE = f"""
SELECT DISTINCT * EXCLUDE (received_at) FROM {ORDERS}
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND vendor_id IS NOT NULL
"""

STREAM_INTERACTION_MATRIX = features.INTERACTION_MATRIX

STREAM_VENDOR_POPULARITY = f"""
SELECT id AS vendor_id, total_orders, unique_customers, total_favorites, total_revenue, popularity_score, order_rank
FROM ({features.VENDOR_DEMAND})
"""

STREAM_CUSTOMER_ORDER_STATS = f"""
SELECT customer_id, total_orders, total_spent, avg_order_value, std_order_value, unique_vendors, favorite_vendor,
    favorite_rate
FROM ({features.CUSTOMER_ORDER_STATS}) JOIN ({features.CUSTOMER_ORDER_HABITS}) USING (customer_id)
"""

STREAM_DAILY_VENDOR_ORDERS = f"""
SELECT make_timestamp(epoch_us(ordered_at))::DATE AS order_date, vendor_id, count(order_id) AS total_orders,
    coalesce(sum(grand_total), 0) AS total_revenue,
    count(*) FILTER (epoch_us(received_at) - epoch_us(ordered_at) > 86400000000) AS n_late
FROM {ORDERS} WHERE vendor_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY ALL
"""

STREAM_CUSTOMER_CLEANING = f"""
SELECT * EXCLUDE (dataset, age) FROM ({features.clean_customers_sql("dataset = 'train'")}) WHERE dataset = 'test'
"""

STREAM_REQUEST_RECOMMENDATIONS = f"""
SELECT customer_id, location_number, coalesce(favorite, ({MOST_ORDERED_VENDOR})) AS vendor_id,
    favorite IS NULL AS is_cold_start
FROM test_locations LEFT JOIN (
    SELECT customer_id, vendor_id AS favorite
    FROM train_orders WHERE vendor_id IS NOT NULL GROUP BY customer_id, vendor_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, vendor_id) = 1
) USING (customer_id)
"""
