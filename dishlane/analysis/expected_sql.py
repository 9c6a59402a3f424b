"""Independent DuckDB SQL implementations of the exact analysis queries, used as expected results in tests."""

from dishlane.features.expected_sql import CUSTOMERS_CLEAN, TAG_TOKENS, TAG_VOCABULARY
from dishlane.sources.expected_sql import ORDERS

CUSTOMER_SEGMENT_SUMMARY = f"""
SELECT gender_clean, age_group, count(DISTINCT m.customer_id) AS n_customers,
    count(DISTINCT o.customer_id) AS n_ordering, count(order_id) AS total_orders,
    coalesce(sum(grand_total), 0) AS total_spent, total_spent / n_customers AS spend_per_customer
FROM (
    SELECT DISTINCT customer_id, gender_clean, age_group
    FROM ({CUSTOMERS_CLEAN}) WHERE dataset = 'train' AND customer_id IS NOT NULL
) m
LEFT JOIN {ORDERS} o ON m.customer_id = o.customer_id
GROUP BY gender_clean, age_group
"""

TAG_PERFORMANCE = f"""
SELECT tag, count(DISTINCT id) AS n_vendors, count(order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers, coalesce(sum(grand_total), 0) AS total_revenue,
    coalesce(avg(vendor_rating), 0) AS avg_customer_rating
FROM (SELECT DISTINCT * FROM ({TAG_TOKENS}) WHERE tag <> '') LEFT JOIN {ORDERS} ON id = vendor_id
GROUP BY tag
"""

CUSTOMER_TAG_AFFINITY = f"""
SELECT customer_id, tag, count(*) AS n_orders, count(*) / total AS order_share
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS total FROM train_orders WHERE customer_id IS NOT NULL)
JOIN (SELECT id, tag FROM vendor_catalog JOIN ({TAG_VOCABULARY}) ON contains(vendor_tag_name, tag)) ON id = vendor_id
GROUP BY customer_id, tag, total
"""
